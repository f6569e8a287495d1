SELECT tech, subset FROM subset_members
