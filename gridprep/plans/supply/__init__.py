"""Jobs that process technologies, capacity, renewable output and offers."""
