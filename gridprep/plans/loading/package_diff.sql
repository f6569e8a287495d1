SELECT resource, array_to_string(keys, '|') AS key_text,
       if(was_released, 'changed', 'added') AS change, old_value, new_value
FROM both_releases
WHERE resource <> 'tech_subsets' AND (NOT was_released OR old_value IS DISTINCT FROM new_value)
