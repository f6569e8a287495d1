-- Every file with a declared path, with the labels that it has and those that it should have.
SELECT *, labels = names AS header_ok
FROM (
    SELECT delivery_id, path, resource, arrived_at, [field.name FOR field IN fields] AS names,
           coalesce(any_value(cells) FILTER (line_no = 1), []) AS labels
    FROM split_lines JOIN resource_catalog USING (path)
    GROUP BY delivery_id, path, resource, arrived_at, fields
)
