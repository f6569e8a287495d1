-- Header positions whose label is not the declared name.
SELECT delivery_id, path, resource, position, names[position] AS expected, labels[position] AS found
FROM (
    SELECT *, unnest(range(1, greatest(len(names), len(labels)) + 1)) AS position
    FROM declared_files
)
WHERE names[position] IS DISTINCT FROM labels[position]
