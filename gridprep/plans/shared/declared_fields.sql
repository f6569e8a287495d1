-- Every field of the catalog, and whether it is part of its resource's key.
SELECT resource, path, position, field.name AS field, field.type AS type, width,
       if(resource = 'tech_subsets', position = 1, position < width) AS is_key
FROM (
    SELECT resource, path, len(fields) AS width,
           unnest(range(1, len(fields) + 1)) AS position, unnest(fields) AS field
    FROM resource_catalog
)
