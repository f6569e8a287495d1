WITH keyed AS (
    SELECT resource, list(field ORDER BY position) AS names
    FROM declared_fields WHERE is_key GROUP BY resource
), candidates AS (
    SELECT DISTINCT c.resource AS child, p.resource AS parent, paired,
           [list_position(c.names, name) FOR name IN paired] AS places
    FROM (
        SELECT resource, unnest([names, [CASE name WHEN 'region' THEN 'region1'
                                                   WHEN 'region1' THEN 'region'
                                                   ELSE name END FOR name IN names]]) AS paired
        FROM keyed
    ) p, keyed c
    WHERE c.resource <> p.resource AND list_has_all(c.names, paired)
), keys AS (
    SELECT DISTINCT resource, [members[name] FOR name IN names] AS key
    FROM (
        SELECT resource,
               MAP {'region': region::VARCHAR, 'region1': region1::VARCHAR, 'tech': tech::VARCHAR,
                    'step': step::VARCHAR, 'year': year::VARCHAR, 'season': season::VARCHAR,
                    'hour': hour::VARCHAR, 'enduse_cat': enduse_cat, 'restype': restype} AS members
        FROM (FROM all_raw_rows UNION ALL BY NAME SELECT 'tech_subsets' AS resource, tech FROM tech_subsets)
    ) JOIN keyed USING (resource)
), used AS (
    SELECT DISTINCT child, parent, paired, list_select(key, places) AS part
    FROM candidates JOIN keys ON resource = child
    WHERE list_count(key) = len(key)
)
SELECT child, parent, array_to_string(paired, '|') AS child_fields,
       count(*) AS n_keys, count(key) AS n_found,
       CASE WHEN n_found = n_keys THEN 'holds'
            WHEN 10 * n_found >= 9 * n_keys THEN 'nearly'
            ELSE 'fails' END AS verdict
FROM used LEFT JOIN keys ON resource = parent AND key = part
GROUP BY child, parent, paired
