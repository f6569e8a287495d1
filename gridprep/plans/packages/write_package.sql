WITH stored AS (
    SELECT 'baseload' AS resource, COLUMNS(*)::VARCHAR FROM baseload
    UNION ALL BY NAME SELECT 'capfactorvre' AS resource, COLUMNS(*)::VARCHAR FROM capfactorvre
    UNION ALL BY NAME SELECT 'baseelecprice' AS resource, COLUMNS(*)::VARCHAR FROM baseelecprice
    UNION ALL BY NAME SELECT 'testprices' AS resource, COLUMNS(*)::VARCHAR FROM testprices
    UNION ALL BY NAME SELECT 'supplycurve' AS resource, COLUMNS(*)::VARCHAR FROM supplycurve
    UNION ALL BY NAME SELECT 'supplyprice' AS resource, COLUMNS(*)::VARCHAR FROM supplyprice
    UNION ALL BY NAME SELECT 'tranlimit' AS resource, COLUMNS(*)::VARCHAR FROM tranlimit
    UNION ALL BY NAME SELECT 'tech_subsets' AS resource, COLUMNS(*)::VARCHAR FROM tech_subsets
    UNION ALL BY NAME SELECT COLUMNS(*)::VARCHAR FROM region_params
    UNION ALL BY NAME SELECT COLUMNS(*)::VARCHAR FROM model_params
), written AS (
    SELECT d.resource, position, text,
           CASE WHEN type <> 'string' THEN try_cast(text AS DOUBLE) + 0 END AS number
    FROM stored UNPIVOT (text FOR name IN (COLUMNS(* EXCLUDE (resource)))) s
    JOIN declared_fields d
      ON d.resource = s.resource AND (name = lower(field) OR name = 'value' AND NOT is_key)
    WHERE CASE type WHEN 'string' THEN trim(text, ' ') <> ''
                    WHEN 'number' THEN isfinite(number)
                    ELSE abs(number) < 2 ** 63 AND number = floor(number) END
)
SELECT resource, position, field, type,
       (SELECT count(*) FROM stored s WHERE s.resource = d.resource) AS n_rows,
       (SELECT count(*) FROM stored s WHERE s.resource = d.resource) - count(text) AS n_null,
       count(DISTINCT if(number = 0, '0', text)) AS n_distinct,
       min(number) AS min_value, max(number) AS max_value
FROM declared_fields d LEFT JOIN written USING (resource, position)
GROUP BY resource, position, field, type
