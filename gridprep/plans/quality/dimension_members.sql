WITH keyed AS (
    SELECT COLUMNS(* EXCLUDE (key_text, value))::VARCHAR FROM all_raw_rows
    UNION ALL BY NAME
    SELECT 'tech_subsets' AS resource, tech::VARCHAR AS tech FROM tech_subsets
)
SELECT dimension, member, count(DISTINCT resource) AS n_tables,
       count(DISTINCT resource) = (SELECT count(*) FROM declared_fields WHERE field = dimension)
           AS in_all
FROM keyed UNPIVOT (member FOR dimension IN (
    region, region1, tech, step, year, season, hour, enduse_cat, restype
))
GROUP BY dimension, member
