WITH orphans AS (
    SELECT 'supplycurve' AS child, 'tech_subsets' AS parent, tech::VARCHAR AS key_text
    FROM raw_supplycurve ANTI JOIN tech_subsets USING (tech)
    UNION ALL
    SELECT 'supplycurve', 'baseload', region::VARCHAR
    FROM raw_supplycurve ANTI JOIN raw_baseload USING (region)
    UNION ALL
    SELECT 'tranlimit', 'baseload', region1::VARCHAR
    FROM raw_tranlimit ANTI JOIN raw_baseload b ON b.region = region1
    UNION ALL
    SELECT 'capcost', 'fomcost', region || '|' || tech || '|' || step
    FROM raw_capcost ANTI JOIN raw_fomcost USING (region, tech, step)
    UNION ALL
    SELECT 'capfactorvre', 'supplycurve', region || '|' || tech || '|' || step
    FROM raw_capfactorvre ANTI JOIN raw_supplycurve USING (region, tech, step)
    UNION ALL
    SELECT 'supplyprice', 'supplycurve', region || '|' || tech || '|' || step || '|' || year
    FROM raw_supplyprice ANTI JOIN raw_supplycurve USING (region, tech, step, year)
)
SELECT child, parent, key_text, count(*) AS n_rows
FROM orphans
WHERE key_text IS NOT NULL
GROUP BY ALL
