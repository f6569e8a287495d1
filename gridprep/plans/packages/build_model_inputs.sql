SELECT output, year, count(*) AS n_rows, count(DISTINCT region) AS n_regions, sum(value) AS total
FROM (
    SELECT 'load' AS output, year, region, load AS value FROM hourly_load
    UNION ALL
    SELECT 'generation', year, region, sum(output) FROM site_hours GROUP BY region, tech, year, hour
    UNION ALL
    SELECT 'offers', year, region, value
    FROM clean_supplyprice SEMI JOIN clean_supplycurve USING (region, tech, step, year)
    UNION ALL
    SELECT 'builds', year, region, c.value
    FROM clean_capcost c JOIN clean_sw_builds s USING (tech, step) WHERE s.value = 1
    UNION ALL
    SELECT 'links', year, region, value FROM clean_tranlimit
)
GROUP BY ALL
