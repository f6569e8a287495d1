SELECT region, tech, step, g.year,
       coalesce(a.value + (b.value - a.value) * (g.year - a.year) / nullif(b.year - a.year, 0),
                a.value, b.value) AS capcost,
       CASE WHEN a.year = g.year THEN 'observed'
            WHEN a.year < b.year THEN 'interpolated'
            ELSE 'extended'
       END AS origin
FROM (
    SELECT *, [region, tech, step] AS site, unnest(range(2025, 2041)) AS year
    FROM (SELECT DISTINCT region, tech, step FROM clean_capcost)
) g
ASOF LEFT JOIN (SELECT [region, tech, step] AS site, year, value FROM clean_capcost) a
    ON a.site = g.site AND a.year <= g.year
ASOF LEFT JOIN (SELECT [region, tech, step] AS site, year, value FROM clean_capcost) b
    ON b.site = g.site AND b.year >= g.year
