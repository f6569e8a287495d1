WITH known AS (
    SELECT * FROM clean_baseload WHERE hour BETWEEN 1 AND 168
)
SELECT g.region, g.hour,
       coalesce(a.value + (b.value - a.value) * (g.hour - a.hour) / nullif(b.hour - a.hour, 0),
                a.value, b.value) AS load,
       CASE WHEN a.hour = g.hour THEN 'observed'
            WHEN a.hour < b.hour THEN 'interpolated'
            ELSE 'extended'
       END AS origin
FROM (SELECT region, unnest(range(1, 169)) AS hour FROM (SELECT DISTINCT region FROM known)) g
ASOF LEFT JOIN known a ON a.region = g.region AND a.hour <= g.hour
ASOF LEFT JOIN known b ON b.region = g.region AND b.hour >= g.hour
