WITH calm AS (
    SELECT region, year, hour, sum(output) / sum(capacity) AS factor,
           hour - row_number() OVER (PARTITION BY region, year ORDER BY hour) AS spell
    FROM site_hours
    WHERE capacity > 0
    GROUP BY region, year, hour
    HAVING factor < 0.1
)
SELECT region, year, min(hour) AS start_hour, max(hour) AS end_hour, count(*) AS n_hours,
       avg(factor) AS mean_factor
FROM calm
GROUP BY region, year, spell
HAVING count(*) >= 12
