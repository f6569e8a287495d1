WITH marked AS (
    SELECT *,
           (lag(hour) OVER hours = hour - 1 AND lag(value) OVER hours = value) IS NOT TRUE AS starts
    FROM clean_baseload
    WINDOW hours AS (PARTITION BY region ORDER BY hour)
), runs AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY region ORDER BY hour) AS run FROM marked
)
SELECT region, min(hour) AS start_hour, max(hour) AS end_hour,
       count(*) AS n_hours, max(value) AS load
FROM runs
GROUP BY region, run
HAVING count(*) >= 6
