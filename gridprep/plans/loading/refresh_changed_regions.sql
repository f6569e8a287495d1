WITH compared AS (
    SELECT keys[1]::BIGINT AS region, keys[4]::BIGINT AS year, new_value,
           bool_or(old_value IS DISTINCT FROM new_value) OVER (PARTITION BY keys[1]) AS rebuilt
    FROM both_releases
    WHERE resource = 'supplycurve'
)
SELECT region, year, sum(new_value) AS capacity, count(*) AS n_steps, rebuilt
FROM compared
WHERE new_value IS NOT NULL
GROUP BY ALL
