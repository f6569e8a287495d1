WITH growth AS (
    SELECT year, hour, sum(b.value * g.value * s.value) AS added
    FROM clean_endusebaseshares b
    JOIN clean_endusescalar g USING (enduse_cat)
    JOIN clean_enduseshapes s USING (enduse_cat)
    GROUP BY ALL
), hours AS (
    SELECT *, unnest((SELECT list(DISTINCT year) FROM clean_endusescalar)) AS year
    FROM (SELECT *, sum(value) OVER (PARTITION BY region) AS total FROM clean_baseload)
)
SELECT region, year, hour, value + total * coalesce(added, 0) AS load
FROM hours LEFT JOIN growth USING (year, hour)
