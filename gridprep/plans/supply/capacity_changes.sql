WITH intervals AS (
    SELECT year, lag(year) OVER (ORDER BY year) AS previous_year
    FROM (SELECT DISTINCT year FROM clean_supplycurve)
), steps AS (
    SELECT *, unnest((SELECT list(year) FROM intervals WHERE previous_year IS NOT NULL)) AS year
    FROM (SELECT DISTINCT region, tech, step FROM clean_supplycurve)
), compared AS (
    SELECT region, tech, year, previous_year, coalesce(value, 0) AS installed,
           coalesce(value, 0) - coalesce(previous, 0) AS growth
    FROM steps
    JOIN intervals USING (year)
    LEFT JOIN clean_supplycurve USING (region, tech, step, year)
    LEFT JOIN clean_supplycurve earlier (region, tech, step, previous_year, previous)
        USING (region, tech, step, previous_year)
)
SELECT region, tech, year, previous_year, sum(installed) AS capacity,
       sum(greatest(growth, 0)) AS added, sum(greatest(-growth, 0)) AS retired
FROM compared
GROUP BY ALL
