WITH points AS (
    SELECT tech, log2(total_capacity) AS x, log2(c.value / i.value) AS y
    FROM clean_capcost c
    JOIN clean_capcostinitial i USING (region, tech, step)
    JOIN tech_totals USING (tech, year)
    WHERE c.value > 0 AND i.value > 0 AND total_capacity > 0
), fits AS (
    SELECT tech, count(*) AS n_points, avg(x) AS mean_x, avg(y) AS mean_y,
           CASE WHEN max(x) - min(x) >= 1e-6 THEN covar_pop(x, y) / var_pop(x) END AS slope
    FROM points
    GROUP BY tech
)
SELECT tech, n_points, slope, mean_y - slope * mean_x AS intercept,
       1 - pow(2, slope) AS fitted_rate, value AS declared_rate
FROM fits LEFT JOIN clean_learningrate USING (tech)
