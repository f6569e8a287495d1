WITH sites AS (
    SELECT region, tech, step, year, mean_factor,
           (0.08::DOUBLE * c.value + f.value) / (8760 * mean_factor) AS cost,
           8760 * mean_factor * s.value AS energy
    FROM (
        SELECT region, tech, step, list_avg(list(value ORDER BY value)) AS mean_factor
        FROM clean_capfactorvre GROUP BY ALL
    )
    JOIN clean_supplycurve s USING (region, tech, step)
    JOIN clean_capcost c USING (region, tech, step, year)
    JOIN clean_fomcost f USING (region, tech, step)
    WHERE least(mean_factor, s.value, c.value, f.value) > 0
)
SELECT *, row_number() OVER curve AS position, sum(energy) OVER curve AS cum_energy
FROM sites
WINDOW curve AS (PARTITION BY year ORDER BY cost, region, tech, step)
