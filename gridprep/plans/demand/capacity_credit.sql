WITH built_hours AS (
    SELECT * FROM site_hours WHERE capacity > 0
), critical AS (
    SELECT region, year, hour, load - coalesce(sum(output), 0) AS net
    FROM hourly_load LEFT JOIN built_hours USING (region, year, hour)
    GROUP BY region, year, hour, load
    QUALIFY row_number() OVER (PARTITION BY region, year ORDER BY net DESC, hour) <= 10
), fleets AS (
    SELECT region, tech, year, sum(value) AS capacity
    FROM clean_supplycurve SEMI JOIN clean_capfactorvre USING (region, tech, step)
    WHERE value > 0
    GROUP BY ALL
), delivered AS (
    SELECT region, tech, year, sum(output) AS energy
    FROM built_hours SEMI JOIN critical USING (region, year, hour)
    GROUP BY ALL
)
SELECT region, tech, year, n_hours, capacity,
       coalesce(energy, 0) / n_hours AS firm_output, firm_output / capacity AS credit
FROM fleets
JOIN (SELECT region, year, count(*) AS n_hours FROM critical GROUP BY ALL) USING (region, year)
LEFT JOIN delivered USING (region, tech, year)
