SELECT region, year, count(*) AS n_ramps, max(ramp) AS max_ramp, coalesce(rise, 0) AS capability,
       count(*) FILTER (ramp > coalesce(rise, 0) + 1e-7) AS n_short
FROM net_hours
LEFT JOIN (
    SELECT region, year, sum(s.value * r.value) AS rise
    FROM clean_supplycurve s JOIN clean_ramprate r USING (tech)
    GROUP BY ALL
) USING (region, year)
WHERE ramp IS NOT NULL
GROUP BY region, year, rise
