SELECT tech, year, count(DISTINCT region) AS n_regions, sum(s.value) AS capacity,
       sum(s.value * f.value) AS fixed_cost, count(*) - count(f.value) AS n_uncosted
FROM clean_supplycurve s LEFT JOIN clean_fomcost f USING (region, tech, step)
GROUP BY tech, year
