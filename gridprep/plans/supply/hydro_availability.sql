SELECT region, year, season, sum(s.value * f.value) AS available
FROM clean_supplycurve s JOIN clean_hydrocapfactor f USING (region)
WHERE tech IN (SELECT tech FROM subset_members WHERE subset = 'T_hydro')
GROUP BY ALL
