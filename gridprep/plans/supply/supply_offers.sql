SELECT region, season, tech, step, year,
       c.value AS supplycurve, p.value AS supplyprice, h.value AS h2price
FROM clean_supplyprice p
JOIN clean_supplycurve c USING (region, tech, step, year)
LEFT JOIN clean_h2price h USING (region, season, tech, step, year)
