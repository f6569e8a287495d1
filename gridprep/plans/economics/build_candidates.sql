SELECT region, tech, step, year, c.value AS capcost, f.value AS fomcost
FROM clean_capcost c
JOIN clean_sw_builds s USING (tech, step)
LEFT JOIN clean_fomcost f USING (region, tech, step)
WHERE s.value = 1
