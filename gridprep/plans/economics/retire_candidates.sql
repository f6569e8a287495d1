SELECT region, tech, step, year, c.value AS capacity, c.value * f.value AS avoidable_cost
FROM clean_supplycurve c
JOIN clean_sw_retires s USING (tech, step)
LEFT JOIN clean_fomcost f USING (region, tech, step)
WHERE s.value = 1 AND c.value > 0
