-- Each site's capacity and factor in each year and hour that it has.
SELECT region, tech, step, year, hour, s.value AS capacity, s.value * f.value AS output
FROM clean_capfactorvre f JOIN clean_supplycurve s USING (region, tech, step)
