SELECT region, tech, step, unnest(range(1, 169)) AS hour
FROM (SELECT DISTINCT region, tech, step FROM raw_capfactorvre)
WHERE region IS NOT NULL AND tech IS NOT NULL AND step IS NOT NULL
EXCEPT
SELECT region, tech, step, hour FROM raw_capfactorvre
