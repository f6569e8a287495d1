WITH hours AS (
    SELECT region, year, (hour - 1) // 42 + 1 AS season, hour,
           greatest(base.value, 0) * greatest(scalar.value, 0) AS demand
    FROM clean_baseload AS base, clean_loadscalar AS scalar
    WHERE hour BETWEEN 1 AND 168
), offered AS (
    SELECT region, year, hour, tech, step, demand, price.value AS price,
           greatest(curve.value, 0) * if(varies, greatest(factor.value, 0), 1) AS amount
    FROM hours
    JOIN clean_supplyprice AS price USING (region, year, season)
    JOIN clean_supplycurve AS curve USING (region, tech, step, year)
    LEFT JOIN (SELECT DISTINCT region, tech, step, true AS varies FROM clean_capfactorvre)
        USING (region, tech, step)
    LEFT JOIN clean_capfactorvre AS factor USING (region, tech, step, hour)
), taken AS (
    SELECT *, greatest(least(amount, demand - coalesce(sum(amount) OVER cheaper, 0)), 0) AS used
    FROM offered
    WINDOW cheaper AS (PARTITION BY region, year, hour ORDER BY price, tech, step
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), balanced AS (
    SELECT region, year, season, demand, coalesce(used, 0) AS served, coalesce(paid, 0) AS cost,
           least(demand - served, coalesce(import_limit, 0)) AS imported
    FROM hours
    LEFT JOIN (SELECT region, year, hour, sum(used) AS used, sum(used * price) AS paid
               FROM taken GROUP BY ALL) USING (region, year, hour)
    LEFT JOIN (SELECT region1 AS region, year, season, sum(greatest(value, 0)) AS import_limit
               FROM clean_tranlimit WHERE region != region1
               GROUP BY ALL) USING (region, year, season)
)
SELECT region, year, season, sum(demand) AS demand, sum(served) AS served,
       sum(imported) AS imported, sum(demand - served - imported) AS unserved, sum(cost) AS cost
FROM balanced
GROUP BY ALL
