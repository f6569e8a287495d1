-- Offers of positive capacity in price order, with the capacity before and through each.
SELECT region, year, season, tech, step, p.value AS price, c.value AS capacity,
       row_number() OVER stack AS position,
       coalesce(sum(c.value) OVER (stack ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS cum_from,
       sum(c.value) OVER stack AS cum_to
FROM clean_supplyprice p JOIN clean_supplycurve c USING (region, tech, step, year)
WHERE c.value > 0
WINDOW stack AS (PARTITION BY region, year, season ORDER BY p.value, tech, step)
