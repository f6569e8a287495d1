SELECT year, subset, region, grouping(region) = 1 AS is_total, sum(value) AS capacity
FROM clean_supplycurve JOIN subset_members USING (tech)
GROUP BY year, subset, ROLLUP (region)
