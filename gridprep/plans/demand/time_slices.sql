SELECT region, tech, step, 1 + ((hour - 1) % 24 + 24) % 24 // 4 AS slice,
       count(*) AS n_hours, avg(l.value) AS mean_load, avg(f.value) AS mean_factor,
       sum(f.value * l.value) / nullif(sum(l.value), 0) AS weighted_factor
FROM clean_capfactorvre f JOIN clean_baseload l USING (region, hour)
GROUP BY ALL
