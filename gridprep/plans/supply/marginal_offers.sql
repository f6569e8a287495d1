SELECT region, year, season, tech, step, price,
       count(*) FILTER (load > cum_from + 1e-7) AS hours_needed,
       count(*) FILTER (load > cum_from + 1e-7 AND load <= cum_from + 1e-7 + capacity)
           AS hours_marginal
FROM merit_order JOIN hourly_load USING (region, year)
GROUP BY ALL
