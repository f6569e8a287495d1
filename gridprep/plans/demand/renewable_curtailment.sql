SELECT region, year, count(*) FILTER (excess > 0) AS n_surplus_hours, sum(output) AS generation,
       sum(excess) AS curtailed, max(excess) AS peak_surplus,
       sum(excess) / nullif(sum(output), 0) AS curtailed_share
FROM (SELECT *, greatest(generation, 0) AS output, greatest(output - greatest(load, 0), 0) AS excess
      FROM net_hours)
GROUP BY region, year
