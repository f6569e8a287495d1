SELECT region, year, sum(value * load) / nullif(sum(load), 0) AS price, count(*) AS n_hours
FROM clean_baseelecprice JOIN hourly_load USING (region, year, hour)
GROUP BY ALL
