SELECT region, tech, year, count(*) AS n_hours, sum(generation) AS energy, avg(value) AS mean_price,
       CASE WHEN energy > 0 THEN sum(generation * value) / energy END AS captured,
       captured / nullif(mean_price, 0) AS value_factor
FROM (SELECT region, tech, year, hour, sum(output) AS generation FROM site_hours GROUP BY ALL)
JOIN clean_baseelecprice USING (region, year, hour)
GROUP BY region, tech, year
