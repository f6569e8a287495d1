WITH batteries AS (
    SELECT list({'tech': tech, 'efficiency': e.value, 'k': ceil(h.value)}) AS techs
    FROM clean_batteryefficiency e JOIN clean_hourstobuy h USING (tech)
    WHERE e.value > 0 AND e.value <= 1 AND ceil(h.value) BETWEEN 1 AND 12
), ranked AS (
    SELECT region, year, floor((hour - 1) / 24) AS day, value,
           row_number() OVER (PARTITION BY region, year, day ORDER BY value) AS place
    FROM clean_baseelecprice
    QUALIFY count(*) OVER (PARTITION BY region, year, day) = 24
), spreads AS (
    SELECT region, year, battery.tech AS tech,
           battery.efficiency * avg(value) FILTER (place > 24 - battery.k)
           - avg(value) FILTER (place <= battery.k) AS spread
    FROM (SELECT *, unnest((SELECT techs FROM batteries)) AS battery FROM ranked)
    GROUP BY region, year, day, battery
)
SELECT region, year, tech,
       count(*) AS n_days, avg(spread) AS mean_spread, max(spread) AS best_spread
FROM spreads
GROUP BY ALL
