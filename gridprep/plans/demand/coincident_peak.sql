WITH peak AS (
    SELECT hour, sum(value) AS total
    FROM clean_baseload
    GROUP BY hour
    ORDER BY total DESC, hour
    LIMIT 1
), regions AS (
    SELECT region, (SELECT hour FROM peak) AS system_hour,
           max(value) FILTER (total IS NOT NULL) AS load_at_peak, max(value) AS own_peak
    FROM clean_baseload LEFT JOIN peak USING (hour)
    GROUP BY region
)
SELECT *, load_at_peak / nullif(own_peak, 0) AS coincidence,
       load_at_peak / (SELECT nullif(total, 0) FROM peak) AS share
FROM regions
