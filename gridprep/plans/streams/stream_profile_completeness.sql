SELECT region, count(*) AS n_hours,
       nullif(1 + count(*) FILTER (hour = place), 169) AS first_missing,
       CASE WHEN count(*) = 168 THEN make_timestamp(epoch_us(max(covered_at))) END AS completed_at
FROM (
    SELECT integers[1] AS region, integers[2] AS hour, min(received_at) AS covered_at,
           row_number() OVER (PARTITION BY region ORDER BY hour) AS place
    FROM judged_records
    WHERE resource = 'baseload' AND outcome = 'accepted' AND value IS NOT NULL
      AND integers[2] BETWEEN 1 AND 168
    GROUP BY region, hour
)
GROUP BY region
