WITH prices AS (
    SELECT * FROM judged_records WHERE outcome = 'accepted' AND value IS NOT NULL
)
SELECT b.integers[1] AS region, b.integers[2] AS year, count(*) AS n_pairs,
       count(*) FILTER (abs(t.value - b.value) > 1e-6) AS n_differs,
       max(abs(t.value - b.value)) AS max_gap
FROM prices b JOIN prices t USING (keys)
WHERE b.resource = 'baseelecprice' AND t.resource = 'testprices'
  AND abs(epoch_us(b.received_at) - epoch_us(t.received_at)) <= 336 * 3600000000
GROUP BY ALL
