WITH centred AS (
    SELECT *, value - median(value) OVER (PARTITION BY region) AS deviation,
           hour - row_number() OVER (PARTITION BY region, value ORDER BY hour) AS run
    FROM clean_baseload
    WHERE hour BETWEEN 1 AND 168
), judged AS (
    SELECT region, hour, value,
           CASE WHEN value < 0 THEN 'negative'
                WHEN 0.6745::DOUBLE * abs(deviation)
                     / nullif(median(abs(deviation)) OVER (PARTITION BY region), 0) > 3.5
                THEN 'outlier'
                WHEN count(*) OVER same >= 6 AND hour > min(hour) OVER same THEN 'stuck'
           END AS reason
    FROM centred
    WINDOW same AS (PARTITION BY region, value, run)
), trusted AS (
    SELECT * FROM judged WHERE reason IS NULL
)
SELECT g.region, g.hour,
       coalesce(a.value + (b.value - a.value) * (g.hour - a.hour) / nullif(b.hour - a.hour, 0),
                a.value, b.value) AS load,
       j.value AS reported, if(j.value IS NULL, 'missing', j.reason) AS repair
FROM (SELECT region, unnest(range(1, 169)) AS hour FROM (SELECT DISTINCT region FROM trusted)) g
ASOF LEFT JOIN trusted a ON a.region = g.region AND a.hour <= g.hour
ASOF LEFT JOIN trusted b ON b.region = g.region AND b.hour >= g.hour
LEFT JOIN judged j ON j.region = g.region AND j.hour = g.hour
