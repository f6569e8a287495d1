WITH centred AS (
    SELECT region, hour, value AS load, median(value) OVER (PARTITION BY region) AS median_load
    FROM clean_baseload
), scored AS (
    SELECT *, 0.6745::DOUBLE * (load - median_load)
              / nullif(median(abs(load - median_load)) OVER (PARTITION BY region), 0) AS score
    FROM centred
)
SELECT * FROM scored WHERE abs(score) > 3.5
