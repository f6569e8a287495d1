WITH delivered AS (
    SELECT * FROM judged_records
    WHERE resource = 'supplycurve' AND outcome = 'accepted'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY keys, delivery_id)
), starts AS (
    SELECT * FROM delivered
    WINDOW issued AS (PARTITION BY keys ORDER BY delivery_id)
    QUALIFY row_number() OVER issued = 1 OR value IS DISTINCT FROM lag(value) OVER issued
)
SELECT integers[1] AS region, integers[2] AS tech, integers[3] AS step, integers[4] AS year,
       row_number() OVER versions AS version, value AS supplycurve,
       delivery_id AS from_delivery, lead(delivery_id) OVER versions AS to_delivery
FROM starts
WINDOW versions AS (PARTITION BY keys ORDER BY delivery_id)
