WITH counted AS (
    SELECT *, n_cell_errors + (NOT header_ok)::BIGINT AS n_errors
    FROM judged_records
    WHERE resource = 'supplycurve'
)
SELECT delivery_id, line_no, 'good' AS side, integers[1] AS region, integers[2] AS tech,
       integers[3] AS step, integers[4] AS year, value AS supplycurve, NULL AS record, n_errors
FROM counted WHERE n_errors = 0
UNION ALL
SELECT delivery_id, line_no, 'bad', NULL, NULL, NULL, NULL, NULL, line, n_errors
FROM counted WHERE n_errors > 0
