WITH deliveries AS (
    SELECT delivery_id, max(received_at) AS arrival,
           count(DISTINCT path) AS n_files,
           count(DISTINCT path) FILTER (header_ok IS NULL) AS n_undeclared,
           count(DISTINCT path) FILTER (NOT header_ok) AS n_bad_headers,
           count(outcome) AS n_records,
           count(*) FILTER (outcome <> 'accepted') AS n_rejected
    FROM csv_lines
    LEFT JOIN declared_files USING (delivery_id, path)
    LEFT JOIN (SELECT delivery_id, path, line_no, outcome FROM judged_records)
        USING (delivery_id, path, line_no)
    GROUP BY delivery_id
)
SELECT * EXCLUDE (arrival),
       n_undeclared + n_bad_headers + n_rejected = 0 AS passed,
       min(arrival) OVER (ORDER BY delivery_id DESC) < arrival AS late
FROM deliveries
