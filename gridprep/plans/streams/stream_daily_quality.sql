SELECT make_timestamp(epoch_us(l.received_at))::DATE AS day, c.resource,
       count(*) FILTER (line_no = 1) AS n_headers,
       count(outcome) AS n_records,
       count(*) FILTER (n_cell_errors > 0) AS n_malformed,
       n_malformed / nullif(n_records, 0) AS malformed_share
FROM csv_lines l
JOIN resource_catalog c USING (path)
LEFT JOIN judged_records USING (delivery_id, path, line_no)
GROUP BY day, c.resource
