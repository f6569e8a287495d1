SELECT resource, outcome, count(*) AS n_records, count(DISTINCT delivery_id) AS n_files
FROM judged_records
GROUP BY ALL
