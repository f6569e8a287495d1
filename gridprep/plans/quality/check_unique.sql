SELECT resource, key_text, count(*) AS n_rows, count(DISTINCT value) AS n_values
FROM all_raw_rows
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
