SELECT delivery_id, path,
       first_value(delivery_id) OVER kind AS first_delivery_id,
       first_value(path) OVER kind AS first_path,
       len(content) AS n_lines,
       count(*) OVER (PARTITION BY content) AS n_copies
FROM (SELECT delivery_id, path, list(line ORDER BY line_no) AS content FROM csv_lines GROUP BY ALL)
WINDOW kind AS (PARTITION BY content ORDER BY delivery_id, path)
QUALIFY row_number() OVER kind > 1
