-- Every delivered line with its unquoted cells, which are null if the line is empty or misquoted.
SELECT * EXCLUDE (text),
       max(received_at) OVER (PARTITION BY delivery_id, path) AS arrived_at,
       CASE WHEN text <> '' AND regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)*')
            THEN [CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
                  FOR cell IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
       END AS cells
FROM (
    SELECT *, if(line_no = 1, regexp_replace(line, '^\x{FEFF}', ''), line) AS text FROM csv_lines
)
