-- Every cell of a well-quoted line, with its value as an integer and as a number.
SELECT *,
       trim(cell, ' ') = '' AS blank,
       CASE WHEN regexp_full_match(cell, ' *[+-]?[0-9]+ *')
            THEN try_cast(trim(cell, ' ') AS BIGINT) END AS as_integer,
       CASE WHEN regexp_full_match(cell, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(try_cast(trim(cell, ' ') AS DOUBLE))
            THEN try_cast(trim(cell, ' ') AS DOUBLE) END AS as_number
FROM (
    SELECT delivery_id, path, line_no, len(cells) AS width,
           unnest(range(1, len(cells) + 1)) AS position, unnest(cells) AS cell
    FROM split_lines
)
