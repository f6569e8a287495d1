-- The first two pieces of every line after a header as integers: 2 if absent, null if bad.
SELECT delivery_id, path, line_no, arguments[1] AS alpha, arguments[2] AS beta
FROM (
    SELECT *,
           [CASE WHEN piece = '' THEN 2
                 WHEN regexp_full_match(piece, ' *[+-]?[0-9]+(_[0-9]+)* *')
                 THEN try_cast(replace(trim(piece, ' '), '_', '') AS BIGINT)
            END FOR piece IN string_split(line || ',', ',')[1:2]] AS arguments
    FROM csv_lines
    WHERE line_no > 1
)
