WITH refused AS (
    SELECT delivery_id, path, line_no, resource AS own,
           if(line_no = 1, regexp_replace(line, '^\x{FEFF}', ''), line) AS text
    FROM csv_lines LEFT JOIN declared_files USING (delivery_id, path)
    WHERE header_ok IS NOT TRUE AND text <> ''
), separated AS (
    SELECT *, CASE WHEN list_aggregate(pieces, 'string_agg', '') = text || mark
                   THEN [if(x LIKE '"%', replace(x[2:-3], '""', '"'), x[:-2]) FOR x IN pieces]
              END AS cells
    FROM (
        SELECT *, 1 AS turn, ',' AS mark,
               regexp_extract_all(text || ',', '("([^"]|"")*"|[^",]*),') AS pieces FROM refused
        UNION ALL
        SELECT *, 2, ';', regexp_extract_all(text || ';', '("([^"]|"")*"|[^";]*);') FROM refused
        UNION ALL
        SELECT *, 3, chr(9), regexp_extract_all(text || chr(9), '("([^"]|"")*"|[^"\t]*)\t') FROM refused
    )
), labelled AS (
    SELECT delivery_id, f.path, turn, resource, len(cells) AS n_cells,
           [list_position(labels, lower(x.name)) FOR x IN fields] AS places
    FROM (
        SELECT *, [translate(trim(x, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                   FOR x IN cells] AS labels
        FROM separated WHERE line_no = 1
    ) f, resource_catalog
    WHERE resource = coalesce(own, resource)
      AND list_bool_and([len([y FOR y IN labels IF y = lower(x.name)]) = 1 FOR x IN fields])
    QUALIFY count(*) OVER (PARTITION BY delivery_id, f.path, turn) = 1
), tried AS (
    SELECT *, true AS has_header FROM labelled
    QUALIFY turn = min(turn) OVER (PARTITION BY delivery_id, path)
    UNION ALL
    SELECT DISTINCT delivery_id, path, 1, resource, len(fields), range(1, len(fields) + 1), false
    FROM refused JOIN resource_catalog USING (path) ANTI JOIN labelled USING (delivery_id, path)
), valued AS (
    SELECT *, cells[places[position]] AS cell, trim(cell, ' ') AS bare,
           CASE WHEN regexp_full_match(bare, '[+-]?[0-9]+') THEN try_cast(bare AS BIGINT) END AS i,
           CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(bare AS DOUBLE)) THEN try_cast(bare AS DOUBLE) END AS x,
           CASE WHEN bare = '' THEN NULL
                WHEN type = 'string' THEN cell
                WHEN type = 'integer' THEN i::VARCHAR
                WHEN abs(x) < 2 ** 63 AND x = floor(x) THEN try_cast(x AS BIGINT)::VARCHAR
           END AS key_value
    FROM separated JOIN tried USING (delivery_id, path, turn)
    JOIN (SELECT * EXCLUDE (path) FROM declared_fields) USING (resource)
    WHERE len(cells) = n_cells
), acceptable AS (
    SELECT delivery_id, path, line_no,
           string_agg(key_value, '|' ORDER BY position) FILTER (is_key) AS key_text,
           max(x) FILTER (position = width AND type <> 'string') AS value
    FROM valued
    GROUP BY delivery_id, path, line_no
    HAVING bool_and(if(is_key, key_value IS NOT NULL,
                       bare = '' OR key_value IS NOT NULL OR type = 'number' AND x IS NOT NULL))
), readable AS (
    SELECT delivery_id, path, resource, has_header
    FROM tried LEFT JOIN (FROM acceptable WHERE line_no = 1) USING (delivery_id, path)
    WHERE has_header OR key_text IS NOT NULL
)
SELECT delivery_id, path, line_no, resource,
       CASE WHEN resource IS NULL THEN 'unreadable'
            WHEN a.key_text IS NULL THEN 'rejected'
            ELSE 'recovered' END AS status,
       if(status = 'recovered', a.key_text, NULL) AS key_text,
       if(status = 'recovered', a.value, NULL) AS value
FROM refused
LEFT JOIN readable USING (delivery_id, path)
LEFT JOIN acceptable a USING (delivery_id, path, line_no)
WHERE (line_no = 1 AND has_header) IS NOT TRUE
