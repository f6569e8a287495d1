-- Every record of a declared file with its outcome, its key values as text and its measure.
SELECT delivery_id, path, line_no, line, received_at, l.arrived_at, resource, header_ok,
       keys, integers, numbers, numbers[-1] AS value, n_bad_keys,
       CASE WHEN all_blank IS NULL OR all_blank THEN 1 ELSE n_mistyped END AS n_cell_errors,
       CASE WHEN all_blank IS NULL THEN 'wrong_width'
            WHEN all_blank THEN 'blank_row'
            WHEN n_mistyped > 0 THEN 'type_error'
            WHEN n_bad_keys > 0 THEN 'bad_key'
       END AS defect,
       if(header_ok, coalesce(defect, 'accepted'), 'bad_header') AS outcome
FROM split_lines l
JOIN declared_files USING (delivery_id, path)
LEFT JOIN (
    SELECT delivery_id, path, line_no,
           bool_and(blank) AS all_blank,
           count(*) FILTER (mistyped) AS n_mistyped,
           count(*) FILTER (is_key AND key_value IS NULL) AS n_bad_keys,
           list(key_value ORDER BY position) FILTER (is_key) AS keys,
           list(as_integer ORDER BY position) AS integers,
           list(as_number ORDER BY position) AS numbers
    FROM bound_cells
    GROUP BY ALL
) USING (delivery_id, path, line_no)
WHERE line_no > 1 AND line <> ''
