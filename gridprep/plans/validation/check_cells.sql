SELECT delivery_id, path, line_no, coalesce(position, 0) AS position, field, cell AS value,
       defect AS error, line AS record
FROM judged_records
LEFT JOIN (SELECT * FROM bound_cells WHERE mistyped) USING (delivery_id, path, line_no)
WHERE n_cell_errors > 0
