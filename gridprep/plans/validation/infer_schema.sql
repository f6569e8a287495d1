SELECT h.delivery_id, h.path, h.position, h.cell AS field,
       CASE WHEN bool_and(c.as_integer IS NOT NULL) FILTER (NOT c.blank) THEN 'integer'
            WHEN bool_and(c.as_number IS NOT NULL) FILTER (NOT c.blank) THEN 'number'
            ELSE 'string'
       END AS type,
       count(*) FILTER (c.blank) AS n_null,
       any_value(d.type) AS declared_type
FROM (SELECT * FROM split_cells WHERE line_no = 1 AND path LIKE '%.csv') h
LEFT JOIN (SELECT * FROM split_cells WHERE line_no > 1) c USING (delivery_id, path, width, position)
LEFT JOIN declared_fields d ON d.path = h.path AND d.field = h.cell
GROUP BY h.delivery_id, h.path, h.position, h.cell
