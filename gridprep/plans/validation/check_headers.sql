SELECT delivery_id, path, position, expected, found,
       CASE WHEN found IS NULL THEN 'missing_label'
            WHEN expected IS NULL THEN 'extra_label'
            ELSE 'wrong_label'
       END AS error
FROM header_faults
