-- The cells of records of the declared width, judged against their fields.
SELECT *,
       NOT blank AND (type = 'integer' AND as_integer IS NULL
                      OR type = 'number' AND as_number IS NULL) AS mistyped,
       CASE WHEN blank THEN NULL
            WHEN type = 'string' THEN cell
            WHEN type = 'integer' THEN as_integer::VARCHAR
            WHEN abs(as_number) < 2 ** 63 AND as_number = floor(as_number)
            THEN try_cast(as_number AS BIGINT)::VARCHAR
       END AS key_value
FROM split_cells JOIN declared_fields USING (path, width, position)
WHERE line_no > 1
