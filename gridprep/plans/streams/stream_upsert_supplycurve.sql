SELECT integers[1] AS region, integers[2] AS tech, integers[3] AS step, integers[4] AS year,
       value AS supplycurve, delivery_id, line_no
FROM winning_records
WHERE resource = 'supplycurve'
