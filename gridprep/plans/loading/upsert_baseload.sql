SELECT region, hour, if(delivery_id IS NULL, t.value, w.value) AS load, delivery_id,
       CASE WHEN delivery_id IS NULL THEN 'kept'
            WHEN t.value IS NULL THEN 'inserted'
            WHEN t.value = w.value THEN 'unchanged'
            ELSE 'updated'
       END AS action
FROM clean_baseload t
FULL JOIN (
    SELECT integers[1] AS region, integers[2] AS hour, value, delivery_id
    FROM winning_records WHERE resource = 'baseload'
) w USING (region, hour)
