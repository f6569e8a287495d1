SELECT numbers[1] AS tech, integers[2] AS region, numbers[3] AS step, numbers[4] AS hour,
       value AS capfactorvre
FROM judged_records
WHERE resource = 'capfactorvre' AND header_ok
QUALIFY count(*) FILTER (defect IN ('wrong_width', 'type_error'))
    OVER (PARTITION BY delivery_id) = 0
