-- Each key's measure among all files, and among those that arrived before March 2025.
SELECT resource, keys, released.outcome IS NOT NULL AS was_released,
       released.value AS old_value, latest.value AS new_value
FROM winning_records latest
LEFT JOIN (
    SELECT * FROM judged_records
    WHERE outcome = 'accepted' AND arrived_at < TIMESTAMPTZ '2025-03-01 00:00:00+00'
    QUALIFY row_number()
        OVER (PARTITION BY resource, keys ORDER BY delivery_id DESC, line_no DESC) = 1
) released USING (resource, keys)
