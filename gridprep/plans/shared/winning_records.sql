-- The last accepted record of each key.
SELECT * FROM judged_records
WHERE outcome = 'accepted'
QUALIFY row_number() OVER (PARTITION BY resource, keys ORDER BY delivery_id DESC, line_no DESC) = 1
