SELECT delivery_id, path, f.resource,
       if(f.arrived_at < TIMESTAMPTZ '2025-03-01 00:00:00+00', 1, 2)::BIGINT AS run,
       count(*) FILTER (outcome = 'accepted') AS n_loaded,
       count(*) FILTER (outcome <> 'accepted') AS n_rejected
FROM declared_files f LEFT JOIN judged_records USING (delivery_id, path)
GROUP BY ALL
