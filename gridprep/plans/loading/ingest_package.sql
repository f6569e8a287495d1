SELECT resource,
       (SELECT count(*) FROM declared_files f WHERE f.resource = c.resource) AS n_files,
       count(r.outcome) AS n_records,
       count(*) FILTER (r.outcome <> 'accepted') AS n_rejected,
       count(*) FILTER (r.outcome = 'accepted' AND w.outcome IS NULL) AS n_superseded,
       count(w.outcome) AS n_loaded,
       sum(w.value) FILTER (resource <> 'tech_subsets') AS total
FROM resource_catalog c
LEFT JOIN judged_records r USING (resource)
LEFT JOIN winning_records w USING (resource, delivery_id, line_no)
GROUP BY resource
