WITH counts AS (
    SELECT resource,
           (SELECT count(*) FROM declared_files f WHERE f.resource = c.resource) AS n_files,
           count(line) AS n_rows,
           (SELECT count(*) FROM header_faults h WHERE h.resource = c.resource) AS n_header_errors,
           coalesce(sum(r.n_cell_errors), 0)::BIGINT AS n_cell_errors,
           coalesce(sum(n_bad_keys) FILTER (r.n_cell_errors = 0), 0)::BIGINT AS n_rule_errors
    FROM resource_catalog c LEFT JOIN judged_records r USING (resource)
    GROUP BY resource
)
SELECT *, n_files = 0 AS missing_file,
       n_files > 0 AND n_header_errors + n_cell_errors + n_rule_errors = 0 AS valid
FROM counts
