SELECT resource,
       count(r.resource) AS n_rows,
       count(r.resource) - count(value) AS n_null,
       count(*) FILTER (NOT isfinite(value)) AS n_nonfinite,
       count(*) FILTER (usable < 0) AS n_negative,
       min(usable) AS min_value, max(usable) AS max_value, avg(usable) AS mean_value,
       median(usable) AS median_value, stddev_pop(usable) AS sd_value
FROM resource_catalog
LEFT JOIN (SELECT *, if(isfinite(value), value, NULL) AS usable FROM all_raw_rows) r
    USING (resource)
WHERE resource <> 'tech_subsets'
GROUP BY resource
