WITH cases AS (
    SELECT resource, value AS base,
           if(resource = 'loadscalar' AND year >= 2030, base * 1.25, base) AS high_load,
           if(resource = 'supplycurve' AND tech IN (1, 2) AND year >= 2035, 0, high_load)
               AS phase_out,
           phase_out * CASE WHEN resource = 'loadscalar' THEN 1.125
                            WHEN resource IN ('tranlimit', 'hydrocapfactor') THEN 0.5
                            WHEN resource = 'capfactorvre' AND tech IN (13, 14) THEN 0.75
                            ELSE 1 END AS stress
    FROM resource_catalog LEFT JOIN all_clean_rows USING (resource)
    WHERE resource != 'tech_subsets'
)
SELECT scenario, resource, count(value) AS n_rows, count(*) FILTER (value != base) AS n_changed,
       sum(value) AS total
FROM (SELECT resource, base, unnest(['base', 'high_load', 'phase_out', 'stress']) AS scenario,
             unnest([base, high_load, phase_out, stress]) AS value
      FROM cases)
GROUP BY ALL
