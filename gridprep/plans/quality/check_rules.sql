WITH large AS (
    SELECT * FROM conformed_rows
    UNION ALL BY NAME
    SELECT 'baseload' AS resource, *, region IS NULL OR hour IS NULL AS lacks_key FROM raw_baseload
), failures AS (
    SELECT 'required' AS rule, * FROM large WHERE lacks_key OR value IS NULL
    UNION ALL BY NAME
    SELECT 'range' AS rule, * FROM large
    WHERE NOT isfinite(value) OR value < 0 OR resource = 'capfactorvre' AND value > 1
    UNION ALL BY NAME
    SELECT 'distinct_ends' AS rule, * FROM large WHERE region = region1
    UNION ALL BY NAME
    SELECT 'allowed' AS rule, resource, tech, step FROM model_params
    WHERE resource IN ('sw_builds', 'sw_retires') AND value NOT IN (0, 1)
    UNION ALL BY NAME
    SELECT 'pattern' AS rule, resource, year, enduse_cat FROM model_params
    WHERE resource = 'endusescalar' AND regexp_matches(enduse_cat, '[A-Z]|^ | $')
)
SELECT resource, rule, region, region1, tech, step, year, season, hour, enduse_cat FROM failures
