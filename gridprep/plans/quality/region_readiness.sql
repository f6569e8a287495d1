WITH regions AS (
    SELECT region,
           coalesce(list(DISTINCT resource) FILTER (key_text IS NOT NULL AND isfinite(value)), [])
               AS usable
    FROM all_raw_rows
    WHERE region IS NOT NULL
    GROUP BY region
)
SELECT region, len(usable) AS n_resources,
       array_to_string([
           name
           FOR name IN ['baseelecprice', 'baseload', 'reservemargin', 'supplycurve', 'supplyprice']
           IF NOT list_contains(usable, name)
       ], ', ') AS missing,
       missing = '' AS ready
FROM regions
