WITH parameters AS (
    SELECT resource, region, region1, step, year, season,
           max(value) FILTER (isfinite(value)) AS value
    FROM all_raw_rows
    WHERE resource LIKE 'tran%int' AND key_text IS NOT NULL
    GROUP BY ALL
)
SELECT c.region, c.region1, c.step, c.year, l.season, c.value AS cost,
       CASE WHEN l.value + a.value IS NOT NULL THEN least(l.value, a.value) END AS deliverable
FROM parameters c
JOIN parameters l ON (l.region, l.region1, l.year) = (c.region, c.region1, c.year)
JOIN parameters a ON (a.region1, a.step, a.year, a.season) = (c.region1, c.step, c.year, l.season)
WHERE (c.resource, l.resource, a.resource) = ('trancostint', 'tranlimitcapint', 'tranlimitgenint')
