WITH RECURSIVE links AS (
    SELECT year, region AS a, region1 AS b FROM clean_tranlimit WHERE value > 0
    UNION
    SELECT year, region1, region FROM clean_tranlimit WHERE value > 0
), regions AS (
    SELECT unnest((SELECT list(DISTINCT year) FROM clean_tranlimit)) AS year, region
    FROM (
        SELECT region FROM clean_baseload
        UNION
        SELECT unnest([region, region1]) FROM clean_tranlimit
    )
), reached (year, region, origin) AS (
    SELECT year, region, region FROM regions
    UNION
    SELECT r.year, b, origin FROM reached r JOIN links l ON l.year = r.year AND a = region
    WHERE b > origin
)
SELECT year, region, min(origin) AS island, count(*) OVER (PARTITION BY year, island) AS n_regions
FROM reached
GROUP BY year, region
