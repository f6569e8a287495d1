WITH links AS (
    SELECT * FROM clean_tranlimit WHERE value > 0 AND region <> region1
), neighbours AS (
    SELECT region, region1 FROM links UNION SELECT region1, region FROM links
), needed AS (
    SELECT unnest(['fomcost', 'capcostinitial']) AS resource,
           concat_ws('|', region, tech, step) AS key_text, region, tech
    FROM clean_supplycurve WHERE value > 0
    UNION BY NAME
    SELECT 'supplyprice' AS resource, concat_ws('|', region, season, tech, step, year) AS key_text,
           region, tech, year, season
    FROM clean_supplycurve, range(1, 5) seasons(season) WHERE value > 0
    UNION BY NAME
    SELECT 'trancost' AS resource, concat_ws('|', region, region1, year) AS key_text, region, year
    FROM links
    UNION BY NAME
    SELECT 'reservemargin' AS resource, region::VARCHAR AS key_text, region FROM clean_baseload
), gaps AS (
    SELECT * FROM needed ANTI JOIN all_clean_rows USING (resource, key_text)
), offers AS (
    SELECT g.resource, g.key_text, d.value,
           CASE WHEN d.value IS NULL THEN 4
                WHEN d.region = g.region THEN 1
                WHEN n.region IS NOT NULL THEN 2
                ELSE 3 END AS scope
    FROM gaps g
    LEFT JOIN all_clean_rows d
      ON d.resource = g.resource AND d.tech IS NOT DISTINCT FROM g.tech
     AND d.year IS NOT DISTINCT FROM g.year AND d.season IS NOT DISTINCT FROM g.season
    LEFT JOIN neighbours n ON n.region = g.region AND n.region1 = d.region
    QUALIFY scope = min(scope) OVER (PARTITION BY g.resource, g.key_text)
)
SELECT resource, key_text, ['region', 'neighbours', 'system', 'none'][scope] AS origin,
       count(value) AS n_donors, median(value) AS value
FROM offers
GROUP BY resource, key_text, scope
