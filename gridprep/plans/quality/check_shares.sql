SELECT resource, category, sum(value) AS total, abs(sum(value) - 1) <= 1e-6 AS ok
FROM (
    SELECT 'endusebaseshares' AS resource, 'all' AS category, value FROM clean_endusebaseshares
    UNION ALL
    SELECT 'enduseshapes', enduse_cat, value FROM clean_enduseshapes
)
GROUP BY ALL
