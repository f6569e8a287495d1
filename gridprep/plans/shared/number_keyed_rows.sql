-- The raw rows of the resources with keys declared as numbers: those keys as given and as integers.
SELECT *,
       [CASE WHEN abs(id) < 2 ** 63 AND id = floor(id) THEN try_cast(id AS BIGINT) END
        FOR id IN given] AS ids
FROM (
    SELECT 'capfactorvre' AS resource, [tech, step, hour] AS given, region AS integer_key,
           capfactorvre AS value
    FROM capfactorvre
    UNION ALL
    SELECT 'tranlimit', [region, region1, season], year, tranlimit FROM tranlimit
)
