-- The rows with keys declared as numbers, one integer column per dimension, and their key faults.
WITH counted AS (
    SELECT *, list_count(given) - list_count(ids) AS n_bad,
           list_count(given) < 3 OR integer_key IS NULL AS lacks_key
    FROM number_keyed_rows
)
SELECT resource, integer_key AS region, ids[1] AS tech, ids[2] AS step, ids[3] AS hour,
       value, n_bad, lacks_key
FROM counted WHERE resource = 'capfactorvre'
UNION ALL BY NAME
SELECT resource, ids[1] AS region, ids[2] AS region1, ids[3] AS season, integer_key AS year,
       value, n_bad, lacks_key
FROM counted WHERE resource = 'tranlimit'
