SELECT *, CASE WHEN alpha IS NULL THEN 'alpha' WHEN beta IS NULL THEN 'beta' END AS error
FROM parsed_calls
