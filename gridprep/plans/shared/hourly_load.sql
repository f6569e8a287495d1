-- Base load scaled to each model year.
SELECT region, scalar.year AS year, hour, value * scalar.factor AS load
FROM (
    SELECT *, unnest((SELECT list({'year': year, 'factor': value}) FROM clean_loadscalar)) AS scalar
    FROM clean_baseload
)
