WITH inputs AS (
    SELECT resource, integers AS ids, value FROM winning_records WHERE value IS NOT NULL
), hours AS (
    SELECT ids[1] AS region, ids[2] AS hour, value,
           unnest((SELECT list({'year': ids[1], 'factor': value})
                   FROM inputs WHERE resource = 'loadscalar')) AS scalar
    FROM inputs WHERE resource = 'baseload'
), peaks AS (
    SELECT region, scalar.year AS year, hour AS peak_hour, value * scalar.factor AS peak_load
    FROM hours
    QUALIFY row_number() OVER (PARTITION BY region, year ORDER BY peak_load DESC, hour) = 1
), margins AS (
    SELECT ids[1] AS region, value AS margin FROM inputs WHERE resource = 'reservemargin'
), fleets AS (
    SELECT ids[1] AS region, ids[4] AS year, sum(value) AS installed
    FROM inputs WHERE resource = 'supplycurve' GROUP BY ALL
)
SELECT region, year, peak_hour, peak_load, peak_load * (1 + margin) AS required,
       coalesce(installed, 0) AS capacity, capacity - required AS surplus
FROM peaks LEFT JOIN margins USING (region) LEFT JOIN fleets USING (region, year)
