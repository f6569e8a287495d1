-- Each technology's capacity over all regions and steps.
SELECT tech, year, sum(value) AS total_capacity FROM clean_supplycurve GROUP BY ALL
