SELECT region, tech, step,
       first_value(region) OVER alike AS first_region,
       first_value(tech) OVER alike AS first_tech,
       first_value(step) OVER alike AS first_step,
       count(*) OVER (PARTITION BY profile) AS n_copies,
       len(profile) AS n_hours
FROM (
    SELECT region, tech, step, list({'hour': hour, 'factor': value} ORDER BY hour) AS profile
    FROM clean_capfactorvre
    GROUP BY ALL
)
WINDOW alike AS (PARTITION BY profile ORDER BY region, tech, step)
QUALIFY n_copies > 1
