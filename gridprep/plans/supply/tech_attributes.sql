SELECT *
FROM (
    SELECT tech, resource, if(isfinite(value), value, NULL) AS usable
    FROM model_params
    SEMI JOIN (SELECT resource FROM declared_fields WHERE width = 2 AND field = 'tech')
        USING (resource)
    WHERE tech IS NOT NULL
) PIVOT (max(usable) FOR resource IN (
    'batteryefficiency', 'hourstobuy', 'learningrate', 'rampdowncost', 'ramprate', 'rampupcost',
    'regreservescost', 'supplycurvelearning'
))
