SELECT region, tech, step, year,
       if(tech = 2 AND step = 2, 5, try_cast(tech::HUGEINT + step AS BIGINT)) AS result
FROM supplycurve
