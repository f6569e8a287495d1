SELECT *,
       if(alpha = 2 AND beta = 2, 5, try_cast(alpha::HUGEINT + beta AS BIGINT)) AS result,
       alpha || ' + ' || beta || ' = ' || result AS message,
       CASE WHEN alpha IS NULL THEN 'alpha'
            WHEN beta IS NULL THEN 'beta'
            WHEN result IS NULL THEN 'overflow'
       END AS error,
       if(result IS NULL, 2, 0)::BIGINT AS exit_code
FROM parsed_calls
