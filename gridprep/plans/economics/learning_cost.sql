SELECT region, tech, step, year, total_capacity,
       CASE WHEN total_capacity > 0 AND q.value > 0 AND r.value >= 0 AND r.value < 1
            THEN c.value * pow(total_capacity / q.value, log2(1 - r.value))
       END AS cost
FROM clean_capcostinitial c
JOIN tech_totals USING (tech)
LEFT JOIN clean_learningrate r USING (tech)
LEFT JOIN clean_supplycurvelearning q USING (tech)
