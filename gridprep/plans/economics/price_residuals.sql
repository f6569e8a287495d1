SELECT region, year, hour, b.value AS price_wt, t.value AS dual, t.value - b.value AS residual,
       CASE WHEN t.value IS NULL THEN 'base_only'
            WHEN b.value IS NULL THEN 'test_only'
            WHEN abs(residual) <= 1e-6 THEN 'match'
            ELSE 'differs'
       END AS status
FROM clean_baseelecprice b FULL JOIN clean_testprices t USING (region, year, hour)
