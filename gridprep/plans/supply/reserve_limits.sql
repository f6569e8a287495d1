SELECT region, year,
       sum(s.value * b.value) FILTER (restype = 'spinning') AS spinning,
       sum(s.value * b.value) FILTER (restype = 'regulating') AS regulating,
       sum(s.value * b.value) FILTER (restype = 'standby') AS standby
FROM clean_supplycurve s JOIN clean_restechupperbound b USING (tech)
WHERE restype IN ('spinning', 'regulating', 'standby')
GROUP BY ALL
