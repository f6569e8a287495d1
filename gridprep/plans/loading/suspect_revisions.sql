WITH compared AS (
    SELECT region, hour, delivery_id, line_no, s.value AS stored, w.value AS delivered,
           log10(abs(nullif(w.value, 0) / nullif(s.value, 0))) AS decades
    FROM clean_baseload s JOIN winning_records w ON region = integers[1] AND hour = integers[2]
    WHERE resource = 'baseload'
)
SELECT * EXCLUDE (decades), if(abs(decades) > 0.5, 'scale', 'sign') AS suspicion
FROM compared
WHERE abs(decades - round(decades)) <= 0.05 AND (abs(decades) > 0.5 OR stored * delivered < 0)
