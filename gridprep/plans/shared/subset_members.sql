-- The subsets that each technology is flagged for.
SELECT DISTINCT tech, 'T' || name[2:] AS subset
FROM tech_subsets UNPIVOT (flag FOR name IN (
    t_conv, t_re, t_hydro, t_stor, t_vre, t_wind, t_solar, t_h2, t_disp, t_gen
))
WHERE tech IS NOT NULL AND lower(trim(flag, ' ')) NOT IN ('', '0', 'false', 'n', 'no')
