SELECT region, year, hour, load,
       row_number() OVER curve AS position, cume_dist() OVER curve AS exceedance
FROM hourly_load
WINDOW curve AS (PARTITION BY region, year ORDER BY load DESC, hour)
