-- Load less wind and solar output, and its change since the hour before.
WITH net AS (
    SELECT region, year, hour, load, coalesce(sum(output), 0) AS generation,
           load - coalesce(sum(output), 0) AS net_load
    FROM hourly_load LEFT JOIN site_hours USING (region, year, hour)
    GROUP BY region, year, hour, load
)
SELECT net.*, net.net_load - earlier.net_load AS ramp
FROM net LEFT JOIN net earlier
  ON earlier.region = net.region AND earlier.year = net.year AND earlier.hour = net.hour - 1
