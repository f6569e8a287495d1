SELECT region, year, hour, load FROM hourly_load
