SELECT region, year, hour, load, generation, net_load, ramp FROM net_hours
