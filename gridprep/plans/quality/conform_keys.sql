SELECT resource, region, region1, tech, step, year, season, hour, value, n_bad FROM conformed_rows
