SELECT region, season, tech, step, year, supplyprice FROM supplyprice
