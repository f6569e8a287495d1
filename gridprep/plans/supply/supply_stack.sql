SELECT region, year, season, tech, step, price, capacity, position, cum_from, cum_to
FROM merit_order
