"""Derived inputs for the electricity model.

Functions here take resources as `Package.clean` returns them: integer keys, one row per key
and a finite measure under its declared name in lower case. An argument named `..._days` takes an
hourly resource as `Package.daily` returns it, packed into one row per day: `base_days` is the
base year's load, and `load_days` is that load projected to model years by `demand.project_load`.
"""

SITE_KEYS = ["region", "tech", "step"]
REGION_YEAR = ["region", "year"]
REGION_YEAR_DAY = ["region", "year", "day"]
REGION_YEAR_HOUR = ["region", "year", "hour"]

HOURS = range(1, 169)
SEASON_OF_HOUR = {hour: 1 + (hour - 1) * 4 // len(HOURS) for hour in HOURS}
HORIZON = range(2025, 2041)
