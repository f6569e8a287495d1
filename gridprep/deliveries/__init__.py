"""Validation and ingestion of delivered CSV files.

Functions in this package take a DataFrame of raw lines: one row per (`delivery_id`, `path`,
`line_no`), with the text in `line` and the arrival time in `received_at`. Delivery ids increase
in issue order.
"""

FILE_KEY = ["delivery_id", "path"]
# When records share a key, the last one in this sort order takes precedence.
ISSUE_SORT_COLUMNS = ["delivery_id", "line_no"]
