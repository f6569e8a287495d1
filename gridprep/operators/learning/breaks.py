"""One-dimensional classification by natural breaks.

Spark aggregates each group into a fine-grained histogram, and dynamic programming finds the optimal
split of its bins (Fisher, 1958). If the within-bin variance is too high to guarantee a good split,
as happens with extreme outliers, each class is rebinned within its own range.
"""

from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, lit, try_divide, var_pop

from gridprep.operators.axes import collect_bounded, literal_dataframe

BINS = 1024
# If within-bin error is at most this fraction of the total, a split is within 7 percent of optimal.
HIDDEN_SHARE = 1e-3
_CLASSES_SCHEMA = "grade long, low double, high double, mean double, n_values long"


def _find_optimal_breaks(
    counts: np.ndarray, means: np.ndarray, k: int
) -> tuple[list[int], float]:
    """Return the start bins of the `k` segments that minimize squared error, and that error."""
    n_bins = len(counts)
    # Offsetting by each segment's first bin keeps the sums precise despite extreme outliers.
    offsets = np.triu(means - means[:, None])
    n = np.triu(np.broadcast_to(counts, (n_bins, n_bins))).cumsum(axis=1)
    sums, sums_of_squares = (
        (counts * offsets**power).cumsum(axis=1) for power in (1, 2)
    )
    cost = np.where(n > 0, sums_of_squares - sums**2 / np.maximum(n, 1), np.inf)

    min_cost, backpointers = cost[0], []
    for _ in range(k - 1):
        candidate_costs = min_cost[:-1, None] + cost[1:]
        backpointers.append(candidate_costs.argmin(axis=0) + 1)
        min_cost = candidate_costs.min(axis=0)
    starts = [n_bins]
    for pointers in reversed(backpointers):
        starts.append(pointers[starts[-1] - 1])
    return [0, *reversed(starts[1:])], min_cost[-1]


def _split_bins(key: tuple, bins: pd.DataFrame, k: int) -> pd.DataFrame:
    bins = bins.sort_values("low")
    starts, between_bin_error = _find_optimal_breaks(
        bins["n"].to_numpy(), bins["mean"].to_numpy(), min(k, len(bins))
    )
    within_bin_error = bins["error"].sum()
    segments = [bins.iloc[start:end] for start, end in pairwise([*starts, len(bins)])]
    rows = []
    for grade, segment in enumerate(reversed(segments), 1):
        low = segment["low"].min()
        high = segment["high"].max()
        mean = np.clip(np.average(segment["mean"], weights=segment["n"]), low, high)
        rows.append(
            (
                *key,
                grade,
                low,
                high,
                mean,
                segment["n"].sum(),
                between_bin_error + within_bin_error,
                within_bin_error,
            )
        )
    return pd.DataFrame(rows)


def classify(df: DataFrame, classes: DataFrame, by: str, value_col: str) -> DataFrame:
    """Join each row to the class whose range contains its value."""
    return df.join(classes, by).where(col(value_col).between(col("low"), col("high")))


def natural_breaks(df: DataFrame, by: str, value_col: str, k: int) -> DataFrame:
    """Split each group's values into `k` ranges, or one per distinct value if there are fewer.

    Returns each class's `grade` (1 for the highest values), `low`, `high`, `mean` and `n_values`.
    `by` must be a low-cardinality integer column. `df` is scanned several times.
    """
    spark, measure = df.sparkSession, col(value_col)
    schema = f"{by} long, {_CLASSES_SCHEMA}, error double, hidden double"
    ranges = df.groupBy(by).agg(
        lit(1).alias("grade"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
    )
    classes = literal_dataframe(
        spark, collect_bounded(ranges), f"{by} long, grade int, low double, high double"
    )
    bins_per_class, previous_errors = BINS, {}
    while True:
        normalized = try_divide(measure - col("low"), col("high") - col("low"))
        bins = (
            classify(df, classes, by, value_col)
            .groupBy(by, "grade", floor(normalized * bins_per_class).alias("bin"))
            .agg(
                count("*").alias("n"),
                F.min(value_col).alias("low"),
                F.max(value_col).alias("high"),
                avg(value_col).alias("mean"),
                (var_pop(value_col) * count("*")).alias("error"),
            )
        )
        split_df = bins.groupBy(by).applyInPandas(
            lambda key, group_bins: _split_bins(key, group_bins, k), schema
        )
        class_rows = collect_bounded(split_df)
        classes = literal_dataframe(spark, class_rows, schema).drop("error", "hidden")
        if all(
            row.hidden <= HIDDEN_SHARE * row.error
            or row.error >= (1 - HIDDEN_SHARE) * previous_errors.get(row[by], np.inf)
            for row in class_rows
        ):
            return classes
        bins_per_class, previous_errors = BINS // k, {
            row[by]: row.error for row in class_rows
        }
