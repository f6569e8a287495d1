"""Helpers for small dimensions that do not grow with the data, such as years, hours or resources."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, inline
from pyspark.sql.types import ArrayType, StructType

from gridprep.functions.arrays import typed_literal

MAX_AXIS_ROWS = 100_000


def collect_bounded(df: DataFrame, limit: int = MAX_AXIS_ROWS) -> list[Row]:
    """Collect all rows to the driver, raising instead of truncating if there are over `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} rows of ({', '.join(df.columns)})")
    return rows


def members(df: DataFrame, column: str) -> list:
    """Return the distinct non-null values of a low-cardinality column, in ascending order."""
    values = df.select(column).filter(col(column).isNotNull()).distinct()
    return sorted(value for (value,) in collect_bounded(values))


def repeat_along(df: DataFrame, axis: DataFrame) -> DataFrame:
    """Return the Cartesian product of `df` and a small `axis`, without a join or shuffle."""
    entries = [row.asDict() for row in collect_bounded(axis)]
    return df.select("*", inline(typed_literal(entries, ArrayType(axis.schema))))


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan as a single literal."""
    struct = StructType.fromDDL(schema)
    entries = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.range(0, 1, 1, 1).select(
        inline(typed_literal(entries, ArrayType(struct)))
    )


def stack(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    dfs = list(tables)
    # Each union re-analyses the plan, so a balanced tree is much faster than a linear chain.
    while len(dfs) > 1:
        pairs = zip(dfs[::2], dfs[1::2], strict=False)
        unions = [
            left.unionByName(right, allowMissingColumns=True) for left, right in pairs
        ]
        dfs = unions + dfs[2 * len(unions) :]
    return dfs[0]
