"""Batch jobs for the `sum` command and its two steps, parsing and addition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, split

from gridprep.deliveries import FILE_KEY
from gridprep.functions import arguments
from gridprep.operators import calls
from gridprep.sources.opening import open_package


def _read_argument_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the first two comma-separated fields of each non-header line as an argument pair."""
    lines_df = open_package(spark, folder).lines().filter("line_no > 1")
    return lines_df.withColumn("pieces", split("line", ",", 3)).selectExpr(
        *FILE_KEY,
        "line_no",
        "nullif(get(pieces, 0), '') AS alpha",
        "nullif(get(pieces, 1), '') AS beta",
    )


def parse_ints(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly parse the first two fields of each delivered data line as integers."""
    return calls.parse_ints(_read_argument_pairs(spark, folder), ["alpha", "beta"])


def pair_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Add the supply curve's integer `tech` and `step` columns row by row."""
    steps_df = open_package(spark, folder).raw("supplycurve").drop("supplycurve")
    return steps_df.withColumn("result", arguments.pair_sum(col("tech"), col("step")))


def pair_sum_command(spark: SparkSession, folder: str) -> DataFrame:
    """Run `sum` on each delivered data line: parse, add and report the result or error."""
    return calls.run_pair_sums(_read_argument_pairs(spark, folder))
