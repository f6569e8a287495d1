"""Content-based detection of duplicate files in deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, zeroifnull

from gridprep.deliveries import FILE_KEY
from gridprep.deliveries.records import LINES_PER_TASK, join_file_lines
from gridprep.functions.numbers import fingerprint, floor_div
from gridprep.operators.ordering import preceding_rows_window
from gridprep.operators.skew import salt_by, with_group_aggregates
from gridprep.workspace import materialize


def _renumber_lines(lines: DataFrame) -> DataFrame:
    """Renumber each file's lines consecutively, in chunks to bound the window partition size."""
    chunk_keys = [*FILE_KEY, "stretch"]
    chunked_df = lines.withColumn("stretch", floor_div(col("line_no"), LINES_PER_TASK))
    preceding_window = preceding_rows_window(FILE_KEY, ["stretch"])
    offsets_df = chunked_df.groupBy(*chunk_keys).agg(
        F.sum(count("*")).over(preceding_window).alias("lines_before")
    )
    row_number = F.row_number().over(Window.partitionBy(*chunk_keys).orderBy("line_no"))
    return chunked_df.join(offsets_df, chunk_keys).withColumn(
        "line_no", zeroifnull("lines_before") + row_number
    )


def _fingerprint_files(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*FILE_KEY).agg(
        fingerprint("line_no", "line").alias("content"),
        count("*").alias("n_lines"),
        F.max("line_no").alias("last_line"),
        ((F.min("line_no") == 1) & (F.max("line_no") == count("*"))).alias("gapless"),
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return files whose lines exactly match an earlier file's, each with the first occurrence.

    Files are compared by a 128-bit digest aggregated line by line, so no task loads a whole file.
    """
    fingerprints_df = materialize(_fingerprint_files(lines))
    files_df = fingerprints_df.filter("gapless")
    with_gaps_df = fingerprints_df.filter("NOT gapless")
    if not with_gaps_df.isEmpty():
        renumbered_df = _renumber_lines(
            join_file_lines(lines, with_gaps_df.select(*FILE_KEY, "last_line"))
        )
        files_df = files_df.unionByName(materialize(_fingerprint_files(renumbered_df)))

    content_groups_df = with_group_aggregates(
        files_df,
        ["content", "n_lines"],
        salt_by("delivery_id"),
        F.min(struct(*FILE_KEY)).alias("first"),
        count("*").alias("n_copies"),
    )
    return content_groups_df.filter(struct(*FILE_KEY) != col("first")).selectExpr(
        *FILE_KEY,
        "first.delivery_id AS first_delivery_id",
        "first.path AS first_path",
        "n_lines",
        "n_copies",
    )
