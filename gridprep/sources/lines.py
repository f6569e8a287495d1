"""Convert between text files and the table of delivered lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    element_at,
    expr,
    lit,
    raise_error,
    replace,
    split,
    url_decode,
    zeroifnull,
)

from gridprep.deliveries import FILE_KEY
from gridprep.functions.numbers import floor_div
from gridprep.operators.ordering import preceding_rows_window
from gridprep.sources.splits import SPLIT_KEY, scan_text
from gridprep.workspace import materialize

LINES_PER_PART = 1 << 22


def compute_split_offsets(text_df: DataFrame) -> DataFrame:
    """Return each `scan_text` split with its line offset in the file, as `lines_before`."""
    line_offset = zeroifnull(
        F.sum(count("*")).over(preceding_rows_window(["file"], ["split"]))
    )
    return text_df.groupBy(*SPLIT_KEY).agg(line_offset.alias("lines_before"))


def add_line_numbers(text_df: DataFrame, splits: DataFrame | None = None) -> DataFrame:
    """Replace `split` and `row` with `line_no`, and add any extra columns from `splits`.

    `splits` defaults to `compute_split_offsets(text_df)`.
    """
    joined_df = text_df.join(
        materialize(compute_split_offsets(text_df) if splits is None else splits),
        SPLIT_KEY,
    )
    numbered_df = joined_df.withColumn("line_no", expr("lines_before + row"))
    return numbered_df.drop("split", "row", "lines_before")


def read_lines(
    spark: SparkSession, paths: Sequence[str], encoding: str = "utf-8"
) -> DataFrame:
    """Read the files at or under `paths` as rows of `file`, `line_no`, `line` and `received_at`.

    A zero-byte file yields one empty line so that its missing header is detected.
    """
    return add_line_numbers(scan_text(spark, paths, encoding))


def read_deliveries(
    spark: SparkSession,
    folder: str,
    encoding: str = "utf-8",
    known: DataFrame | None = None,
) -> DataFrame:
    """Read delivered lines from files laid out as `<folder>/<delivery_id>/<file name>`.

    Files listed in `known` (delivery_id, path) are skipped, and the rest are materialized once.
    """
    path_segments = split("file", "/")
    layout_error = raise_error(
        concat(lit("not in a numbered delivery folder: "), "file")
    )
    file_key_columns = {
        "delivery_id": coalesce(
            element_at(path_segments, -2).try_cast("long"), layout_error
        ),
        "path": url_decode(
            replace(element_at(path_segments, -1), lit("+"), lit("%2B"))
        ),
    }
    text_df = scan_text(spark, [folder], encoding).withColumns(file_key_columns)
    if known is not None:
        text_df = text_df.join(known.select(*FILE_KEY), FILE_KEY, "left_anti")
    return add_line_numbers(materialize(text_df)).select(
        *FILE_KEY, "line_no", "line", "received_at"
    )


def write_csv_files(
    lines: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write one resource's delivered files under `folder`, preserving line content and order.

    Large files are split into parts that each repeat the header, so no task writes more than
    `lines_per_part` records.
    """
    chunked_df = lines.withColumn("part", floor_div(col("line_no") - 1, lines_per_part))
    extra_parts = chunked_df.filter("part > 0").select("delivery_id", "part").distinct()
    headers = lines.filter("line_no = 1").join(extra_parts, "delivery_id")
    (
        chunked_df.unionByName(headers)
        .withColumn("delivery", concat_ws("-", "delivery_id", "part"))
        .repartition("delivery")
        .sortWithinPartitions("delivery", "line_no")
        .select("delivery", "line")
        .write.partitionBy("delivery")
        .text(folder)
    )
