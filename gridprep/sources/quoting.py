"""Reassemble multiline CSV records (quoted line breaks) from files read in parallel splits.

Quotes come in pairs, so a line with an odd quote count opens or closes a multiline record. A line
starts inside a record if an odd number of such lines precede it, counting both its own split and
the file's earlier splits, which need only one count each. Only splits containing part of a
multiline record are shuffled, and no task needs more than one split or record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    octet_length,
    regexp_replace,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    zeroifnull,
)

from gridprep.functions.cells import is_well_quoted
from gridprep.operators.axes import stack
from gridprep.operators.ordering import preceding_rows_window
from gridprep.operators.skew import salt_by, salted_join
from gridprep.sources.splits import SPLIT_KEY, scan_text
from gridprep.workspace import materialize

MAX_RECORD_BYTES = 1 << 24
# Per-line overhead added to the text size, which also bounds the number of lines in a record.
_LINE_BYTES = 64
_RECORD_KEY = ["file", "record"]


def _has_odd_quote_count() -> Column:
    return expr(
        """(octet_length(line) - octet_length(replace(line, '"', ''))) % 2 = 1"""
    )


def _merge_record_lines(fragments: DataFrame) -> DataFrame:
    """Merge each correctly quoted record into its first line, leaving its other lines empty."""
    sorted_fragments = sort_array(
        collect_list(struct("split", "row", "received_at", "line"))
    )
    record_text = array_join("pieces.line", "\n")

    def rewrite_line(fragment: Column, index: Column) -> Column:
        return fragment.withField("line", when(index == 0, record_text).otherwise(""))

    merged_lines = when(
        is_well_quoted(_strip_carriage_return(record_text)),
        transform("pieces", rewrite_line),
    )
    records = fragments.groupBy(*_RECORD_KEY).agg(sorted_fragments.alias("pieces"))
    return records.select("file", inline(merged_lines.otherwise(col("pieces"))))


def _strip_carriage_return(line: Column) -> Column:
    return regexp_replace(line, r"\r\z", "")


def _merge_multiline_records(lines: DataFrame, max_record_bytes: int) -> DataFrame:
    n_odd = count_if(_has_odd_quote_count())
    n_odd_before_split = zeroifnull(
        F.sum(n_odd).over(preceding_rows_window(["file"], ["split"]))
    )
    splits = lines.groupBy(*SPLIT_KEY).agg(
        n_odd.alias("n_odd"), n_odd_before_split.alias("earlier")
    )
    affected_splits = materialize(splits.filter("n_odd > 0 OR earlier % 2 = 1"))

    n_odd_before_line = col("earlier") + n_odd.over(
        preceding_rows_window(SPLIT_KEY, ["row"])
    )
    record_id = when(
        _has_odd_quote_count() | (n_odd_before_line % 2 == 1),
        shiftright(n_odd_before_line, 1),
    ).alias("record")
    tagged_df = materialize(
        lines.join(affected_splits, SPLIT_KEY).select(*lines.columns, record_id)
    )
    size = F.sum(octet_length("line") + _LINE_BYTES).alias("size")
    record_sizes = (
        tagged_df.filter("record IS NOT NULL").groupBy(*_RECORD_KEY).agg(size)
    )
    oversized_records = materialize(record_sizes.filter(col("size") > max_record_bytes))
    flagged_df = salted_join(
        tagged_df, oversized_records, _RECORD_KEY, salt_by("split"), "left"
    )
    is_mergeable = expr("record IS NOT NULL AND size IS NULL")
    unaffected_df = lines.join(affected_splits, SPLIT_KEY, "left_anti")
    combined_df = stack(
        [
            unaffected_df,
            flagged_df.filter(~is_mergeable),
            _merge_record_lines(flagged_df.filter(is_mergeable)),
        ]
    )
    # Using the partition ID blocks predicate pushdown, so later checks never see unmerged lines.
    line = when(spark_partition_id() >= 0, _strip_carriage_return(col("line")))
    return combined_df.withColumn("line", line).select(*lines.columns)


def scan_records(
    spark: SparkSession,
    paths: Sequence[str],
    encoding: str = "utf-8",
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read files like `scan_text`, merging each multiline record into its first `line`.

    Embedded line breaks are preserved exactly, and continuation lines are left empty so that line
    numbers do not change. If multiline records are present, records must end in LF or CRLF. Lines
    that a stray quote would merge into a misquoted or oversized record are left unchanged, so
    those with an odd quote count remain misquoted.
    """
    lines = scan_text(spark, paths, encoding)
    if lines.filter(_has_odd_quote_count()).isEmpty():
        return lines
    return _merge_multiline_records(
        scan_text(spark, paths, encoding, "\n"), max_record_bytes
    )
