"""Read text files in parallel with line positions, without a shuffle or Python workers.

Spark can number the rows within a partition at no cost, but it usually packs several splits into
one partition. A scan uses the file partitioning settings of the session that created it, so this
scan is created in a cloned session configured for one split per partition. The numbered splits are
then coalesced to match Spark's usual partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from gridprep.operators.axes import literal_dataframe
from gridprep.workspace import materialize

# Encodings with single-byte line breaks, which a splittable text scan requires.
LINE_ENCODINGS = ("utf-8", "us-ascii", "iso-8859-1")
SPLIT_KEY = ["file", "split"]
TEXT_SCHEMA = "file string, split long, row long, received_at timestamp, line string"
# The lower 33 bits of this ID are the row index within the partition.
_ROW_NUMBER_EXPR = f"(monotonically_increasing_id() & {2**33 - 1}) + 1"


def _clone_session(spark: SparkSession) -> SparkSession:
    cloned = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    cloned.conf.unset("spark.sql.files.maxPartitionNum")
    return cloned


def _set_split_size(session: SparkSession, n_bytes: int) -> None:
    """Set the partition size and open cost to the same value, giving one split per partition."""
    for setting in ("maxPartitionBytes", "openCostInBytes"):
        session.conf.set(f"spark.sql.files.{setting}", max(1, n_bytes))


def _normalize_uri(column: str) -> Column:
    return regexp_replace(column, "^([a-z0-9]+):///", "$1:/")


def _find_empty_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the zero-byte files, which a scan lists but skips. No file content is read."""
    scan = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    all_files = DataFrame(
        spark._jsparkSession.createDataset(input_files, encoder).toDF(), spark
    )
    nonempty_files = scan.select(_normalize_uri("_metadata.file_path"))
    # Materialize so a downstream check that fails on empty lines is not pushed below the join.
    return materialize(
        all_files.select(_normalize_uri("value").alias("file")).subtract(nonempty_files)
    )


def scan_text(
    spark: SparkSession,
    paths: Sequence[str],
    encoding: str = "utf-8",
    line_end: str | None = None,
) -> DataFrame:
    """Read `paths` recursively, returning each `line` with `file`, `split`, `row`, `received_at`.

    `split` is the split's starting byte offset, and `row` is the 1-based line number within it.
    Both are deterministic across evaluations. `line_end` is the line separator and defaults to any
    of LF, CR and CRLF. A zero-byte file yields one empty line so its missing header is detected.
    """
    if encoding.lower() not in LINE_ENCODINGS:
        raise ValueError(
            f"the encoding must be one of {LINE_ENCODINGS}, not {encoding!r}"
        )
    session = _clone_session(spark)
    scan = session.read.text(list(paths), lineSep=line_end, recursiveFileLookup=True)
    n_files = len(scan._jdf.inputFiles())
    query_execution = scan._jdf.queryExecution()
    n_bytes = query_execution.optimizedPlan().stats().sizeInBytes()
    _set_split_size(session, 2**60)
    n_nonempty_files = query_execution.toRdd().getNumPartitions()

    open_cost = spark._jconf.filesOpenCostInBytes()
    max_bytes = spark._jconf.filesMaxPartitionBytes()
    total_bytes = n_bytes + n_files * open_cost
    split_bytes = min(
        max_bytes,
        max(1, open_cost, total_bytes // spark.sparkContext.defaultParallelism),
    )
    _set_split_size(session, split_bytes)
    line_expr = (
        f"decode(binary(value), '{encoding}')"
        if encoding.lower() == "iso-8859-1"
        else "value"
    )
    position_exprs = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        _ROW_NUMBER_EXPR,
    )
    lines = scan.selectExpr(
        *position_exprs, "_metadata.file_modification_time", line_expr
    )
    coalesced = lines.coalesce(max(1, total_bytes // split_bytes))

    # A union inherits the session of its left DataFrame.
    if n_nonempty_files == n_files:
        return literal_dataframe(spark, [], TEXT_SCHEMA).limit(0).union(coalesced)
    empty_line_exprs = "0L AS split", "1L AS row", "now() AS received_at", "'' AS line"
    return (
        _find_empty_files(spark, paths)
        .selectExpr("file", *empty_line_exprs)
        .union(coalesced)
    )
