"""Hash-partition documents into blocks of a few megabytes for multi-pass jobs.

A document's block depends only on its ID and text, and rows within a block are sorted
deterministically. Offsets within a block are therefore stable across passes and task retries.
Tasks exchange these offsets instead of text, and all passes of a query reuse the same shuffle.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

BLOCK_BYTES = 4 << 20
# Maximum number of tasks that one task sends packets to. Larger fan-outs use additional stages.
FAN_OUT = 512


def choose_partition_count(df: DataFrame, total_size: int, target_size: int) -> int:
    """Return the partition count for `target_size`, increasing it if cores would be left idle."""
    target_parallelism = 2 * df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(total_size / target_size),
        min(target_parallelism, 16 * total_size // target_size),
    )


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    ).combine_chunks()


@dataclass(frozen=True)
class TextBlocks:
    """Documents partitioned into blocks.

    `rows` contains `block`, `doc_id`, `text` and a `rest` struct holding the other columns.
    """

    rows: DataFrame
    n_bytes: int
    n_blocks: int

    @classmethod
    def of(cls, docs_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> "TextBlocks":
        n_bytes = docs_df.agg(
            zeroifnull(F.sum(octet_length("text"))) + count("*")
        ).first()[0]
        n_blocks = choose_partition_count(docs_df, n_bytes, block_bytes)
        blocks_df = docs_df.select(
            pmod(xxhash64("doc_id", "text"), lit(n_blocks)).alias("block"),
            col("doc_id").cast("long").alias("doc_id"),
            col("text").cast("string").alias("text"),
            struct("*").dropFields("text").alias("rest"),
        )
        return cls(blocks_df, n_bytes, n_blocks)

    def visit(
        self, func: Callable[[int, pa.Table], pa.Table], schema: str | StructType
    ) -> DataFrame:
        """Apply `func` to each block, passing the block ID and its documents sorted by `doc_id`."""

        def process_block(key, block):
            return func(key[0].as_py(), _sort_block(block))

        return self.rows.groupBy("block").applyInArrow(process_block, schema)

    def revisit(
        self,
        other_df: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Like `visit`, but also pass `func` the rows of `other_df`, cogrouped by `block`."""

        def process_block(key, block, other_rows):
            return func(key[0].as_py(), _sort_block(block), other_rows)

        cogrouped = self.rows.groupBy("block").cogroup(other_df.groupBy("block"))
        return cogrouped.applyInArrow(process_block, schema)
