"""Shared final step of both span deduplicators: map duplicate positions back to documents."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from gridprep.llm.arrays import covered_spans
from gridprep.llm.blocks import TextBlocks
from gridprep.llm.frames import ddl_to_arrow_schema, unique_column_name

SPANS_SCHEMA = "array<struct<start: long, stop: long>>"


def spans_by_document(
    positions: np.ndarray, offsets: np.ndarray, width: int
) -> list[list[tuple]]:
    """Merge the windows at `positions` into maximal (start, stop) spans for each document."""
    bounds = np.searchsorted(positions, offsets)
    spans = [[] for _ in offsets[1:]]
    for i in np.flatnonzero(np.diff(bounds)):
        starts, stops = covered_spans(
            positions[bounds[i] : bounds[i + 1]] - offsets[i], width
        )
        spans[i] = list(zip(starts.tolist(), stops.tolist(), strict=True))
    return spans


def without_spans(text: bytes, spans: list[tuple]) -> bytes:
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
    )


def remove_repeated_spans(
    docs: DataFrame,
    blocks: TextBlocks,
    duplicates: DataFrame,
    remove_spans: Callable[[pa.Table, pa.Table], list],
    fields_ddl: str,
) -> DataFrame:
    """Return `docs` with the columns declared in `fields_ddl`.

    `remove_spans` computes these columns from each block and its rows in `duplicates`.
    """
    added_schema = ddl_to_arrow_schema(fields_ddl)

    def process_block(_: int, block: pa.Table, block_duplicates: pa.Table) -> pa.Table:
        result = pa.table(remove_spans(block, block_duplicates), schema=added_schema)
        return result.append_column("text", block["text"]).append_column(
            "rest", block["rest"]
        )

    schema = (
        StructType.fromDDL(fields_ddl)
        .add("text", "string")
        .add(blocks.rows.schema["rest"])
    )
    input_cols = [
        (col("text") if name.lower() == "text" else col("rest")[name]).alias(name)
        for name in docs.columns
    ]
    temp_col = unique_column_name()
    return (
        blocks.revisit(duplicates, process_block, schema)
        .select(*input_cols, struct(*added_schema.names).alias(temp_col))
        .withColumns({name: col(temp_col)[name] for name in added_schema.names})
        .drop(temp_col)
    )
