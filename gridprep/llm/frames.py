"""DataFrame utilities shared by the operators."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    spark_partition_id,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridprep.workspace import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SLICE_VALUES = 1 << 15
_PARTITIONS_PER_SUM = 256
_SLICE_SCHEMA = "start long, values binary"


def unique_column_name() -> str:
    """Generate a column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing any with the same names.

    The struct passes through a generator so that Catalyst does not inline it into later filters.
    """
    struct_col = unique_column_name()
    nested_df = rows.withColumn(struct_col, struct).withColumn(
        struct_col, explode(array(struct_col))
    )
    field_names = nested_df.schema[struct_col].dataType.names
    return nested_df.withColumns(
        {name: col(struct_col)[name] for name in field_names}
    ).drop(struct_col)


def with_columns_no_inline(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but prevent Catalyst from inlining them downstream."""
    return with_struct_fields(
        rows, F.struct(*(value.alias(name) for name, value in columns.items()))
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few thousand local rows, avoiding the plan bloat of a literal."""
    schema = ddl_to_arrow_schema(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def materialize_and_release(rows: DataFrame, within: str | None = None) -> DataFrame:
    """Run `materialize` and have Spark delete the query's shuffle files as soon as it finishes."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, within)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def sum_over_partitions(
    rows: DataFrame,
    compute_vector: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum one vector per partition, using a two-level tree aggregation for each vector slice.

    Only the final sum is collected to the driver.
    """
    schema = ddl_to_arrow_schema(_SLICE_SCHEMA)

    def emit_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = compute_vector(batches).astype(np.float64).ravel()
        for start in range(0, size, _SLICE_VALUES):
            if (values := vector[start : start + _SLICE_VALUES]).any():
                yield pa.record_batch([[start], [values.tobytes()]], schema=schema)

    def sum_slices(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(x.as_buffer()) for batch in batches for x in batch["values"]
        )
        yield pa.record_batch([[key[0].as_py()], [total.tobytes()]], schema=schema)

    partition_group = floor(spark_partition_id() / _PARTITIONS_PER_SUM)
    slices_df = rows.mapInArrow(emit_slices, _SLICE_SCHEMA).withColumn(
        "team", partition_group
    )
    subtotals_df = slices_df.groupBy("start", "team").applyInArrow(
        sum_slices, _SLICE_SCHEMA
    )
    total = np.zeros(size)
    for start, values in (
        subtotals_df.groupBy("start").applyInArrow(sum_slices, _SLICE_SCHEMA).collect()
    ):
        total[start : start + _SLICE_VALUES] = np.frombuffer(values)
    return total
