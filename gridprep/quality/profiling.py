"""Data profiling: counts and value distributions for entire resources."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    stddev_pop,
    when,
    xxhash64,
    zeroifnull,
)

from gridprep.catalog import Catalog, FieldSpec
from gridprep.functions.keys import has_full_key
from gridprep.functions.numbers import finite_or_null, is_finite
from gridprep.operators.axes import literal_dataframe, stack
from gridprep.operators.keys import filter_valid_keys
from gridprep.operators.ordering import exact_median, median_bracket
from gridprep.quality.integrity import LongTables
from gridprep.workspace import materialize

STATISTICS = ("min", "max", "mean", "median", "sd")
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# 2^14 registers give a standard error of 0.8 percent in 16 KB.
SKETCH_BITS = 14
_DEFAULT_LITERALS = {"integer": "0L", "number": "0D", "string": "''"}


def profile_measures(df: DataFrame, resources: Sequence[str]) -> DataFrame:
    """Count each resource's invalid measures and compute summary statistics for the finite ones.

    `df` has the columns `resource` and `value`. The median is exact and is computed in a second
    scan, without sorting or collecting an entire resource.
    """
    value = col("value")
    finite_value = col("usable")
    measures_df = df.select("resource", "value", finite_or_null(value).alias("usable"))
    counts = {
        "n_rows": F.count("*"),
        "n_null": F.count("*") - F.count(value),
        "n_nonfinite": F.count(value) - F.count(finite_value),
        "n_negative": count_if(finite_value < 0),
    }
    summary = materialize(
        measures_df.groupBy("resource").agg(
            *(count.alias(name) for name, count in counts.items()),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            avg(finite_value).alias("mean_value"),
            stddev_pop(finite_value).alias("sd_value"),
            median_bracket(finite_value).alias("bracket"),
        )
    )
    medians = exact_median(
        measures_df.filter(finite_value.isNotNull()), ["resource"], "usable", summary
    )
    return (
        literal_dataframe(
            df.sparkSession, [[name] for name in resources], "resource string"
        )
        .join(summary, "resource", "left")
        .join(medians, "resource", "left")
        .fillna(0, list(counts))
        .withColumnRenamed("median", "median_value")
        .select("resource", *counts, *(f"{name}_value" for name in STATISTICS))
    )


def _cells(
    df: DataFrame, fields: Mapping[int, FieldSpec], field_types: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per cell, with a value column per type to avoid casting.

    The value columns are never null because Spark's fast hash map does not support null keys.
    Only the field IDs are exploded, which avoids per-row allocations.
    """

    def build_case_expr(expressions: Mapping[int, str]) -> str:
        branches = " ".join(
            f"WHEN {field_id} THEN {expr}" for field_id, expr in expressions.items()
        )
        return f"CASE _field {branches} END" if expressions else "NULL"

    def build_value_expr(field_type: str) -> str:
        case_expr = build_case_expr(
            {
                field_id: f"`{f.column}`"
                for field_id, f in fields.items()
                if f.type == field_type
            }
        )
        return f"coalesce({case_expr}, {_DEFAULT_LITERALS[field_type]}) AS {field_type}"

    is_null = build_case_expr(
        {field_id: f"`{field.column}` IS NULL" for field_id, field in fields.items()}
    )
    exploded_df = df.select("*", explode(lit(list(fields))).alias("_field"))
    return exploded_df.selectExpr(
        "_field AS field_id",
        f"{is_null} AS is_null",
        *map(build_value_expr, field_types),
    )


def profile_fields(tables: Mapping[str, DataFrame], catalog: Catalog) -> DataFrame:
    """Compute each field's range and row, null and exact distinct counts in one scan per table."""
    field_metadata, unpivoted = [], {}
    for resource in catalog:
        fields = dict(enumerate(resource.fields, len(field_metadata)))
        for position, field in enumerate(resource.fields, 1):
            field_metadata.append(
                (len(field_metadata), resource.name, position, field.name, field.type)
            )
        is_numeric = all(field.is_numeric for field in resource.fields)
        field_types = ("integer", "number") if is_numeric else tuple(_DEFAULT_LITERALS)
        unpivoted.setdefault(field_types, []).append(
            _cells(tables[resource.name], fields, field_types)
        )

    counts = (df.groupBy(*df.columns).count() for df in map(stack, unpivoted.values()))
    is_null = col("is_null")
    has_number = ~is_null & col("field_id").isin(
        [x[0] for x in field_metadata if x[-1] != "string"]
    )
    numeric_value = when(has_number, col("number") + col("integer"))
    statistics = (
        stack(counts)
        .groupBy("field_id")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(is_null, col("count"))).alias("n_null"),
            count_if(~is_null).alias("n_distinct"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )
    schema = "field_id int, resource string, position long, field string, type string"
    return (
        literal_dataframe(statistics.sparkSession, field_metadata, schema)
        .join(statistics, "field_id", "left")
        .fillna(0, ["n_rows", "n_null", "n_distinct"])
        .drop("field_id")
    )


def count_dropped_rows(tables: LongTables) -> DataFrame:
    """Count the raw rows per resource that cleaning drops for an invalid key or measure."""
    has_valid_key = col("keyed")
    has_valid_measure = col("measured")
    flagged_dfs = (
        df.select(
            "resource",
            has_full_key(catalog).alias("keyed"),
            finite_or_null(col("value")).isNotNull().alias("measured"),
        )
        for catalog, df in tables
    )
    return (
        stack(flagged_dfs)
        .groupBy("resource")
        .agg(
            F.count("*").alias("n_rows"),
            count_if(~has_valid_key).alias("n_bad_key"),
            count_if(has_valid_key & ~has_valid_measure).alias("n_bad_measure"),
        )
    )


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 1e-3,
) -> DataFrame:
    """Estimate percentiles of each group's finite measures using a mergeable sketch."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(measure, fractions, accuracy=round(4 / rank_error))
    quantiles_df = (
        filter_valid_keys(df, group_cols)
        .filter(is_finite(measure))
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n_values"), quantiles.alias("value"))
        .withColumn("percentile", lit(list(percentiles)).cast("array<long>"))
    )
    return quantiles_df.select(
        *group_cols, "n_values", inline(arrays_zip("percentile", "value"))
    )


def approx_key_counts(tables: Mapping[str, DataFrame], catalog: Catalog) -> DataFrame:
    """Estimate distinct key and region counts per table, plus a total labelled 'all'.

    Only HyperLogLog sketches are shuffled, and the total merges them instead of scanning again.
    """

    def hash_keys(name: str) -> DataFrame:
        keys = catalog[name].key_columns
        return filter_valid_keys(tables[name], keys).select(
            lit(name).alias("resource"),
            xxhash64(lit(name), *keys).alias("key"),
            "region",
        )

    hashed_df = stack(map(hash_keys, tables))
    sketches = hashed_df.groupBy("resource").agg(
        F.count("*").alias("n_rows"),
        hll_sketch_agg("key", SKETCH_BITS).alias("keys"),
        hll_sketch_agg("region", SKETCH_BITS).alias("regions"),
    )
    resources_df = literal_dataframe(
        hashed_df.sparkSession, [[name] for name in tables], "resource string"
    )
    return (
        stack([sketches, resources_df])
        .withColumn("resource", explode(array("resource", lit("all"))))
        .groupBy("resource")
        .agg(
            zeroifnull(F.sum("n_rows")).alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("keys")).alias("n_keys"),
            hll_sketch_estimate(hll_union_agg("regions")).alias("n_regions"),
        )
    )
