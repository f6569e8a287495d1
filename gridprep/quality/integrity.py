"""Checks for a package's implied but unenforced constraints: uniqueness, references, coverage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    bit_or,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_entries,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from gridprep.catalog import Catalog
from gridprep.functions.arrays import typed_literal
from gridprep.functions.keys import has_full_key, key_text
from gridprep.functions.numbers import floor_div, is_finite
from gridprep.operators.axes import literal_dataframe, members, stack
from gridprep.operators.keys import (
    conform_keys,
    find_duplicate_buckets,
    key_bucket,
    filter_valid_keys,
)
from gridprep.workspace import materialize

DOMAIN_LANES = 1024
KEYS_PER_BUCKET = 16
DUPLICATES_SCHEMA = "resource string, key_text string, n_rows long, n_values long"

LongTables = Sequence[tuple[Catalog, DataFrame]]


def _bucket_by_key(catalog: Catalog, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their key bucket (`_stretch`), and the buckets with duplicate keys."""
    integer_keys = [name for name, dtype in df.dtypes if dtype in ("bigint", "int")]
    bucket_dim = max(
        reversed(integer_keys),
        key=lambda name: len(catalog.dimensions[name]),
        default=None,
    )
    position = zeroifnull(bucket_dim) if bucket_dim else lit(0)
    indexed_df = df.withColumns(
        {"_at": position, "_part": floor_div(position, KEYS_PER_BUCKET)}
    )
    keys = [
        "resource",
        *(name for name in catalog.dimensions if name != bucket_dim),
        "_part",
        "_at",
    ]
    bucketed_df = indexed_df.select(
        *df.columns, key_bucket(keys, "_at").alias("_stretch")
    )
    return bucketed_df, find_duplicate_buckets(indexed_df, keys, "_at")


def check_unique(tables: LongTables) -> DataFrame:
    """Return the duplicate keys in `Package.long_tables` with row and distinct measure counts.

    `n_values` above one indicates conflicting values rather than exact duplicates. Duplicates are
    first detected per bucket of adjacent keys, and only rows in the affected buckets are grouped
    by key. A table without duplicates is read once, and its rows are never shuffled.
    """
    bucketed_dfs, duplicate_bucket_dfs = zip(
        *(
            _bucket_by_key(catalog, df.filter(has_full_key(catalog)))
            for catalog, df in tables
        ),
        strict=True,
    )
    duplicate_buckets = materialize(
        stack(
            df.withColumn("table", lit(i)) for i, df in enumerate(duplicate_bucket_dfs)
        )
    )

    def count_duplicates(table_index: int) -> DataFrame:
        catalog, _ = tables[table_index]
        # A hash join holds only a task's duplicate buckets; a merge join would sort all its rows.
        table_buckets = duplicate_buckets.filter(col("table") == table_index).hint(
            "shuffle_hash"
        )
        return (
            bucketed_dfs[table_index]
            .join(table_buckets, "_stretch", "left_semi")
            .groupBy("resource", *catalog.dimensions)
            .agg(count("*").alias("n_rows"), count_distinct("value").alias("n_values"))
            .filter("n_rows > 1")
            .select(
                "resource", key_text(catalog).alias("key_text"), "n_rows", "n_values"
            )
        )

    empty_df = literal_dataframe(duplicate_buckets.sparkSession, [], DUPLICATES_SCHEMA)
    return stack(
        [empty_df, *map(count_duplicates, members(duplicate_buckets, "table"))]
    )


def check_references(
    child: DataFrame, parent: DataFrame, on: Mapping[str, str]
) -> DataFrame:
    """Return the `child` keys missing from `parent`, with `n_rows`. Invalid keys are skipped.

    `on` maps child columns to parent columns. Both sides are reduced to one row per key before
    the join, so a hot key cannot cause skew.
    """
    keys = list(on)
    child_counts = (
        filter_valid_keys(child, keys).groupBy(*keys).agg(count("*").alias("n_rows"))
    )
    parent_keys = filter_valid_keys(
        parent.select(*on.values()).toDF(*keys), keys
    ).distinct()
    return child_counts.join(parent_keys, keys, "left_anti")


def check_coverage(
    df: DataFrame,
    keys: Sequence[str],
    dimension: str,
    domain: Sequence[int] | None = None,
) -> DataFrame:
    """Return the `domain` values missing from each series in the integer column `dimension`.

    The domain defaults to all values observed in the table. Each series is aggregated into a
    bitmap with one bit per value before the shuffle, regardless of its row count.
    """
    df = conform_keys(df, [dimension])
    value = col(dimension)
    word = shiftright(value, 6)
    bit = expr(f"shiftleft(1L, int(`{dimension}` & 63))")
    bits = bit_or(bit).alias("bits")
    domain_word = word if domain is None else when(value.isin(list(domain)), word)
    observed_df = (
        filter_valid_keys(df, keys).groupBy(*keys, domain_word.alias("word")).agg(bits)
    )
    if domain is None:
        expected_df = df.filter(value.isNotNull()).groupBy(word.alias("word")).agg(bits)
        return _find_missing_bits(
            materialize(observed_df), expected_df, keys, dimension
        )
    entry = when(isnotnull("word"), struct("word", "bits"))
    return (
        observed_df.groupBy(*keys)
        .agg(map_from_entries(collect_list(entry)).alias("seen"))
        .withColumn(
            dimension, explode(typed_literal(sorted(set(domain)), "array<long>"))
        )
        .filter(zeroifnull(try_element_at("seen", word)).bitwiseAND(bit) == 0)
        .drop("seen")
    )


def _find_missing_bits(
    observed_df: DataFrame, expected_df: DataFrame, keys: Sequence[str], dimension: str
) -> DataFrame:
    """Find each series' missing values in a domain derived from the data, of unbounded size."""
    salts = explode(sequence(lit(0), lit(DOMAIN_LANES - 1))).alias("lane")
    series_df = observed_df.select(
        *keys, pmod(F.hash(*keys), lit(DOMAIN_LANES)).alias("lane")
    ).distinct()
    return (
        series_df.join(
            expected_df.select("word", col("bits").alias("wanted"), salts), "lane"
        )
        .join(observed_df, [*keys, "word"], "left")
        .withColumn("lacking", expr("wanted & ~zeroifnull(bits)"))
        .filter("lacking != 0")
        .withColumn("place", explode(sequence(lit(0), lit(63))))
        .filter("bit_get(lacking, place) = 1")
        .select(*keys, expr("shiftleft(word, 6) + place").alias(dimension))
    )


def build_dimension_members(tables: LongTables, catalog: Catalog) -> DataFrame:
    """List the distinct members of every dimension in `Package.long_tables`.

    `n_tables` counts the resources containing a member. `in_all` is true if the member appears in
    every catalog resource that has the dimension.
    """

    def get_distinct_members(table_catalog: Catalog, df: DataFrame) -> DataFrame:
        names = list(table_catalog.dimensions)
        # Deduplicate in the native types so that only the few distinct members are cast to string.
        grouping_sets = [["resource", name] for name in names]
        distinct_df = df.groupingSets(grouping_sets, "resource", *names).count()
        string_df = distinct_df.select(
            "resource", *(col(name).cast("string") for name in names)
        )
        return string_df.unpivot("resource", names, "dimension", "member").filter(
            "member IS NOT NULL"
        )

    counts = {
        dimension: len(resources) for dimension, resources in catalog.dimensions.items()
    }
    resource_counts = typed_literal(counts, "map<string, long>")
    return (
        stack(get_distinct_members(table_catalog, df) for table_catalog, df in tables)
        .groupBy("dimension", "member")
        .agg(count("*").alias("n_tables"))
        .withColumn("in_all", col("n_tables") == resource_counts[col("dimension")])
    )


def check_region_readiness(tables: LongTables, required: Sequence[str]) -> DataFrame:
    """For every region in the data, report the `required` resources with no valid row for it.

    `missing` lists them alphabetically, and a region is `ready` if none are missing.
    """
    region_resources = stack(
        df.select(
            "region",
            when(has_full_key(catalog) & is_finite("value"), col("resource")).alias(
                "resource"
            ),
        )
        for catalog, df in tables
    )
    missing = array_except(lit(sorted(required)), collect_list("resource"))
    return (
        region_resources.filter("region IS NOT NULL")
        .distinct()
        .groupBy("region")
        .agg(
            count("resource").alias("n_resources"),
            array_join(missing, ", ").alias("missing"),
            (size(missing) == 0).alias("ready"),
        )
    )


def check_shares(
    df: DataFrame, group_cols: Sequence[str], share_col: str, tolerance: float = 1e-6
) -> DataFrame:
    """Sum each group's shares into `total` and flag it `ok` if within `tolerance` of one."""
    totals = (
        df.groupBy(*group_cols)
        .agg(F.sum(share_col).alias("total"))
        .filter("total IS NOT NULL")
    )
    return totals.withColumn("ok", F.abs(col("total") - 1) <= tolerance)
