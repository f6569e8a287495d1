"""Imputation of parameters that a model run requires but its package lacks.

A missing value is imputed as the median of its *donors*: the known rows of the same resource with
the same technology, year and season. Donors come from the first non-empty scope: the same region,
linked regions, or the whole system. Imputed values are never used as donors.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    zeroifnull,
)

from gridprep.catalog import Catalog, Resource
from gridprep.functions.keys import key_text
from gridprep.functions.numbers import is_finite
from gridprep.model import SEASON_OF_HOUR
from gridprep.operators.axes import stack
from gridprep.operators.keys import filter_valid_keys
from gridprep.operators.medians import pooled_medians
from gridprep.operators.skew import hash_salt, salt_by, salted_join
from gridprep.sources.package import Package
from gridprep.sources.store import Store
from gridprep.workspace import run_concurrently, materialize

IMPUTATION_KEYS = ("tech", "year", "season")
KNOWN = "known"
_REGIONS_PER_SALT = 1 << 10


def _links(package: Package) -> DataFrame:
    return package.clean("tranlimit").filter("tranlimit > 0 AND region != region1")


def required_keys(package: Package) -> dict[str, DataFrame]:
    """Map each resource to rows with the keys that a run requires. Keys are not deduplicated."""
    package.clean_once("supplycurve", "tranlimit")
    active_steps = package.clean("supplycurve").filter("supplycurve > 0")
    seasons = lit(sorted(set(SEASON_OF_HOUR.values()))).cast("array<long>")
    loads = filter_valid_keys(package.raw("baseload"), ["region", "hour"]).filter(
        is_finite("load")
    )
    return {
        "fomcost": active_steps,
        "capcostinitial": active_steps,
        "supplyprice": active_steps.withColumn("season", explode(seasons)),
        "trancost": _links(package),
        "reservemargin": loads,
    }


def _known_and_required_rows(
    package: Package, resource: Resource, required: DataFrame
) -> DataFrame:
    """Return one row per known or required key; `value` is its maximum finite measure, or null."""
    keys = resource.key_columns
    measure = resource.measure.column
    known = filter_valid_keys(package.raw(resource.name), keys).filter(
        is_finite(measure)
    )
    merged = (
        stack([known, required.select(*keys)])
        .groupBy(*keys)
        .agg(F.max(measure).alias("value"))
    )
    group_key = concat_ws(
        "|", lit(resource.name), *(key for key in IMPUTATION_KEYS if key in keys)
    )
    return merged.withColumns({"resource": lit(resource.name), "kind": group_key})


def _regional_group_key(region_col: str) -> Column:
    """Build the group key for a `kind` within a region; `kind` alone is the system-wide key."""
    return concat_ws("@", "kind", region_col)


def _donor_groups(df: DataFrame, links: DataFrame) -> DataFrame:
    """Map each group with missing values (`pool`) to its donor groups (`stock`) and `origin`."""
    groups = df.groupBy("kind", "region").agg(
        count("value").alias("n_known"), count("*")
    )
    groups = materialize(groups.toDF("kind", "region", "n_known", "n_keys"))
    incomplete = groups.filter("n_known < n_keys").withColumn(
        "pool", _regional_group_key("region")
    )
    all_missing = materialize(incomplete.filter("n_known = 0"))

    edges = expr(
        "inline(array(struct(region, region1), struct(region1 region, region region1)))"
    )
    neighbours = links.select(edges).distinct()
    candidates = salted_join(
        neighbours, all_missing, ["region"], salt_by("region1", _REGIONS_PER_SALT)
    )
    donor_regions = groups.filter("n_known > 0").selectExpr("kind", "region AS region1")
    matches = salted_join(
        candidates,
        donor_regions,
        ["kind", "region1"],
        salt_by("region", _REGIONS_PER_SALT),
    )
    neighbour_groups = materialize(
        matches.select("pool", _regional_group_key("region1").alias("stock"))
    )
    scopes = {
        "region": incomplete.filter("n_known > 0").selectExpr("pool", "pool AS stock"),
        "neighbours": neighbour_groups,
        "system": all_missing.join(
            neighbour_groups.select("pool").distinct(), "pool", "left_anti"
        ).selectExpr("pool", "kind AS stock"),
    }
    return materialize(
        stack(x.withColumn("origin", lit(name)) for name, x in scopes.items())
    )


def _impute_missing(df: DataFrame, links: DataFrame) -> DataFrame:
    """Return the null-valued rows imputed with the donor median, plus `origin` and `n_donors`."""
    donor_groups = _donor_groups(df, links)
    group_keys = explode(array(_regional_group_key("region"), "kind")).alias("stock")
    donors = df.filter("value IS NOT NULL").select(group_keys, "value")
    medians = pooled_medians(donors, donor_groups.select("pool", "stock"))
    fill_values = materialize(
        medians.join(donor_groups.select("pool", "origin").distinct(), "pool")
    )
    missing = df.filter("value IS NULL").withColumn(
        "pool", _regional_group_key("region")
    )
    salt = hash_salt(*df.columns)
    imputed_columns = {
        "value": col("median"),
        "origin": coalesce("origin", lit("none")),
        "n_donors": zeroifnull("n"),
    }
    return materialize(
        salted_join(missing, fill_values, ["pool"], salt, "left").withColumns(
            imputed_columns
        )
    )


def complete(store: Store, package: Package, required: Mapping[str, DataFrame]) -> None:
    """Write each resource in `required` with one row per known or imputed key.

    All resources must be keyed by region. `origin` is 'known' or the scope of the value's
    `n_donors` donors. Required keys with no donors are written to the `unfilled` table instead.
    The caller is responsible for committing.
    """
    catalog = package.catalog.only(*required)
    df = materialize(
        stack(_known_and_required_rows(package, r, required[r.name]) for r in catalog)
    )
    imputed = _impute_missing(df, _links(package))
    completed = stack([df.withColumn("origin", lit(KNOWN)), imputed]).filter(
        "value IS NOT NULL"
    )

    tables = {
        "unfilled": imputed.filter("value IS NULL").select(
            "resource", *catalog.dimensions
        )
    }
    for resource in catalog:
        resource_df = completed.filter(col("resource") == resource.name)
        measure = col("value").alias(resource.measure.column)
        tables[resource.name] = resource_df.select(
            *resource.key_columns, measure, "origin", "n_donors"
        )
    run_concurrently(
        store.spark, lambda name: store.replace(name, tables[name]), tables
    )


def gap_report(store: Store, catalog: Catalog) -> DataFrame:
    """Report the stored result for each missing key: imputed, or unfilled with origin 'none'."""

    def read_imputed(resource: Resource) -> DataFrame:
        imputed = store.read(resource.name).filter(col("origin") != KNOWN)
        renamed = imputed.withColumnRenamed(resource.measure.column, "value")
        return renamed.withColumn("resource", lit(resource.name))

    unfilled = store.read("unfilled").selectExpr(
        "*", "'none' AS origin", "0L AS n_donors"
    )
    return stack([*map(read_imputed, catalog), unfilled]).select(
        "resource", key_text(catalog).alias("key_text"), "origin", "n_donors", "value"
    )
