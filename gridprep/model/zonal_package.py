"""Aggregate all resources by zone so the model jobs can run on zones. Deliveries are not copied.

Load, capacity and limits are summed, and intra-zone links are dropped. A zone's hydro factor
preserves its members' supply in each season, summed over the years. Other factors, prices and costs
use weighted means, or unweighted means where no weight is available. Step ids are preserved, so the
build and retire switches still apply. If a member is missing an hour, its zone's load is understated
and the wind and solar factors come from the other members only, so gaps should be filled first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr

from gridprep.catalog import Catalog, Resource
from gridprep.functions.numbers import weighted_mean_sql
from gridprep.model import SITE_KEYS
from gridprep.model.technology import tech_membership
from gridprep.model.zones import IDS_PER_SALT, join_region_attributes
from gridprep.operators.axes import stack
from gridprep.operators.days import hourly_array, unpack_non_null_hours
from gridprep.operators.skew import salt_by, with_group_aggregates
from gridprep.sources.package import Package
from gridprep.sources.stored import StoredPackage, save_package
from gridprep.workspace import run_concurrently, materialize

# Resources whose measures are summed within a zone. All others are averaged.
ADDITIVE_RESOURCES = ("baseload", "supplycurve", "tranlimit", "tranlimitcapint")
# Averaged resource -> (resource whose mean measure is the weight, join keys).
WEIGHTED_BY = {
    "baseelecprice": ("baseload", ("region",)),
    "testprices": ("baseload", ("region",)),
    "reservemargin": ("baseload", ("region",)),
    "capfactorvre": ("supplycurve", tuple(SITE_KEYS)),
    "supplyprice": ("supplycurve", tuple(SITE_KEYS)),
    "h2price": ("supplycurve", tuple(SITE_KEYS)),
    "capcost": ("supplycurve", tuple(SITE_KEYS)),
    "capcostinitial": ("supplycurve", tuple(SITE_KEYS)),
    "fomcost": ("supplycurve", tuple(SITE_KEYS)),
    "trancost": ("tranlimit", ("region", "region1")),
    "trancostint": ("tranlimitcapint", ("region", "region1")),
}
# Small enough to be negligible unless no member of a zone has a weight.
FALLBACK_WEIGHT = 2.0**-100
# Resources whose `region1` is a region; elsewhere it is an external area.
LINK_RESOURCES = ("tranlimit", "trancost")
# Resources also used to compute zones or weights, so they should be cleaned only once.
REUSED_RESOURCES = ("baseelecprice", "trancost", *ADDITIVE_RESOURCES)


def _weights(package: Package) -> dict[str, DataFrame]:
    """Return the `weight` table for each weighted resource, computing shared tables only once."""

    def compute_weights(spec: tuple[str, tuple[str, ...]]) -> DataFrame:
        source, keys = spec
        measure = col(package.catalog[source].measure.column)
        positive_df = package.clean(source).filter(measure > 0)
        return materialize(positive_df.groupBy(*keys).agg(avg(measure).alias("weight")))

    specs = list(dict.fromkeys(WEIGHTED_BY.values()))
    tables = dict(zip(specs, run_concurrently(package.spark, compute_weights, specs)))
    return {name: tables[spec] for name, spec in WEIGHTED_BY.items()}


def _with_zones(
    df: DataFrame, resource: Resource, zone_mapping: DataFrame
) -> DataFrame:
    def map_to_zone(df: DataFrame, column: str, salt_column: str) -> DataFrame:
        joined = join_region_attributes(df, zone_mapping, column, salt_column)
        return joined.withColumn(column, coalesce("zone", column)).drop("zone")

    if resource.name in LINK_RESOURCES:
        zone_links = map_to_zone(
            map_to_zone(df, "region", "region1"), "region1", "region"
        )
        return zone_links.filter("region != region1")
    return map_to_zone(df, "region", "step" if "step" in resource.columns else "region")


def _aggregation_sql(resource: Resource, value: str) -> str:
    """Return the SQL expression that aggregates a resource's measure within a zone."""
    if resource.name in ADDITIVE_RESOURCES:
        return f"sum({value})"
    weight = (
        f"coalesce(weight, {FALLBACK_WEIGHT})" if resource.name in WEIGHTED_BY else "1"
    )
    mean = weighted_mean_sql(value, weight)
    return f"rint({mean})" if resource.measure.type == "integer" else mean


def _aggregate_by_zone(
    package: Package,
    resource: Resource,
    zone_mapping: DataFrame,
    weights: DataFrame | None,
) -> DataFrame:
    measure = resource.measure.column
    is_hourly = "hour" in resource.columns
    df = package.compact(resource.name)
    keys = df.drop(measure).columns
    if weights is not None:
        df = df.join(weights, weights.drop("weight").columns, "left")
    grouped = _with_zones(df, resource, zone_mapping).groupBy(*keys)
    if is_hourly:
        hourly = hourly_array(_aggregation_sql(resource, measure + "[{hour}]"))
        return unpack_non_null_hours(grouped.agg(hourly.alias(measure)), measure)
    return grouped.agg(expr(_aggregation_sql(resource, measure)).alias(measure))


def _zonal_hydro_factors(package: Package, zone_mapping: DataFrame) -> DataFrame:
    """Divide each zone's hydro supply by its total hydro capacity; missing factors count as zero."""
    hydro = tech_membership(package.raw("tech_subsets")).filter("subset = 'T_hydro'")
    by_region = (
        package.clean("supplycurve").join(hydro, "tech", "left_semi").groupBy("region")
    )
    capacity = materialize(by_region.agg(F.sum("supplycurve").alias("capacity")))
    resource = package.catalog["hydrocapfactor"]
    zone_capacity = (
        _with_zones(capacity, resource, zone_mapping).groupBy("region").sum("capacity")
    )
    factors = package.clean(resource.name).join(capacity, "region", "left")
    return (
        _with_zones(factors, resource, zone_mapping)
        .groupBy("region", "season")
        .agg(
            expr("sum(hydrocapfactor * capacity) supply"),
            expr("avg(hydrocapfactor) plain"),
        )
        .join(zone_capacity.toDF("region", "capacity"), "region", "left")
        .selectExpr(
            "region",
            "season",
            "coalesce(try_divide(zeroifnull(supply), capacity), plain) AS hydrocapfactor",
        )
    )


def write_zonal_package(
    package: Package, zone_mapping: DataFrame, folder: str
) -> StoredPackage:
    """Write `package` aggregated to the `merge_regions` zones. The folder is published atomically."""
    weights = _weights(package)

    def load_resource(name: str) -> DataFrame:
        resource = package.catalog[name]
        if name == "hydrocapfactor":
            return _zonal_hydro_factors(package, zone_mapping)
        if "region" in resource.columns:
            return _aggregate_by_zone(
                package, resource, zone_mapping, weights.get(name)
            )
        return (
            package.clean(name) if "region1" in resource.columns else package.raw(name)
        )

    return save_package(Package(package.spark, package.catalog, load_resource), folder)


def zone_members(package: Package, zone_mapping: DataFrame) -> DataFrame:
    """Return every region used in the package, with its `zone` and that zone's `n_regions`."""
    others = Catalog(
        r for r in package.catalog.keyed_by("region") if r.name not in REUSED_RESOURCES
    )
    tables = [
        *map(package.compact, REUSED_RESOURCES),
        *(df for _, df in package.long_tables(others)),
    ]
    endpoints = [
        package.clean(name).selectExpr("region1 AS region") for name in LINK_RESOURCES
    ]
    regions = materialize(
        stack([*(df.select("region") for df in tables), *endpoints])
        .dropna()
        .distinct()
        .join(zone_mapping, "region", "left")
        .withColumn("zone", coalesce("zone", "region"))
    )
    n_regions = count("*").alias("n_regions")
    counts_df = with_group_aggregates(
        regions, ["zone"], salt_by("region", IDS_PER_SALT), n_regions
    )
    return counts_df.select("region", "zone", "n_regions")
