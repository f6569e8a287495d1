"""Data quality jobs that check whether stored resources are ready for a model run."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from gridprep.catalog import Resource
from gridprep.functions.keys import KEY_SEPARATOR
from gridprep.model import HOURS, SITE_KEYS
from gridprep.operators import keys
from gridprep.operators.axes import stack
from gridprep.plans.outputs import resolve_output_folder
from gridprep.quality import anomalies, discovery, integrity, profiling, rules
from gridprep.sources.opening import read_descriptor, open_package
from gridprep.sources.stored import STANDALONE_TABLES

DIMENSIONS = "region region1 tech step year season hour enduse_cat restype".split()

# Each entry is (child resource, parent resource, child-to-parent join key mapping).
FOREIGN_KEYS = (
    ("supplycurve", "tech_subsets", {"tech": "tech"}),
    ("supplycurve", "baseload", {"region": "region"}),
    ("tranlimit", "baseload", {"region1": "region"}),
    ("capcost", "fomcost", {key: key for key in SITE_KEYS}),
    ("capfactorvre", "supplycurve", {key: key for key in SITE_KEYS}),
    ("supplyprice", "supplycurve", {key: key for key in (*SITE_KEYS, "year")}),
)
REQUIRED_PER_REGION = (
    "baseload",
    "baseelecprice",
    "reservemargin",
    "supplycurve",
    "supplyprice",
)


def _get_dimension_columns(df: DataFrame) -> list[str]:
    return [name for name in DIMENSIONS if name in df.columns]


def check_rules(
    spark: SparkSession,
    folder: str,
    rule_sets: Mapping[str, Sequence[rules.Rule]] | None = None,
) -> DataFrame:
    """List raw rows that violate a value rule; `rule_sets` maps resource names to their rules."""
    package = open_package(spark, folder)
    violations_df = stack(
        rules.check_rules(
            package.raw(name), package.catalog[name].key_columns, rule_set
        ).withColumn("resource", lit(name))
        for name, rule_set in (rule_sets or rules.get_default_rules()).items()
    )
    return violations_df.select(
        "resource", "rule", *_get_dimension_columns(violations_df)
    )


def conform_keys(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Cast keys declared as numbers to integers and count non-integer key values."""
    package = open_package(spark, folder)

    def conform_resource(resource: Resource) -> DataFrame:
        counted_df = keys.count_bad_keys(
            package.raw(resource.name), resource.key_columns
        )
        return (
            keys.conform_keys(counted_df, resource.key_columns, strict)
            .withColumnRenamed(resource.measure.column, "value")
            .withColumn("resource", lit(resource.name))
        )

    df = stack(
        conform_resource(r)
        for r in package.catalog
        if any(k.type == "number" for k in r.keys)
    )
    return df.select("resource", *_get_dimension_columns(df), "value", "n_bad")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in every resource and distinguish exact duplicates from conflicts."""
    package = open_package(spark, folder, as_declared=True)
    return integrity.check_unique(package.long_tables(package.catalog.measured()))


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign key values that have no match in the parent resource."""
    read_raw = open_package(spark, folder).raw
    return stack(
        integrity.check_references(read_raw(child), read_raw(parent), join_keys).select(
            lit(child).alias("child"),
            lit(parent).alias("parent"),
            concat_ws(KEY_SEPARATOR, *join_keys).alias("key_text"),
            "n_rows",
        )
        for child, parent, join_keys in FOREIGN_KEYS
    )


def discover_references(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Infer references between resources and write a descriptor with primary and foreign keys."""
    package = open_package(spark, folder, as_declared=True)
    coverage_df = discovery.measure_reference_coverage(
        package.long_tables(package.catalog), package.catalog
    )
    output_folder = resolve_output_folder(spark, output, "references")
    return discovery.publish_references(
        coverage_df, read_descriptor(spark, folder), output_folder
    )


def check_coverage(
    spark: SparkSession, folder: str, hours: Sequence[int] | None = HOURS
) -> DataFrame:
    """List the hours missing from each wind and solar profile."""
    profiles_df = open_package(spark, folder).raw("capfactorvre")
    return integrity.check_coverage(profiles_df, SITE_KEYS, "hour", hours)


def dimension_members(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct members of each dimension with their usage counts."""
    package = open_package(spark, folder, as_declared=True)
    return integrity.build_dimension_members(
        package.long_tables(package.catalog), package.catalog
    )


def region_readiness(
    spark: SparkSession, folder: str, required: Sequence[str] = REQUIRED_PER_REGION
) -> DataFrame:
    """Check each region for the resources a model run requires and report any that are missing."""
    package = open_package(spark, folder)
    regional_tables = package.long_tables(package.catalog.keyed_by("region"))
    return integrity.check_region_readiness(regional_tables, required)


def check_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the end-use base shares and each end use's hourly shape sum to one."""
    read_clean = open_package(spark, folder).clean
    base_df = read_clean("endusebaseshares").selectExpr(
        "'endusebaseshares' AS resource",
        "'all' AS category",
        "base_year_share AS share",
    )
    shapes_df = read_clean("enduseshapes").selectExpr(
        "'enduseshapes'", "enduse_cat", "share"
    )
    return integrity.check_shares(
        base_df.union(shapes_df), ["resource", "category"], "share"
    )


def profile_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each resource's measure column to help detect unit errors and missing values."""
    package = open_package(spark, folder, as_declared=True)
    resources = package.catalog.measured()
    values_df = stack(
        df.select("resource", "value") for _, df in package.long_tables(resources)
    )
    return profiling.profile_measures(values_df, resources.names)


def approx_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the key and region cardinality of each large resource to size a run cheaply."""
    package = open_package(spark, folder)
    large_tables = {
        name: package.raw(name)
        for name in STANDALONE_TABLES
        if package.catalog[name].measure
    }
    return profiling.approx_key_counts(large_tables, package.catalog)


def load_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find hourly load outliers within each region, which could produce a false peak."""
    return anomalies.find_load_outliers(open_package(spark, folder).clean("baseload"))


def stuck_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of at least six consecutive hours with identical load."""
    return anomalies.find_stuck_readings(open_package(spark, folder).clean("baseload"))


def copied_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Find wind and solar sites whose hourly profile exactly duplicates another site's."""
    return anomalies.find_duplicate_profiles(
        open_package(spark, folder).clean("capfactorvre")
    )
