"""Model reduction: cluster well-connected regions with similar load and prices into zones."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    greatest,
    least,
    median,
    sqrt,
    struct,
    try_divide,
    zip_with,
)

from gridprep.functions.arrays import known_mean
from gridprep.functions.clock import hour_of_day
from gridprep.operators.days import unpack_non_null_hours, pack_days
from gridprep.operators.graph.connectivity import connected_components
from gridprep.operators.skew import salt_by, salted_join
from gridprep.workspace import materialize

IDS_PER_SALT = 1 << 12
MAX_GAP = 0.6
MIN_STRENGTH = 0.1


def _median_daily_profile(daily_df: DataFrame, measure: str) -> DataFrame:
    """Return the median of `measure` per region and hour of day, which is robust to spikes."""
    hourly_df = unpack_non_null_hours(daily_df.repartition("region"), measure)
    by_hour = hourly_df.groupBy("region", (hour_of_day(col("hour")) + 1).alias("hour"))
    medians = by_hour.agg(median(measure).alias(measure))
    return pack_days(medians, ["region"], measure).drop("day")


def join_region_attributes(
    df: DataFrame, attributes: DataFrame, join_key: str, salt_column: str
) -> DataFrame:
    """Left-join per-`region` attributes to `df` on `join_key`, salting the join to handle skew."""
    renamed = attributes.withColumnRenamed("region", join_key)
    return salted_join(
        df, renamed, [join_key], salt_by(salt_column, IDS_PER_SALT), "left"
    )


def _join_endpoint_attributes(
    borders: DataFrame, attributes: DataFrame, column: str
) -> DataFrame:
    for end, other in ("ab", "ba"):
        borders = join_region_attributes(
            borders, attributes.withColumnRenamed(column, f"{end}_{column}"), end, other
        )
    return borders


def _score_borders(
    daily_load: DataFrame, daily_prices: DataFrame, tranlimit: DataFrame
) -> DataFrame:
    """Score each linked region pair (a, b) by daily profile distance (`gap`) and link `strength`.

    The gap is the sum of the RMS differences in normalized load and in relative price. The strength
    is the mean transmission limit divided by the smaller region's load.
    """
    profiles = (
        _median_daily_profile(daily_load, "load")
        .join(_median_daily_profile(daily_prices, "price_wt"), "region")
        .withColumn("level", known_mean(col("load")))
        .filter("level > 0")
        .select("region", struct("level", "load", "price_wt").alias("day"))
    )
    links = (
        tranlimit.filter("tranlimit > 0 AND region != region1")
        .selectExpr(
            "least(region, region1) AS a", "greatest(region, region1) AS b", "tranlimit"
        )
        .groupBy("a", "b")
        .agg(avg("tranlimit").alias("limit"))
    )
    a, b = col("a_day"), col("b_day")

    def root_mean_square(
        measure: str, term: Callable[[Column, Column], Column]
    ) -> Column:
        return sqrt(
            known_mean(zip_with(a[measure], b[measure], lambda x, y: term(x, y) ** 2))
        )

    load_gap = root_mean_square("load", lambda x, y: x / a["level"] - y / b["level"])
    price_gap = try_divide(
        root_mean_square("price_wt", lambda x, y: x - y),
        root_mean_square("price_wt", lambda x, y: (F.abs(x) + F.abs(y)) / 2),
    )
    strength = col("limit") / least(a["level"], b["level"])
    return _join_endpoint_attributes(
        materialize(links), materialize(profiles), "day"
    ).select("a", "b", (load_gap + price_gap).alias("gap"), strength.alias("strength"))


def _select_merges(borders: DataFrame) -> DataFrame:
    """Group zones with their most similar neighbour; map `region` to the group's minimum id, `zone`."""
    candidate = struct("gap", "a", "b").alias("choice")
    best_edges = (
        borders.select(explode(array("a", "b")).alias("chooser"), candidate)
        .groupBy("chooser")
        .agg(F.min("choice").alias("choice"))
        .selectExpr("0L AS graph", "choice.a", "choice.b")
    )
    components = connected_components(best_edges, ["graph"]).filter("node != least")
    return materialize(components.selectExpr("node AS region", "least AS zone"))


def merge_regions(
    daily_load: DataFrame,
    daily_prices: DataFrame,
    tranlimit: DataFrame,
    max_gap: float = MAX_GAP,
    min_strength: float = MIN_STRENGTH,
) -> DataFrame:
    """Map each `region` merged into another to its `zone`, the smallest region id in the cluster.

    Zones are merged until no border satisfies both `max_gap` and `min_strength`. A border's gap is
    the strength-weighted mean over its links, and its strength is their maximum. Each iteration at
    least halves the number of mergeable zones, as in Boruvka's algorithm. Regions without load or
    prices are never merged.
    """
    borders = materialize(
        _score_borders(daily_load, daily_prices, tranlimit).filter("gap IS NOT NULL")
    )
    mergeable = (col("gap") <= max_gap) & (col("strength") >= min_strength)
    zone_mapping = borders.selectExpr("a AS region", "b AS zone").limit(0)
    while not borders.filter(mergeable).isEmpty():
        merges = _select_merges(borders.filter(mergeable))
        joined = join_region_attributes(
            zone_mapping, merges.toDF("region", "onward"), "zone", "region"
        )
        zone_mapping = materialize(
            merges.union(joined.select("region", coalesce("onward", "zone")))
        )
        a = coalesce("a_zone", "a")
        b = coalesce("b_zone", "b")
        mean_gap = F.sum(col("gap") * col("strength")) / F.sum("strength")
        borders = materialize(
            _join_endpoint_attributes(borders, merges, "zone")
            .filter(a != b)
            .groupBy(least(a, b).alias("a"), greatest(a, b).alias("b"))
            .agg(mean_gap.alias("gap"), F.max("strength").alias("strength"))
        )
    return zone_mapping
