"""Serving each hour's load from its own season's offers, then from imports."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    expr,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    map_from_arrays,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from gridprep.functions.arrays import array_sum, typed_literal
from gridprep.functions.keys import all_not_null
from gridprep.model import SITE_KEYS
from gridprep.model.offers import STACK_KEYS
from gridprep.operators.axes import repeat_along, stack
from gridprep.operators.days import hourly_vectors
from gridprep.operators.ordering import into_blocks

OFFERS_PER_BLOCK = 1024


def _clip_to_zero(value: Column | str) -> Column:
    return greatest(value, lit(0.0))


def _lookup(facts: Mapping[int, int], key: str) -> Column:
    keys, values = (
        typed_literal(list(side), "array<long>") for side in (facts, facts.values())
    )
    return try_element_at(map_from_arrays(keys, values), key)


def _available_capacity(offer: Column, place: Column) -> Column:
    """What an offer can give in the hour at `place` of its season."""
    factor = _clip_to_zero(get(offer["factors"], place))
    return offer["capacity"] * when(offer["factors"].isNull(), 1.0).otherwise(factor)


def _merit_order_cost(offers: str, wanted: Column, place: Column) -> Column:
    def take(so_far: Column, offer: Column) -> Column:
        taken = least(so_far["left"], _available_capacity(offer, place))
        cost = so_far["cost"] + taken * offer["price"]
        further = struct((so_far["left"] - taken).alias("left"), cost.alias("cost"))
        return when(so_far["left"] > 0, further).otherwise(so_far)

    start = struct(wanted.alias("left"), lit(0.0).alias("cost"))
    return aggregate(offers, start, take)["cost"]


def _subtract_arrays(hourly: Column | str, taken: Column | str) -> Column:
    return zip_with(hourly, taken, lambda whole, part: whole - part)


def _cumulative_supply(blocks: str, nothing: Column) -> Column:
    """The hourly `supply` of all blocks before each one, and last that of all of them."""

    def add(totals: Column, block: Column) -> Column:
        total = zip_with(element_at(totals, -1), block["supply"], lambda a, b: a + b)
        return concat(totals, array(total))

    return coalesce(aggregate(blocks, array(nothing), add), array(nothing))


def unserved_load(
    base_days: DataFrame,
    loadscalar: DataFrame,
    factor_days: DataFrame,
    supplycurve: DataFrame,
    supplyprice: DataFrame,
    tranlimit: DataFrame,
    season_of: Mapping[int, int],
    offers_per_block: int = OFFERS_PER_BLOCK,
) -> DataFrame:
    """Per region, year and season: `demand`, `served`, `imported`, `unserved` and local `cost`.

    `season_of` maps hours to seasons, and other hours are ignored. A wind or solar site offers its
    capacity times the hour's factor, or nothing without one. Imports are bounded by the limits
    into the region alone. Negative inputs other than prices count as 0.

    The merit order is cut into blocks. Only a block's hourly totals are carried to the next, so a
    region with very many offers is served by many tasks. The last block works out what is served
    and imported, so a merit order of one block carries nothing. A season's hours travel as one
    array, and its load is scaled to each year only where it meets the offers.
    """
    hours = sorted(season_of, key=lambda hour: (season_of[hour], hour))
    firsts = {season_of[hour]: at for at, hour in reversed(list(enumerate(hours)))}
    first = _lookup(firsts, "season").cast("int")
    length = _lookup(Counter(season_of.values()), "season").cast("int")

    def scaled(load: Column) -> Column:
        return _clip_to_zero(load) * _clip_to_zero("scalar")

    seasons = (
        hourly_vectors(base_days, ["region"], "load", hours)
        # The vector passes through a generator, so that it is not built anew for each season.
        .select("region", explode(array("vector")).alias("vector"))
        .withColumn("season", explode(typed_literal(list(firsts), "array<long>")))
        .select("region", "season", F.slice("vector", first + 1, length).alias("loads"))
        .filter("array_max(loads) IS NOT NULL")
    )
    priced = supplyprice.filter(length.isNotNull()).join(
        supplycurve.filter("supplycurve > 0"), [*SITE_KEYS, "year"]
    )
    profiles = hourly_vectors(
        factor_days, SITE_KEYS, "capfactorvre", hours, every_series=True
    )
    offer = struct(
        col("supplyprice").alias("price"),
        col("supplycurve").alias("capacity"),
        F.slice("vector", first + 1, length).alias("factors"),
    )
    ranked = into_blocks(
        priced, [*STACK_KEYS, "supplyprice", "tech", "step"], offers_per_block
    ).filter(all_not_null(*STACK_KEYS, "block"))
    # A site's years stay side by side, where the shuffle compresses their equal factors to one.
    lane = ["region", "season", "block"]
    offers = (
        ranked.join(profiles, SITE_KEYS, "left")
        .select(*STACK_KEYS, "block", offer.alias("offer"))
        .repartition(*lane)
        .alias("own")
    )
    in_order = sort_array(collect_list("offer")).alias("offers")
    # As a range, the year is no key of the join, so the offers are not shuffled again.
    same_lane = " AND ".join(f"due.{key} = own.{key}" for key in lane)
    same_block = expr(f"{same_lane} AND due.year >= own.year AND due.year <= own.year")

    def total(place: Column) -> Column:
        return aggregate(
            "offers", lit(0.0), lambda so_far, x: so_far + _available_capacity(x, place)
        )

    hourly = transform(sequence(lit(0), length - 1), total).alias("supply")
    is_last = col("block") == F.max("block").over(Window.partitionBy(*STACK_KEYS))
    cuts = ranked.select(*STACK_KEYS, "block").distinct().withColumn("is_last", is_last)
    # At most one merit order runs on past the end of a block, so the hashed side is that short.
    carried = (
        offers.join(
            cuts.filter("NOT is_last").alias("due").hint("shuffle_hash"), same_block
        )
        .select("own.*")
        .groupBy(*STACK_KEYS, "block")
        .agg(in_order)
        .select(*STACK_KEYS, struct("block", hourly).alias("total"))
    )
    imports = tranlimit.filter("region != region1 AND tranlimit > 0").select(
        col("region1").alias("region"), "year", "season", "tranlimit"
    )
    sources = (
        stack([carried, cuts.filter("is_last"), imports])
        .groupBy(*STACK_KEYS)
        .agg(
            sort_array(collect_list("total")).alias("earlier"),
            F.max("block").alias("last_block"),
            zeroifnull(F.sum("tranlimit")).alias("import_limit"),
        )
    )
    nothing = array_repeat(lit(0.0), length)
    each_block = arrays_zip(
        array_append("earlier.block", col("last_block")).alias("block"),
        _cumulative_supply("earlier", nothing).alias("cheaper"),
    )
    same_season = expr("due.region <=> base.region AND due.season = base.season")
    due = (
        repeat_along(seasons.select("region", "season"), loadscalar)
        .join(sources, STACK_KEYS, "left")
        .select(
            *STACK_KEYS,
            "scalar",
            "import_limit",
            "last_block",
            inline_outer(each_block),
        )
        .withColumn("is_last", col("block").eqNullSafe(col("last_block")))
        .alias("due")
        .join(seasons.alias("base"), same_season)
        .select("due.*", "loads")
        .alias("due")
    )
    cheaper = coalesce("cheaper", nothing)
    supply = zip_with(cheaper, transform(hourly, zeroifnull), lambda a, b: a + b)
    served = zip_with("demand", supply, lambda a, b: least(a, b))
    short = _subtract_arrays("demand", "served")
    imported = transform(short, lambda hour: least(hour, zeroifnull("import_limit")))
    amounts = {
        "demand": "demand",
        "served": "served",
        "imported": imported,
        "unserved": _subtract_arrays(short, imported),
    }
    totals = (
        when(col("is_last"), array_sum(x)).alias(name) for name, x in amounts.items()
    )
    wanted = transform(_subtract_arrays("demand", cheaper), _clip_to_zero)
    costs = transform(
        wanted, lambda amount, place: _merit_order_cost("offers", amount, place)
    )
    return (
        due.join(
            offers.groupBy(*STACK_KEYS, "block").agg(in_order).alias("own"),
            same_block,
            "left",
        )
        .select("due.*", "offers", transform("loads", scaled).alias("demand"))
        .withColumn("served", when(col("is_last"), served))
        .select(*STACK_KEYS, *totals, array_sum(costs).alias("cost"))
        .groupBy(*STACK_KEYS)
        .agg(
            *(F.max(x).alias(x) for x in amounts),
            zeroifnull(F.sum("cost")).alias("cost"),
        )
    )
