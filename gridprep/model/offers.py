"""Supply offers and merit-order supply stacks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col, collect_list, flatten, sort_array

from gridprep.functions.arrays import count_above
from gridprep.model import REGION_YEAR, SITE_KEYS
from gridprep.operators.ordering import running_total
from gridprep.operators.skew import salt_by, salted_join

OFFER_KEYS = ["region", "season", "tech", "step", "year"]
STACK_KEYS = ["region", "year", "season"]
OFFERS_PER_SALT = 1 << 16


def supply_offers(
    supplycurve: DataFrame, supplyprice: DataFrame, h2price: DataFrame
) -> DataFrame:
    """Join each supply step's capacity with its seasonal price and optional hydrogen price."""
    return (
        supplyprice.join(h2price, OFFER_KEYS, "left")
        .join(supplycurve, [*SITE_KEYS, "year"])
        .select(*OFFER_KEYS, "supplycurve", "supplyprice", "h2price")
    )


def supply_stack(supplycurve: DataFrame, supplyprice: DataFrame) -> DataFrame:
    """Build the merit order for each region, year and season.

    Offers with positive capacity are ranked by price, technology and step; each covers the
    cumulative capacity from `cum_from` to `cum_to`.
    """
    offers = supplyprice.join(
        supplycurve.filter("supplycurve > 0"), [*SITE_KEYS, "year"]
    ).selectExpr(
        *STACK_KEYS, "tech", "step", "supplyprice AS price", "supplycurve AS capacity"
    )
    return running_total(offers, STACK_KEYS, ["price", "tech", "step"], "capacity")


def marginal_offers(
    stack: DataFrame, load_days: DataFrame, tolerance: float = 1e-7
) -> DataFrame:
    """Count the hours in which each `supply_stack` offer is needed and in which it sets the price.

    Load hours have no season, so every hour is compared with every season's stack. Each offer's
    bounds are looked up in the sorted loads of its region and year, which avoids a cross join of
    offers and hours.
    """
    hourly_loads = array_compact(flatten(collect_list("load")))
    duration_curves = load_days.groupBy(*REGION_YEAR).agg(
        sort_array(hourly_loads, asc=False).alias("loads")
    )
    offers = salted_join(
        stack, duration_curves, REGION_YEAR, salt_by("step", OFFERS_PER_SALT)
    )
    hour_counts = offers.withColumns(
        {
            "hours_needed": count_above(col("loads"), col("cum_from") + tolerance).cast(
                "long"
            ),
            "hours_beyond": count_above(col("loads"), col("cum_to") + tolerance),
        }
    )
    hours_marginal = (col("hours_needed") - col("hours_beyond")).alias("hours_marginal")
    return hour_counts.select(
        *STACK_KEYS, "tech", "step", "price", "hours_needed", hours_marginal
    )
