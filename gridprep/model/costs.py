"""Capital costs, fixed O&M costs and technology learning curves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log2, regr_intercept, regr_slope, when

from gridprep.model import SITE_KEYS
from gridprep.operators.ordering import running_total
from gridprep.workspace import materialize

HOURS_PER_YEAR = 8760


def filter_buildable(capcost: DataFrame, sw_builds: DataFrame) -> DataFrame:
    """Filter capital costs to the steps whose build switch is exactly 1."""
    return capcost.join(sw_builds.filter("builds = 1"), ["tech", "step"], "left_semi")


def build_candidates(
    capcost: DataFrame, sw_builds: DataFrame, fomcost: DataFrame
) -> DataFrame:
    """Return the steps from `filter_buildable` with capital cost and, where known, fixed cost."""
    steps = filter_buildable(capcost, sw_builds).join(fomcost, SITE_KEYS, "left")
    return steps.select(*SITE_KEYS, "year", "capcost", "fomcost")


def retire_candidates(
    supplycurve: DataFrame, sw_retires: DataFrame, fomcost: DataFrame
) -> DataFrame:
    """Return the capacity whose retire switch is exactly 1, with its avoidable fixed cost."""
    return (
        supplycurve.filter("supplycurve > 0")
        .join(sw_retires.filter("retires = 1"), ["tech", "step"], "left_semi")
        .join(fomcost, SITE_KEYS, "left")
        .selectExpr(
            *SITE_KEYS,
            "year",
            "supplycurve AS capacity",
            "supplycurve * fomcost AS avoidable_cost",
        )
    )


def _total_capacity(supplycurve: DataFrame) -> DataFrame:
    """Sum capacity by technology and year.

    The result is materialized so the planner sees its small size and avoids a shuffle on `tech`.
    """
    total = F.sum("supplycurve").alias("total_capacity")
    return materialize(supplycurve.groupBy("tech", "year").agg(total))


def learning_cost(
    capcostinitial: DataFrame,
    supplycurve: DataFrame,
    learningrate: DataFrame,
    supplycurvelearning: DataFrame,
) -> DataFrame:
    """Compute capital cost from an experience curve (Wright, 1936).

    Each doubling of a technology's capacity over all regions cuts its cost by the learning rate.
    The cost is null unless total and initial capacity are positive and the rate lies in [0, 1).
    """
    total = col("total_capacity")
    initial = col("supplycurvelearning")
    rate = col("learningrate")
    is_valid = (total > 0) & (initial > 0) & (rate >= 0) & (rate < 1)
    curves = (
        _total_capacity(supplycurve)
        .join(learningrate, "tech", "left")
        .join(supplycurvelearning, "tech", "left")
        .withColumn("factor", when(is_valid, F.pow(total / initial, log2(1 - rate))))
    )
    return capcostinitial.join(curves, "tech").selectExpr(
        *SITE_KEYS, "year", "total_capacity", "capcostinitial * factor AS cost"
    )


def fit_learning_rates(
    capcost: DataFrame,
    capcostinitial: DataFrame,
    supplycurve: DataFrame,
    learningrate: DataFrame,
    min_spread: float = 1e-6,
) -> DataFrame:
    """Estimate each technology's learning rate from the cost table, alongside the declared rate.

    Fits log2 of relative cost on log2 of total capacity by least squares. The fit is null if
    capacity varies by fewer than `min_spread` doublings.
    """
    points = (
        capcost.filter("capcost > 0")
        .join(capcostinitial.filter("capcostinitial > 0"), SITE_KEYS)
        .join(
            _total_capacity(supplycurve).filter("total_capacity > 0"), ["tech", "year"]
        )
        .selectExpr(
            "tech", "log2(total_capacity) AS x", "log2(capcost / capcostinitial) AS y"
        )
    )
    has_min_spread = F.max("x") - F.min("x") >= min_spread
    fits = points.groupBy("tech").agg(
        count("*").alias("n_points"),
        when(has_min_spread, regr_slope("y", "x")).alias("slope"),
        when(has_min_spread, regr_intercept("y", "x")).alias("intercept"),
    )
    declared = learningrate.withColumnRenamed("learningrate", "declared_rate")
    return fits.withColumn("fitted_rate", 1 - F.pow(2.0, "slope")).join(
        declared, "tech", "left"
    )


def levelized_cost_curve(
    mean_factors: DataFrame,
    supplycurve: DataFrame,
    capcost: DataFrame,
    fomcost: DataFrame,
    capital_charge: float = 0.08,
) -> DataFrame:
    """Rank each year's sites by levelized cost of energy and compute cumulative annual energy."""
    full_load_hours = HOURS_PER_YEAR * col("mean_factor")
    annual_cost = capital_charge * col("capcost") + col("fomcost")
    sites = (
        supplycurve.join(capcost, [*SITE_KEYS, "year"])
        .join(mean_factors.join(fomcost, SITE_KEYS), SITE_KEYS)
        .filter("mean_factor > 0 AND supplycurve > 0 AND capcost > 0 AND fomcost > 0")
        .select(
            *SITE_KEYS,
            "year",
            "mean_factor",
            (annual_cost / full_load_hours).alias("cost"),
            (full_load_hours * col("supplycurve")).alias("energy"),
        )
    )
    curve = running_total(sites, ["year"], ["cost", *SITE_KEYS], "energy")
    return curve.drop("cum_from").withColumnRenamed("cum_to", "cum_energy")
