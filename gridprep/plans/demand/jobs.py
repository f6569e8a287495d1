"""Load projection and capacity requirement jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gridprep.model import HOURS, SEASON_OF_HOUR, adequacy, demand, dispatch, enduse
from gridprep.model.renewables import generation_days
from gridprep.operators.days import unpack_non_null_hours
from gridprep.operators.series import interpolate
from gridprep.plans.demand.inputs import load_days
from gridprep.quality import anomalies
from gridprep.sources.opening import open_package


def fill_load_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing hours in each region's load series by interpolation."""
    baseload = open_package(spark, folder).clean("baseload")
    observed = baseload.filter(baseload["hour"].between(HOURS[0], HOURS[-1]))
    return interpolate(observed, ["region"], "hour", "load", HOURS)


def repair_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replace negative, outlier, stuck and missing loads by interpolation, recording the reason."""
    return anomalies.repair_load(open_package(spark, folder).clean("baseload"), HOURS)


def project_load(spark: SparkSession, folder: str) -> DataFrame:
    """Project the base year's hourly load to every model year."""
    return unpack_non_null_hours(load_days(open_package(spark, folder)), "load")


def project_enduse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Project hourly load using the growth of each end use."""
    package = open_package(spark, folder)
    end_uses = map(package.clean, ("endusebaseshares", "endusescalar", "enduseshapes"))
    return demand.project_enduse_load(package.daily("baseload"), *end_uses)


def balance_enduse_load(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Allocate hourly load to end uses, matching both hourly totals and annual shares.

    A region that has not converged after 200 iterations keeps its last result, or fails if `strict`.
    """
    package = open_package(spark, folder)
    shares = package.clean("endusebaseshares")
    shapes = package.clean("enduseshapes")
    return enduse.balance_enduse_load(
        package.daily("baseload"), shares, shapes, strict=strict
    )


def load_duration(
    spark: SparkSession, folder: str, top: int | None = None
) -> DataFrame:
    """Build the load-duration curve of every region and year, or only its `top` hours."""
    return demand.load_duration(load_days(open_package(spark, folder)), top)


def coincident_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Find the system peak hour and each region's contribution, to allocate capacity obligations."""
    return demand.coincident_peak(open_package(spark, folder).clean("baseload"))


def time_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate hourly load and capacity factors into six daily slices for a coarser model run."""
    daily = open_package(spark, folder).daily
    return demand.time_slices(daily("baseload"), daily("capfactorvre"))


def peak_requirement(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether capacity covers peak load plus the reserve margin, per region and year."""
    package = open_package(spark, folder)
    return adequacy.peak_requirement(
        load_days(package), package.clean("reservemargin"), package.clean("supplycurve")
    )


def net_load(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly load net of wind and solar generation, and its hour-over-hour change."""
    package = open_package(spark, folder)
    generation = generation_days(
        package.daily("capfactorvre"), package.clean("supplycurve"), ["region"]
    )
    return adequacy.net_load(load_days(package), generation)


def renewable_curtailment(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the wind and solar generation in excess of regional load, per region and year."""
    return adequacy.renewable_curtailment(net_load(spark, folder))


def ramp_adequacy(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each region's fleet can follow the steepest hourly upward ramps in net load."""
    clean = open_package(spark, folder).clean
    return adequacy.ramp_adequacy(
        net_load(spark, folder), clean("supplycurve"), clean("ramprate")
    )


def capacity_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the firm capacity of wind and solar during the ten most critical hours."""
    package = open_package(spark, folder)
    return adequacy.capacity_credit(
        load_days(package), package.daily("capfactorvre"), package.clean("supplycurve")
    )


def unserved_load(
    spark: SparkSession, folder: str, season_of: Mapping[int, int] = SEASON_OF_HOUR
) -> DataFrame:
    """Dispatch each hour against its season's offers and import limits, and sum unserved load."""
    package = open_package(spark, folder)
    return dispatch.unserved_load(
        package.daily("baseload"),
        package.clean("loadscalar"),
        package.daily("capfactorvre"),
        *map(package.clean, ("supplycurve", "supplyprice", "tranlimit")),
        season_of,
    )
