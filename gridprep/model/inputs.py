"""Build the package of prepared input tables for a model run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from gridprep.catalog import Catalog, declare_resource
from gridprep.model import SITE_KEYS
from gridprep.model.costs import filter_buildable
from gridprep.model.demand import project_load
from gridprep.model.renewables import vre_generation
from gridprep.operators.axes import stack
from gridprep.operators.days import unpack_non_null_hours
from gridprep.quality.profiling import count_dropped_rows
from gridprep.sources.csv_package import CsvPackage
from gridprep.sources.package import Package

SOURCE_RESOURCES = (
    "baseload",
    "loadscalar",
    "capfactorvre",
    "supplycurve",
    "supplyprice",
    "capcost",
    "sw_builds",
    "tranlimit",
)
OUTPUTS = Catalog(
    [
        declare_resource("generation.csv", "region tech year hour generation:number"),
        declare_resource("load.csv", "region year hour load:number"),
        declare_resource(
            "offers.csv", "region season tech step year supplyprice:number"
        ),
        declare_resource("builds.csv", "region tech year step capcost:number"),
        declare_resource("links.csv", "region region1 season year tranlimit:number"),
    ]
)
DROPPED_ROWS_REPORT = declare_resource(
    "dropped.csv", "resource:string n_rows n_bad_key n_bad_measure"
)
MANIFEST = declare_resource(
    "manifest.csv", "output:string year n_rows n_regions total:number"
)


def _manifest(package: CsvPackage) -> DataFrame:
    """Scan the written files for row count, region count and measure total per output and year."""
    rows = stack(
        package.scan(output.name).selectExpr(
            f"'{output.name}' AS output",
            "year",
            "region",
            f"{output.measure.column} AS value",
        )
        for output in OUTPUTS
    )
    return rows.groupBy("output", "year").agg(
        count("*").alias("n_rows"),
        count_distinct("region").alias("n_regions"),
        F.sum("value").alias("total"),
    )


def build_model_inputs(
    source: Package, output_dir: str, compression: str | None = None
) -> CsvPackage:
    """Write `OUTPUTS` as a CSV package, with a dropped-rows report and a manifest.

    Rerunning an interrupted build in the same directory computes only the unfinished outputs.
    """
    clean, daily = source.clean, source.daily
    package = CsvPackage(
        source.spark, output_dir, Catalog([*OUTPUTS, DROPPED_ROWS_REPORT, MANIFEST])
    )
    builders = {
        "generation": lambda: vre_generation(
            daily("capfactorvre"), clean("supplycurve")
        ),
        "load": lambda: unpack_non_null_hours(
            project_load(daily("baseload"), clean("loadscalar")), "load"
        ),
        "offers": lambda: clean("supplyprice").join(
            clean("supplycurve"), [*SITE_KEYS, "year"], "semi"
        ),
        "builds": lambda: filter_buildable(clean("capcost"), clean("sw_builds")),
        "links": lambda: clean("tranlimit"),
        "dropped": lambda: count_dropped_rows(
            source.long_tables(source.catalog.only(*SOURCE_RESOURCES))
        ),
    }
    package.write_missing(list(builders), lambda name: builders[name](), compression)
    package.write_missing([MANIFEST.name], lambda _: _manifest(package))
    package.write_descriptor()
    return package
