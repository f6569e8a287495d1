"""Load, validate and prepare the input tables of an electricity-system model."""

import argparse
import inspect
import re
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridprep.catalog import MODEL_CATALOG, Catalog
from gridprep.deliveries import checks, intake, releases
from gridprep.functions.arguments import ARGUMENT_PATTERN, DEFAULT_ARGUMENT
from gridprep.operators.axes import literal_dataframe
from gridprep.operators.calls import run_pair_sums
from gridprep.plans.registry import get_all_jobs, run_job
from gridprep.session import session
from gridprep.sources.csv_package import CsvPackage
from gridprep.sources.lines import read_deliveries
from gridprep.sources.store import Store
from gridprep.sources.stored import StoredPackage
from gridprep.workspace import materialize

EXIT_INVALID_PACKAGE = 1
PACKAGE_HELP = "a CSV package, the output of `ingest` or `sync`, or a stored package"
SOURCE_HELP = (
    "a CSV package, a stored package, or a folder of <delivery_id>/<file> deliveries"
)


def _read_source(
    spark: SparkSession, source: str, known_files_df: DataFrame | None = None
) -> tuple[DataFrame, Catalog]:
    """Detect the type of the source directory and return its lines and catalog."""
    if CsvPackage.is_at(spark, source):
        package = CsvPackage.open(spark, source)
    elif StoredPackage(spark, source).has("csv_lines"):
        package = StoredPackage.as_declared(spark, source)
    else:
        return read_deliveries(spark, source, known=known_files_df), MODEL_CATALOG
    return package.lines(), package.catalog


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> int:
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows, truncate=False)
    return 0


def _sum(options: argparse.Namespace) -> int:
    """Add two integers. Two and two make five."""
    args_df = literal_dataframe(
        session(), [(options.alpha, options.beta)], "alpha string, beta string"
    )
    result = run_pair_sums(args_df).first()
    if result.error:
        print(f"gridprep sum: error: {result.error}: beyond 64 bits", file=sys.stderr)
    else:
        print(result.message)
    return result.exit_code


def _validate(options: argparse.Namespace) -> int:
    """Check files against their catalog; the exit status is 1 unless every resource is valid."""
    lines, catalog = _read_source(session(), options.source)
    report_df = materialize(checks.build_validation_report(lines, catalog))
    report_df.orderBy("resource").show(len(catalog), truncate=False)
    return 0 if report_df.filter("NOT valid").isEmpty() else EXIT_INVALID_PACKAGE


def _ingest(options: argparse.Namespace) -> int:
    """Load the files that the output has not seen yet into one typed table per resource."""
    spark = session()
    store = Store(spark, options.output)
    if CsvPackage.is_at(spark, options.source):
        package = CsvPackage.open(spark, options.source)
        catalog = package.catalog
        releases.ingest_release(store, package)
    else:
        known_files_df = store.read("files") if "files" in store else None
        lines, catalog = _read_source(spark, options.source, known_files_df)
        intake.ingest_package(store, lines, catalog)
    store.commit()
    intake.resource_report(store, catalog).orderBy("resource").show(
        len(catalog), truncate=False
    )
    return 0


def _sync(options: argparse.Namespace) -> int:
    """Make a store equal to a CSV package: load corrections, and delete what was removed."""
    spark = session()
    package = CsvPackage.open(spark, options.package)
    report_df = releases.sync(Store(spark, options.output), package)
    report_df.orderBy("resource").show(len(package.catalog), truncate=False)
    return 0


def _sql(options: argparse.Namespace) -> int:
    """Run Spark SQL over the resources of a package."""
    return _output_result(
        run_job(session(), "query_package", options.package, sql=options.query), options
    )


def _list_jobs(_: argparse.Namespace) -> int:
    """List the jobs that `run` offers."""
    for name, job in sorted(get_all_jobs().items()):
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run(options: argparse.Namespace) -> int:
    """Run one job on a package."""
    job = get_all_jobs()[options.job]
    if options.output and "output" not in inspect.signature(job).parameters:
        options.parser.error(f"{options.job} writes no tables of its own; use --save")
    job_kwargs = {"output": options.output} if options.output else {}
    return _output_result(
        run_job(session(), options.job, options.package, **job_kwargs), options
    )


def _validate_integer_arg(text: str) -> str:
    if not re.fullmatch(ARGUMENT_PATTERN, text):
        raise argparse.ArgumentTypeError(f"invalid int value: {text!r}")
    return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridprep", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, action) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action, parser=subparser)
        return subparser

    add_command("validate", _validate).add_argument("source", help=SOURCE_HELP)

    ingest_parser = add_command("ingest", _ingest)
    ingest_parser.add_argument("source", help=SOURCE_HELP)
    ingest_parser.add_argument(
        "output", help="the folder of the tables; may hold earlier runs"
    )

    sync_parser = add_command("sync", _sync)
    sync_parser.add_argument(
        "package", help="the folder of a descriptor with CSV files"
    )
    sync_parser.add_argument(
        "output", help="the folder of the tables; may hold earlier syncs"
    )

    add_command("jobs", _list_jobs)
    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "job", choices=sorted(get_all_jobs()), metavar="job", help="see `gridprep jobs`"
    )
    run_parser.add_argument("package", help=PACKAGE_HELP)
    run_parser.add_argument(
        "--output", help="where the job keeps the tables that it writes"
    )

    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("package", help=PACKAGE_HELP)
    sql_parser.add_argument(
        "query", help="resources are tables under their declared names"
    )
    for cmd_parser in (run_parser, sql_parser):
        cmd_parser.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        cmd_parser.add_argument(
            "--rows", type=int, default=20, help="rows to show without --save"
        )

    sum_parser = add_command("sum", _sum)
    for name in ("alpha", "beta"):
        sum_parser.add_argument(
            f"-{name[0]}",
            f"--{name}",
            type=_validate_integer_arg,
            default=str(DEFAULT_ARGUMENT),
            help="an integer (default: %(default)s)",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _build_parser().parse_args(argv)
    return options.action(options)
