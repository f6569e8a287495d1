"""SparkSession setup for the command line and for local use."""

from pyspark.sql import SparkSession

_THROUGHPUT_OPTIONS = (
    "-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
)


def session(**settings: str) -> SparkSession:
    """Get or create a session. The master and sizing come from `spark-submit` or `settings`."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        # Recording the Python call site of every expression takes longer than building it.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName("gridprep")
        .config(map=defaults | settings)
        .getOrCreate()
    )


def create_local_session(
    cores: int, memory: str = "4g", java_options: str = "", **settings: str
) -> SparkSession:
    """Get or create a local-mode session tuned for small files and many short jobs."""
    local_defaults = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": f"{_THROUGHPUT_OPTIONS} {java_options}",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    return session(**local_defaults | settings)
