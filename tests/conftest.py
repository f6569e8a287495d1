import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from gridprep.session import create_local_session
from tests.packages import write_edge_case_package, write_empty_package
from tests.support import clean, get_physical_plan


@pytest.fixture(scope="session")
def spark():
    low_parallelism_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
    }
    session = create_local_session(os.cpu_count(), **low_parallelism_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """The folder containing the sf0.001, sf0.01 and sf0.1 packages."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def small(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_edge_case_package(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_empty_package(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def cluster_like(spark):
    """A session with a large UTC offset and no auto-broadcast joins or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture
def table(spark):
    """A factory that builds a clean resource from its name and rows."""
    return partial(clean, spark)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan and partition columns of each table written to a store."""
    plans = []
    original_partition_by = DataFrameWriter.partitionBy

    def capture_plan(writer, *columns):
        plans.append((get_physical_plan(writer._df), columns))
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", capture_plan)
    return plans
