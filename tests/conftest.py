import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gaugeworks.session import configure
from tests.odd_rows import write_tables_with_edge_cases


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.001", help="folder under TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # The tests run many tiny jobs, so tune the JVM for startup time over peak throughput.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m "
            "-Xms2g -XX:+UseParallelGC -XX:+UseTransparentHugePages",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield configure(session)
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, data_root, tmp_path_factory) -> str:
    """Return a temporary directory of the stored tables with edge-case rows added to each."""
    output_dir = tmp_path_factory.mktemp("tables")
    write_tables_with_edge_cases(
        data_root / request.config.getoption("--scale"), output_dir
    )
    return str(output_dir)
