"""Shared fixtures for the Spark session, the data directories and forcing large-input plans."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import LARGE_INPUT_CONF, write_tables
from venuelens.session import create_session_builder, settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # The tests run thousands of tiny jobs, so the optimizing JIT compiler only adds overhead.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms3g"
    return (
        create_session_builder("venuelens-tests")
        .master("local[4]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", jvm_options)
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "FATAL")
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of the generated tables. ``TEST_SCALE`` overrides the scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.01")
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small tables of mostly edge-case rows and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(params=["small", "as-if-large"])
def any_size(request, spark) -> Iterator[None]:
    """Run a test twice: with default thresholds, and with ones that force large-input plans."""
    with settings(spark, LARGE_INPUT_CONF if request.param == "as-if-large" else {}):
        yield
