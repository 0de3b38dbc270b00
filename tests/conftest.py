import functools
import os
from pathlib import Path

import pytest

from adclick import cli
from adclick.plans.warehouse import Warehouse
from adclick.session import start_session
from tests import tables
from tests.comparing import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "adclick tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "2g",
            # Tests are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # A fractional-hour offset exposes code that uses the session time zone instead of UTC.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def supplied_dir():
    """Return the path of the smallest supplied dataset that exceeds the training pair limit."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return tables.write(tmp_path_factory.mktemp("odd"), tables.make_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def warehouse(spark):
    """Share one Warehouse per folder across tests and jobs, so preparation and fitting run once."""
    cached_factory = functools.cache(Warehouse)
    with pytest.MonkeyPatch.context() as patch:
        for module in {job.__module__ for job in cli.jobs().values()}:
            patch.setattr(f"{module}.Warehouse", cached_factory)
        yield functools.partial(cached_factory, spark)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcasts so joins are planned as if both sides were large."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
