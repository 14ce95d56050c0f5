import os
import uuid
from pathlib import Path

import pytest

from martwright.session import create_session
from martwright.sources.raw import FolderSource
from martwright.sources.warehouse import Warehouse
from tests import odd_tables
from tests.support import setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a DST time zone, since results must not depend on the session time zone."""
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, str(tmp_path / "warehouse"), prefix=f"test_{uuid.uuid4().hex[:8]}_"
    )


@pytest.fixture
def nothing_is_small(spark):
    """Disable automatic broadcast joins so that operators run as they would on large tables."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture(scope="session")
def sample_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_raw_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def source_of(spark, tmp_path_factory):
    """Return a factory that builds a FolderSource from rows keyed by raw table name. Omitted tables are empty."""
    return lambda **tables: FolderSource(
        spark, odd_tables.write(tmp_path_factory.mktemp("source"), tables)
    )
