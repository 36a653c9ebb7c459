import os
from pathlib import Path

import pytest

from tallyhouse.session import build_session, override_settings
from tallyhouse.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_data

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    return write_edge_case_data(spark, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["medium_data", "awkward_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), catalog=False)


@pytest.fixture
def like_a_cluster(spark):
    """Disable partition coalescing and auto-broadcast so small inputs run like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with override_settings(spark, settings):
        yield
