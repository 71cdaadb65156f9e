"""Fixtures for a shared Spark session and standard, edge-case and empty data directories."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from salesloom.session import build_session
from tests.support.compare import connect
from tests.support.folders import write_empty_folder, write_edge_case_folder

# Keep Hypothesis runs deterministic regardless of machine load.
settings.register_profile(
    "steady", derandomize=True, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("steady")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "salesloom-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a non-UTC zone to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory) -> str:
    return write_edge_case_folder(data_root / "sf0.001", tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(data_root, tmp_path_factory) -> str:
    return write_empty_folder(data_root / "sf0.001", tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def odd_db(odd_dir):
    return connect(odd_dir)
