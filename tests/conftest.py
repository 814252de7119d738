import os
from pathlib import Path

import pytest

from firstbill.session import build_session
from tests import tables


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session whose time zone enters DST within the sample data, which must not affect results."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("firstbill-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def damaged_data(small_data, tmp_path_factory) -> str:
    """Write the small sample with nulls, edge-case values, duplicate rows and skewed keys in every table."""
    damaged_tables = {
        name: tables.damaged(name, tables.read(small_data, name), 0.04, seed=1)
        for name in tables.TABLE_NAMES
    }
    return tables.write_tables(tmp_path_factory.mktemp("damaged"), **damaged_tables)


@pytest.fixture(scope="session")
def empty_data(small_data, tmp_path_factory) -> str:
    empty_tables = {
        name: tables.read(small_data, name).slice(0, 0) for name in tables.TABLE_NAMES
    }
    return tables.write_tables(tmp_path_factory.mktemp("empty"), **empty_tables)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides ``spark.sql`` settings for the duration of the test."""
    overridden_keys = []

    def set_sql_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            overridden_keys.append(f"spark.sql.{name}")
            spark.conf.set(overridden_keys[-1], value)

    yield set_sql_conf
    for name in overridden_keys:
        spark.conf.unset(name)
