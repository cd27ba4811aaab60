from __future__ import annotations

import os
from pathlib import Path
from typing import NamedTuple

import pytest

from quartercast.session import create_session
from quartercast.sources.registry import Registry
from tests.awkward_tables import VERSION_POINTER_ROWS, build_edge_case_tables
from tests.brute_force import series_by_company
from tests.building import write_tables
from tests.comparing import connect_duckdb


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("quartercast-tests", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """A folder of edge-case tables."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """A folder in which every table except the version pointer is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), version_pointer=VERSION_POINTER_ROWS
    )


class SampleTables(NamedTuple):
    folder: str
    series: dict[str, list[tuple]]


@pytest.fixture(params=["sf0.01", "awkward", "empty"])
def any_tables(request, data_dir) -> SampleTables:
    """Parametrize over the test datasets, each with its per-company series computed in plain Python."""
    folder = (
        str(data_dir / request.param)
        if request.param.startswith("sf")
        else request.getfixturevalue(request.param)
    )
    return SampleTables(
        folder,
        series_by_company(connect_duckdb(folder).sql("FROM window_store").fetchall()),
    )


@pytest.fixture
def registry(spark, tmp_path) -> Registry:
    return Registry(spark, str(tmp_path / "registry"))


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_values = {}

    def override_conf(key: str, value) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(set_conf):
    """Disable automatic broadcast joins and AQE partition coalescing, so small shuffles keep multiple partitions."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
