"""Shared fixtures.

`TEST_DATA_DIR` is the directory containing the sample datasets. `TEST_DATASETS` selects the datasets
that queries are tested against: 'awkward' (edge cases) and 'empty' are generated here, and any other
name refers to a sample dataset.
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tablewright.runtime import build_session
from tablewright.sources.warehouse import Warehouse
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import Tables, write_tables

DATASETS = os.environ.get("TEST_DATASETS", "awkward empty").split()


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tablewright-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            # Disable the JVM's optimising JIT compiler: its overhead outweighs the gain for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Use a large, fractional-hour UTC offset to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Tables:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session", params=DATASETS)
def tables(request, tmp_path_factory) -> Tables:
    if request.param == "awkward":
        return request.getfixturevalue("awkward")
    if request.param == "empty":
        return write_tables(
            tmp_path_factory.mktemp("empty"),
            spec_columns=make_edge_case_tables()["spec_columns"],
        )
    return Tables(request.getfixturevalue("sample_root") / request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
