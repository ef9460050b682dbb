"""Fixtures shared by the tests."""

from __future__ import annotations

import pytest

from patentloom.session import build_session
from tests import made_up_data
from tests.support import NO_BROADCAST, data_dir, session_conf


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Disable broadcast joins and partition coalescing to exercise the large-table code paths."""
    with session_conf(
        spark,
        {**NO_BROADCAST, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """A data directory of small edge-case tables with nulls, duplicates and unusual text."""
    return made_up_data.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up_data.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A data directory of empty tables."""
    tables = {
        name: table.slice(0, 0)
        for name, table in made_up_data.generate_edge_case_tables().items()
    }
    return made_up_data.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="module")
def folders(request, awkward_dir, empty_dir):
    """The sample, edge-case and empty data directories. A module's ``SCALE`` sizes the sample."""
    sample_dir = data_dir(getattr(request.module, "SCALE", "sf0.01"))
    return {"given": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(params=["given", "awkward", "empty"])
def folder(request, folders):
    return folders[request.param]
