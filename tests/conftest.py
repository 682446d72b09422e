"""Shared pytest fixtures."""

import os
from dataclasses import replace
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_exports
from tests.support import CLUSTER_LIKE_CONF, create_local_session, settings
from tillhouse.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_exports(spark, tmp_path_factory) -> str:
    return write_edge_case_exports(tmp_path_factory.mktemp("exports"))


@pytest.fixture
def cluster_like(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def warehouse(spark) -> Warehouse:
    scratch = Warehouse.scratch(spark)
    return replace(scratch, root=f"{scratch.root}/odd name 5%")
