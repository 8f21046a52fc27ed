from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from pitwall.session import build_session
from pitwall.sources.catalog import Warehouse
from tests.messy_data import write_messy_archive
from tests.support import write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
        # Use an unusual time zone to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to an archive of realistic sample data."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Path to a small archive with many nulls, ties, duplicates and unusual strings."""
    return write_messy_archive(tmp_path_factory.mktemp("messy"))


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request) -> str:
    """Archive path, parametrized over the sample and messy archives."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def archive_of(tmp_path):
    """Factory that writes an archive with the given tables and returns its directory."""
    return lambda **tables: write_archive(
        tmp_path / f"archive-{uuid.uuid4().hex}", **tables
    )


@pytest.fixture
def warehouse(tmp_path) -> Warehouse:
    return Warehouse.under(
        str(tmp_path / "ware house's"), f"test_{uuid.uuid4().hex[:8]}"
    )
