"""Shared Spark session fixture for the test suite."""

from __future__ import annotations

import pytest
from wardlens.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a non-UTC zone, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session
