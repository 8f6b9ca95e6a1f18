"""Shared fixtures: a small local Spark session and common test datasets."""

import os

import pytest

from reelcare.operators import (
    components,
    grids,
    intervals,
    numbering,
    repeated_join,
    tiles,
)
from reelcare.session import build_session, session_settings
from tests.messy_data import generate_messy_tables
from tests.support import write_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.warehouse.dir": os.fspath(tmp_path_factory.mktemp("warehouse")),
            # On tables this small, compiling generated code takes longer than interpreting the plan.
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.codegen.factoryMode": "NO_CODEGEN",
            # Use a zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def messy():
    return generate_messy_tables(seed=1)


@pytest.fixture(scope="session")
def messy_dir(spark, messy, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), **messy)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path):
    return os.fspath(tmp_path / "output")


@pytest.fixture
def everything_is_large(spark, monkeypatch):
    """Lower every size threshold so that small tables exercise the code paths for large and skewed data."""
    monkeypatch.setattr(numbering, "SMALL_GROUP_ROWS", 10)
    monkeypatch.setattr(numbering, "POSITIONS_PER_BLOCK", 8)
    monkeypatch.setattr(numbering, "PROBED_ROWS", 25)
    monkeypatch.setattr(tiles, "ROWS_PER_TILE", 12)
    monkeypatch.setattr(repeated_join, "ROWS_PER_SHARD", 8)
    monkeypatch.setattr(grids, "SERIES_BLOCK", 8)
    monkeypatch.setattr(components, "FEW_EDGES", 30)
    monkeypatch.setattr(intervals, "FEW_INTERVALS", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
