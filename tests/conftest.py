from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from barlab.session import build_session
from barlab.sources.tables import SCHEMAS
from tests.awkward_data import (
    as_arrow,
    make_edge_case_tables,
    make_history,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local session that retries a failed task once, so tests can simulate executor loss."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # A time zone far from UTC and with daylight saving exposes accidental timestamp conversions.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(sample_dir, tmp_path_factory) -> str:
    """Return a directory of the sample tables with all edge-case rows appended."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), sample_dir, make_edge_case_tables(), SCHEMAS
    )


@pytest.fixture(scope="session")
def empty_dir(sample_dir, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), sample_dir, {}, ["network_weights"]
    )


@pytest.fixture(scope="session")
def table(spark, sample_dir) -> Callable[[str, list[dict]], DataFrame]:
    """Return a factory that builds a DataFrame from rows, using the named input table's schema."""
    return lambda name, rows: spark.createDataFrame(
        as_arrow(sample_dir, name, rows), SCHEMAS[name]
    )


@pytest.fixture(scope="session")
def bars_of(table) -> Callable[..., DataFrame]:
    """Return a factory that builds consecutive daily bars from each symbol's close prices."""
    return lambda **closes_by_symbol: table(
        "daily_bars",
        [
            row
            for symbol, closes in closes_by_symbol.items()
            for row in make_history(symbol, closes)
        ],
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
