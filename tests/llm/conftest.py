from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """block bucket component copies digest fold host kept lane n_rows original parent path
    payload record_id role row row_key rule score shard size spans token toxic value
    version""".split()


@pytest.fixture(scope="session")
def frame(spark) -> Callable[[str, Iterable[tuple]], DataFrame]:
    """Return a factory for three-partition DataFrames with extra columns to expose name collisions."""

    def create_df(schema: str, rows: Iterable[tuple]) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        table = pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
        extra_columns = {
            name: lit("extra")
            for name in CONFLICTING_COLUMNS
            if name not in arrow_schema.names
        }
        return (
            spark.createDataFrame(table, schema)
            .repartition(3)
            .withColumns(extra_columns)
        )

    return create_df


@pytest.fixture
def wide_shuffles(spark) -> Iterator[None]:
    """Temporarily use a large shuffle partition count with AQE partition coalescing disabled."""
    conf_overrides = {
        "spark.sql.shuffle.partitions": 500,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    original_conf = {name: spark.conf.get(name) for name in conf_overrides}
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def docs(frame) -> Callable[[Iterable[tuple]], DataFrame]:
    return lambda rows: frame("doc_id long, text string", rows)


@pytest.fixture(scope="session")
def pages(frame) -> Callable[[Iterable[tuple]], DataFrame]:
    return lambda rows: frame("page_id long, url string, html string", rows)
