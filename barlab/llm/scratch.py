"""Intermediate tables written to shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barlab.sources.workspace import Workspace, new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows can be several megabytes, so keep row groups small and check their size from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


class ScratchSpace:
    """The tables of one operator run, in a new folder under ``spark.checkpoint.dir``.

    Those that the operator's result reads from stay there after the run.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._workspace = Workspace(spark, new_scratch_path(spark, purpose))
        self._tables: list[DataFrame] = []

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back, truncating its lineage and releasing its shuffle files."""
        name = f"table-{len(self._tables)}"
        with _shuffle_cleanup_enabled(df.sparkSession):
            writer = self._workspace.writer(name, df).options(**_PARQUET_OPTIONS)
            writer.parquet(self._workspace.path(name))
        self._tables.append(self._workspace.read(name, schema=df.schema))
        return self._tables[-1]

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``. They must not be read afterwards."""
        for index, stored in enumerate(self._tables):
            if any(stored is table for table in tables):
                self._workspace.discard(f"table-{index}")

    def keep_only(self, *tables: DataFrame) -> None:
        """Delete all of this run's tables except ``tables``."""
        self.discard(
            *(
                stored
                for stored in self._tables
                if all(stored is not table for table in tables)
            )
        )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. Spark otherwise keeps the files until the next GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
