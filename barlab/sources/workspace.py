"""Output and scratch folders on any file system that Spark can access."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

_OWNER_MARKER = "_BARLAB"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path in the shared folder that the cluster names in ``spark.checkpoint.dir``.

    A session that runs in a single process may leave that unset, and gets a temporary path.
    """
    sc = spark.sparkContext
    name = f"{prefix}-{uuid.uuid4().hex}"
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return f"{checkpoint_dir.rstrip('/')}/{name}"
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"{tempfile.gettempdir()}/barlab-{sc.applicationId}/{name}"


def _hadoop_path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, path: str):
    return _hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, for readers that lack Hadoop's defaults."""
    return _file_system(spark, path).makeQualified(_hadoop_path(spark, path)).toString()


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and folders that match a glob pattern."""
    return len(
        _file_system(spark, pattern).globStatus(_hadoop_path(spark, pattern)) or []
    )


class Workspace:
    """A job's output folder, with one named table per subfolder.

    Writes overwrite existing tables. To avoid overwriting data the library does not own, the folder
    must be new, empty or contain the owner marker from an earlier run.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = _file_system(spark, self.root)
        self._made: set[str] = set()
        if not self._files.exists(self._locate(_OWNER_MARKER)):
            if self.names():
                raise FileExistsError(
                    f"{self.root} holds other files; name a new or empty folder"
                )
            self._files.create(self._locate(_OWNER_MARKER)).close()

    def bind_to(self, *settings: object, topic: str = "settings") -> None:
        """For jobs that build on earlier output: refuse a folder begun with other settings."""
        prefix = f"_{topic.upper()}-"
        marker = prefix + hashlib.sha256(repr(settings).encode()).hexdigest()[:16]
        if any(name.startswith(prefix) and name != marker for name in self.names()):
            raise FileExistsError(
                f"{self.root} holds a run with other {topic}; name a new folder"
            )
        self._files.create(self._locate(marker)).close()

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def qualified(self, *parts: str) -> str:
        return qualified_path(self.spark, self.path(*parts))

    def _locate(self, *parts: str):
        return _hadoop_path(self.spark, self.path(*parts))

    def names(self, *parts: str) -> list[str]:
        """Return the sorted entry names in the root folder or one of its subfolders."""
        folder = self._locate(*parts)
        entries = self._files.listStatus(folder) if self._files.exists(folder) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def has(self, name: str) -> bool:
        """Return whether the table has a ``_SUCCESS`` marker, which excludes partial writes."""
        return self._files.exists(self._locate(name, "_SUCCESS"))

    def writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        """Return an overwrite-mode writer for ``path(name)`` that emits a ``_SUCCESS`` marker."""
        if not self._files.exists(self._locate(name)):
            self._made.add(name)
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        return df.write.mode("overwrite").options(**options)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and read it back, which also truncates its lineage."""
        self.writer(name, df).parquet(self.path(name))
        return self.read(name, schema=df.schema)

    def read(self, *names: str, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*map(self.path, names))

    def rename(self, table: str, old_name: str, new_name: str) -> None:
        """Rename a folder inside a table created by this instance."""
        paths = self._locate(table, old_name), self._locate(table, new_name)
        if table not in self._made or not self._files.rename(*paths):
            raise OSError(f"cannot rename {self.path(table, old_name)}")

    def discard(self, name: str) -> None:
        """Delete a table only if this instance created it."""
        if name in self._made:
            self._files.delete(self._locate(name), True)
            self._made.remove(name)
