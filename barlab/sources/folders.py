"""List, read and write files on executors, for folders with one file per key.

Spark's file sources skip empty files and names starting with ``_`` or a dot, collect their listing
on the driver, and overwrite partitions there sequentially. These helpers avoid those limits. They
support any storage that PyArrow can access from an executor: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, lower

from barlab.operators.frames import InvalidInputError, repartition_by_keys
from barlab.sources.workspace import qualified_path

_ENTRY_SCHEMA = "path string, is_folder boolean, modified_micros long"
_BATCH_ENTRIES = 10_000
_BATCH_BYTES = 16 << 20


def arrow_location(path: str) -> tuple[fs.FileSystem, str]:
    """Convert an absolute Hadoop path to a PyArrow file system and path."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def read_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Return ``path``, ``modified_micros`` and ``content`` for every file ending in ``suffix``.

    The match is case-insensitive. Subfolders are listed in parallel, skipping those that start with
    ``_`` or a dot because they hold other writers' uncommitted output. Entries are shuffled in
    bounded batches to spread reads across all tasks. A file is opened only if the query needs its
    content.
    """
    root = qualified_path(spark, folder)
    filesystem, arrow_path = arrow_location(root)
    if filesystem.get_file_info(arrow_path).type != fs.FileType.Directory:
        raise InvalidInputError(f"{folder} is not a folder")
    entries = spark.range(1, numPartitions=1).select(
        lit(root).alias("path"), lit(True).alias("is_folder")
    )
    for deep in (False, True):
        entries = repartition_by_keys(
            entries.mapInArrow(partial(_expand_folders, root, deep), _ENTRY_SCHEMA),
            "path",
        )
    matching_files = entries.where(lower("path").endswith(suffix.lower()))
    return matching_files.select(
        "path", "modified_micros", read_file_content(root, "path").alias("content")
    )


def read_file_content(root: str, path: str) -> Column:
    """Read the file at each ``path`` under ``root`` into a binary column, in bounded batches."""

    def read_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        client = _FileSystemClient(root)
        contents = []
        buffered_bytes = 0
        for file_path in (
            file_path for batch in batches for file_path in batch.to_pylist()
        ):
            contents.append(client.read(file_path))
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.array(contents, pa.binary())
                contents, buffered_bytes = [], 0
        if contents:
            yield pa.array(contents, pa.binary())

    return arrow_udf(read_batches, "binary")(path)


def write_files(rows: DataFrame, root: str) -> DataFrame:
    """Write each row's ``content`` to its ``path`` under ``root`` and return the other columns.

    Writes are lazy and run when the result is materialized. Each file is renamed atomically once
    complete, so readers never see partial content and task retries are safe.
    """

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = _FileSystemClient(root)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                client.write(path, content.as_buffer())
            yield batch.select(
                [name for name in batch.schema.names if name != "content"]
            )

    return rows.mapInArrow(write_batches, rows.drop("content").schema)


class _FileSystemClient:
    """Per-task file system client that accepts Hadoop-style paths under ``root``."""

    def __init__(self, root: str) -> None:
        self._root = root
        self._files, self._base = arrow_location(root)

    def _name(self, path: str) -> str:
        return self._base + path.removeprefix(self._root)

    def read(self, path: str) -> bytes:
        with self._files.open_input_stream(
            self._name(path), compression=None
        ) as stream:
            return stream.read()

    def write(self, path: str, content: pa.Buffer) -> None:
        target_path = self._name(path)
        temp_path = f"{target_path}.{TaskContext.get().taskAttemptId()}.open"
        self._files.create_dir(target_path.rpartition("/")[0])
        with self._files.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        self._files.move(temp_path, target_path)

    def entries(self, path: str, deep: bool) -> Iterator[dict]:
        """Yield a folder's direct children or, if ``deep``, all its files recursively."""
        for name, is_folder, modified_nanos in self._level(self._name(path)):
            child_path = f"{path}/{name}"
            if is_folder and name.startswith(("_", ".")):
                continue
            if is_folder and deep:
                yield from self.entries(child_path, deep)
            else:
                modified_micros = modified_nanos // 1000
                yield {
                    "path": child_path,
                    "is_folder": is_folder,
                    "modified_micros": modified_micros,
                }

    def _level(self, name: str) -> Iterator[tuple[str, bool, int]]:
        """Yield direct children, lazily on local mounts. PyArrow lists other stores eagerly."""
        if not isinstance(self._files, fs.LocalFileSystem):
            for info in self._files.get_file_info(fs.FileSelector(name)):
                yield info.base_name, info.type == fs.FileType.Directory, info.mtime_ns or 0
            return
        with os.scandir(name) as dir_entries:
            for entry in dir_entries:
                if entry.is_dir() or entry.is_file():
                    yield entry.name, entry.is_dir(), entry.stat().st_mtime_ns


def _expand_folders(
    root: str, deep: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry with its contents, passing file entries through."""
    client = _FileSystemClient(root)
    expanded_entries = (
        entry
        for batch in batches
        for row in batch.to_pylist()
        for entry in (client.entries(row["path"], deep) if row["is_folder"] else [row])
    )
    while chunk := list(islice(expanded_entries, _BATCH_ENTRIES)):
        yield pa.RecordBatch.from_pylist(chunk)
