"""Helpers for running Arrow functions in Spark tasks and converting results to a declared schema.

Each Python worker has a memory budget of about 300 MB, plus what its longest text requires. Input
batches are therefore limited to a few MB, and unused memory is released before and after each task.
"""

from __future__ import annotations

import ctypes
import math
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlab.session import get_parallelism

# Output of a task function: columns keyed by name, or a list of rows with values in schema order.
Output = Mapping[str, Sequence] | list[tuple]

BATCH_BYTES = 2 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_GROUPS_PER_TASK = 32


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size, unless the session already sets it.

    The executor and the worker each hold several copies of a batch, which Spark does not track.
    The setting is not restored afterwards because results are evaluated lazily.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def _make_batch_converter(
    rows: DataFrame, schema: str
) -> Callable[[Output], pa.RecordBatch]:
    _limit_arrow_batch_size(rows.sparkSession)
    use_large_types = (
        rows.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes")
        == "true"
    )
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )

    def to_record_batch(output: Output) -> pa.RecordBatch:
        if not isinstance(output, Mapping):
            output = {
                name: [row[i] for row in output]
                for i, name in enumerate(arrow_schema.names)
            }
        return pa.RecordBatch.from_pydict(output, arrow_schema)

    return to_record_batch


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _iter_releasing_memory(results: Iterator) -> Iterator:
    """Yield ``results``, releasing unused memory before and after.

    Workers are reused across tasks, and Arrow and NumPy would each retain their peak allocation.
    """
    _release_memory()
    pa.set_memory_pool(pa.system_memory_pool())
    yield from results
    _release_memory()


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Output]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``func`` as Arrow batches."""
    to_record_batch = _make_batch_converter(rows, schema)
    return rows.mapInArrow(
        lambda batches: _iter_releasing_memory(map(to_record_batch, func(batches))),
        schema,
    )


def deal(rows: DataFrame, number: str, n_groups: int) -> DataFrame:
    """Repartition size-bounded groups round-robin by the zero-based group id column ``number``."""
    n_tasks = max(
        get_parallelism(rows.sparkSession), math.ceil(n_groups / _GROUPS_PER_TASK)
    )
    return rows.repartitionById(max(1, min(n_groups, n_tasks)), number)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Output],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single batch. The caller must bound the group size."""
    to_record_batch = _make_batch_converter(rows, schema)

    def run(batches):
        yield to_record_batch(func(pa.concat_batches(list(batches))))

    # Spark selects the iterator API from these type hints, which must be types rather than strings.
    run.__annotations__ = dict.fromkeys(("batches", "return"), Iterator[pa.RecordBatch])
    return rows.groupBy(*keys).applyInArrow(run, schema)


def map_texts(
    texts: Column,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    kind: str,
) -> Column:
    """Apply ``func`` as an Arrow UDF to batches with a ``text`` column, in row order."""

    def run(arrays):
        batches = (pa.record_batch({"text": array}) for array in arrays)
        return _iter_releasing_memory(map(pa.array, func(batches)))

    _limit_arrow_batch_size(SparkSession.active())
    run.__annotations__ = dict.fromkeys(("arrays", "return"), Iterator[pa.Array])
    return arrow_udf(run, kind)(texts)
