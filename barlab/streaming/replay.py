"""Replay a stored table through a streaming job, for backfills or testing."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from barlab.operators.frames import with_expr_columns
from barlab.sources.tables import read_table, table_path
from barlab.streaming.job import FILES_PER_BATCH, StreamJob

# Minimum number of batches. Large tables use more, to limit both the batch size and the work lost
# on failure.
NUM_BATCHES = 3
ROWS_PER_BATCH = 200_000_000


def replay(job: StreamJob, data_dir: str, min_batches: int = NUM_BATCHES) -> DataFrame:
    """Stream the job's source table in no particular order, and return the job's result.

    The table's files are read in place, whether or not it is partitioned. A micro-batch reads whole
    files, so a table with fewer files than ``min_batches`` is first rewritten as smaller
    files.
    """
    source_df = read_table(job.spark, data_dir, job.source)
    input_dir = table_path(data_dir, job.source)
    n_files = _count_files(source_df)
    if n_files < min_batches:
        n_target_files = min_batches * max(
            1, job.spark.sparkContext.defaultParallelism // 2
        )
        input_dir = job.workspace.path("landing")
        rows_per_file = max(1, source_df.count() // n_target_files)
        writer = job.workspace.writer("landing", source_df)
        writer.option("maxRecordsPerFile", rows_per_file).parquet(input_dir)
        n_files = _count_files(job.workspace.read("landing", schema=source_df.schema))
    files_per_batch = min(max(1, n_files // min_batches), FILES_PER_BATCH)
    job.start(job.watch(input_dir, files_per_batch)).awaitTermination()
    job.workspace.discard("landing")
    return job.result()


def replay_in_load_order(
    job: StreamJob, data_dir: str, rows_per_batch: int = ROWS_PER_BATCH
) -> DataFrame:
    """Partition the loads by ``loaded_at`` range in one pass, then stream each period in order.

    The job must not have processed any of these loads before, or they would arrive out of order.
    """
    loads = read_table(job.spark, data_dir, job.source)
    workspace = job.workspace
    n_batches = max(NUM_BATCHES, math.ceil(loads.count() / rows_per_batch))
    quantiles = ", ".join(f"{n} / {n_batches}" for n in range(1, n_batches))
    bounds_expr = f"CAST(percentile_approx(loaded_at, array({quantiles}), {20 * n_batches}) AS ARRAY<STRING>)"
    periods = with_expr_columns(
        loads,
        period=_period_index_expr(
            sorted(set(loads.selectExpr(bounds_expr).first()[0] or []))
        ),
    )
    workspace.writer("periods", periods).partitionBy("period").parquet(
        workspace.path("periods")
    )
    for name in workspace.names("periods"):
        if name.startswith("period="):
            workspace.rename("periods", name, name.replace("period=", "landed-"))
            job.start(
                job.watch(workspace.path("periods", "landed-*"))
            ).awaitTermination()
    workspace.discard("periods")
    return job.result()


def _count_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without copying the file list out of the JVM."""
    return len(df._jdf.inputFiles())


def _period_index_expr(upper_bounds: Sequence[str], offset: int = 0) -> str:
    """Build SQL that finds a load's zero-padded period index by binary search over ``upper_bounds``."""
    if not upper_bounds:
        return f"'{offset:08}'"
    mid = len(upper_bounds) // 2
    left = _period_index_expr(upper_bounds[:mid], offset)
    right = _period_index_expr(upper_bounds[mid + 1 :], offset + mid + 1)
    return f"if(loaded_at <= TIMESTAMP_NTZ '{upper_bounds[mid]}', {left}, {right})"
