"""Base class for streaming jobs: a file source, a checkpoint and an idempotent table sink."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barlab.settings import DEFAULT_STUDY, StudyConfig
from barlab.sources.keyed_table import KeyedTable
from barlab.sources.tables import SCHEMAS
from barlab.sources.workspace import Workspace

# Cap the files per micro-batch so that a large backlog is not processed as a single batch.
FILES_PER_BATCH = 5000


class StreamJob(ABC):
    """Upserts each micro-batch's changes into one keyed table under ``output``.

    The batch ID is the commit number. On restart, Spark replays the unfinished batch with the same
    rows, and it is applied only if its commit is missing, which gives exactly-once semantics.
    """

    # The source table name, followed by the arguments for the job's KeyedTable.
    source: str = "daily_bars"
    name: str
    schema: str
    keys: Sequence[str] = ("symbol",)
    precedence: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        study: StudyConfig = DEFAULT_STUDY,
        *settings: object,
    ) -> None:
        """Open ``output``, raising if it was initialized with a different ``study`` or ``settings``."""
        self.spark = spark
        self.workspace = Workspace(spark, output)
        self.study = study
        self.workspace.bind_to(self.name, study, *settings)
        self.table = KeyedTable(
            self.workspace, self.name, self.schema, self.keys, self.precedence
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before it reaches ``foreachBatch``. A no-op by default."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch's changes. The commit to ``table`` must be the last write."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the output table."""

    def watch(self, input_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the Parquet files in ``input_dir`` using the source table's schema."""
        reader = self.spark.readStream.schema(SCHEMAS[self.source])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(input_dir)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running at an interval like ``5 minutes``."""
        if self.table.next_number() and not self.workspace.names(
            "checkpoint", "offsets"
        ):
            raise RuntimeError(
                f"{self.workspace.root} has results but has lost their checkpoint"
            )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply_once)
            .option("checkpointLocation", self.workspace.path("checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= self.table.next_number():
            self.apply(batch_df, batch_id)
