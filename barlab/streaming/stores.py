"""Streaming bar tables. Version columns determine precedence, so arrival order does not matter."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barlab.operators import price_files
from barlab.operators.bars import (
    DAY,
    LOAD_COLUMNS,
    OHLCV,
    IS_VALID_BAR,
    VERSION_COLUMNS,
    get_latest_versions,
)
from barlab.operators.frames import cached, get_latest_by_key, repartition_by_keys
from barlab.settings import HISTORY_START, DEFAULT_STUDY
from barlab.sources.keyed_table import KeyedTable
from barlab.streaming.job import StreamJob

_BAR_SCHEMA = """trade_date date, open_price double, high_price double, low_price double,
    close_price double, volume bigint"""


class BarStore(StreamJob):
    """Maintains the valid bars from loads that may be late, duplicated or corrected.

    Invalid versions are stored as tombstones and filtered out on read, so a late-arriving older
    version cannot restore a deleted bar. Processing a batch never requires reading the table.
    """

    name = "bars"
    schema = f"symbol string, {_BAR_SCHEMA}, loaded_at timestamp_ntz, bar_id bigint"
    keys = DAY
    precedence = VERSION_COLUMNS

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.commit(
            get_latest_versions(batch_df.selectExpr(*LOAD_COLUMNS)), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read().where(IS_VALID_BAR).selectExpr(*DAY, "bar_id", *OHLCV)


class PriceFileStore(StreamJob):
    """Maintains the bars of each symbol's latest price file and quarantines rejected files.

    A symbol's bars are stored as one row, so a newer file replaces all of them.
    """

    source = "price_files"
    name = "files"
    schema = f"symbol string, saved_at timestamp_ntz, file_id bigint, bars array<struct<{_BAR_SCHEMA}>>"
    precedence = price_files.FILE_VERSION

    def __init__(
        self, spark: SparkSession, output: str, start: date = HISTORY_START
    ) -> None:
        super().__init__(spark, output, DEFAULT_STUDY, start)
        self.first_day = start
        self.quarantine = KeyedTable(
            self.workspace,
            "quarantine",
            "file_id bigint, symbol string, saved_at timestamp_ntz, reason string, content string",
            ["file_id"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            price_files.parse(repartition_by_keys(batch_df, "file_id"), self.first_day)
        ) as parsed_df:
            self.quarantine.commit(
                price_files.rejected_files(parsed_df, batch_df), batch_id
            )
            self.table.commit(
                get_latest_by_key(parsed_df, self.keys, self.precedence), batch_id
            )

    def result(self) -> DataFrame:
        return price_files.accepted_bars(self.table.read(), "file_id")
