"""Data quality metrics for the bar feed, by load date and market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlab.operators.bars import IS_COMPLETE, HAS_BAR_KEY
from barlab.operators.frames import aggregate
from barlab.operators.universe import with_market
from barlab.sources.keyed_table import KeyedTable
from barlab.streaming.job import StreamJob

_COUNT_AGGS = {
    "n_rows": "count(*)",
    "n_late": "count_if(late)",
    "n_incomplete": "count_if(incomplete)",
}


class LoadMonitor(StreamJob):
    """Counts total records, records more than a day late, and records with a missing value.

    Duplicates can arrive at any time and no row may be dropped, so a watermark cannot bound the
    deduplication state. Seen IDs are stored in the ``records`` table instead. Duplicates share a
    load date, so each batch reads only the load dates it contains.
    """

    name = "counts"
    schema = "load_date date, market string, n_rows bigint, n_late bigint, n_incomplete bigint"
    keys = ("load_date", "market")

    def __init__(
        self, spark: SparkSession, output: str, instruments: DataFrame
    ) -> None:
        super().__init__(spark, output)
        self.instruments = instruments
        self.records = KeyedTable(
            self.workspace,
            "records",
            "load_date date, bar_id bigint, symbol string, late boolean, incomplete boolean",
            ["load_date", "bar_id"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        records = batch_df.selectExpr(
            "CAST(loaded_at AS DATE) AS load_date",
            "bar_id",
            "symbol",
            "datediff(CAST(loaded_at AS DATE), trade_date) > 1 AS late",
            f"NOT ({HAS_BAR_KEY} AND {IS_COMPLETE}) AS incomplete",
        )
        # Safe to collect: there is at most one row per calendar day.
        load_dates = records.selectExpr("string(load_date)").distinct().collect()
        date_literals = ", ".join(f"DATE '{load_date}'" for (load_date,) in load_dates)
        date_filter = f"load_date IN ({date_literals})" if load_dates else "false"
        existing_keys = self.records.stored_keys().where(date_filter)
        self.records.commit(
            records.distinct().join(existing_keys, self.records.keys, "left_anti"),
            batch_id,
        )

        symbol_counts = aggregate(
            self.records.last_changes(), ["load_date", "symbol"], **_COUNT_AGGS
        )
        new_counts = with_market(symbol_counts, self.instruments).drop("symbol")
        combined_counts = new_counts.unionByName(self.table.read().where(date_filter))
        totals = aggregate(
            combined_counts, self.keys, **{name: f"sum({name})" for name in _COUNT_AGGS}
        )
        self.table.commit(totals, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
