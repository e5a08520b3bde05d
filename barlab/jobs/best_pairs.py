"""Incrementally refresh the results of the in-sample grid search."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from barlab.operators import bars, in_sample, search
from barlab.operators.frames import with_expr_columns
from barlab.operators.search import PAIR_COLUMNS
from barlab.operators.series import pack
from barlab.operators.skew import prefilter_symbols
from barlab.settings import RUN_DATE, DEFAULT_STUDY, StudyConfig, get_study_start_date
from barlab.sources.keyed_table import KeyedTable
from barlab.sources.workspace import Workspace

_RUNS_SCHEMA = "after timestamp_ntz, through timestamp_ntz"
_PAIRS_SCHEMA = """symbol string, run_no bigint, old_short_w int, old_long_w int, short_w int, long_w int,
    sharpe double"""


def _timestamp_literal(timestamp: datetime | None) -> str:
    return (
        f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"
        if timestamp
        else "CAST(NULL AS TIMESTAMP_NTZ)"
    )


def _filter_by_load_time(
    loads: DataFrame, low_watermark: datetime | None, high_watermark: datetime | None
) -> DataFrame:
    if low_watermark:
        loads = loads.where(f"loaded_at > {_timestamp_literal(low_watermark)}")
    return (
        loads.where(f"loaded_at <= {_timestamp_literal(high_watermark)}")
        if high_watermark
        else loads
    )


class BestPairTable:
    """The best window pairs from the in-sample grid search, refreshed as new loads arrive.

    Each run first records its watermarks in ``runs``, then upserts ``best_pairs``. A run that was
    interrupted between the two is completed with its recorded watermarks before the next one
    begins. This relies on loads becoming visible in ``loaded_at`` order.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        run_day: date = RUN_DATE,
        study: StudyConfig = DEFAULT_STUDY,
    ) -> None:
        workspace = Workspace(spark, output)
        workspace.bind_to(run_day, study)
        self.spark = spark
        self.start = get_study_start_date(run_day)
        self.study = study
        self.runs = KeyedTable(workspace, "runs", _RUNS_SCHEMA, ["through"])
        self.pairs = KeyedTable(workspace, "best_pairs", _PAIRS_SCHEMA, ["symbol"])

    def refresh(self, loads: DataFrame, until: datetime | None = None) -> None:
        """Rerun the search for symbols loaded since the last run, and before ``until`` if given."""
        run_no = self.runs.next_number()
        last_run = self.runs.last_changes().first() if run_no else None
        if self.pairs.next_number() < run_no:
            self._search(loads, last_run.after, last_run.through, run_no - 1)
        low_watermark = last_run.through if last_run else None
        if until:
            high_watermark = until - timedelta(microseconds=1)
        else:
            (high_watermark,) = (
                _filter_by_load_time(loads, low_watermark, None)
                .selectExpr("max(loaded_at)")
                .first()
            )
        if high_watermark and (low_watermark is None or high_watermark > low_watermark):
            query = f"SELECT {_timestamp_literal(low_watermark)} AS after, {_timestamp_literal(high_watermark)} AS through"
            self.runs.commit(self.spark.sql(query), run_no)
            self._search(loads, low_watermark, high_watermark, run_no)

    def _search(
        self,
        loads: DataFrame,
        low_watermark: datetime | None,
        high_watermark: datetime,
        run_no: int,
    ) -> None:
        visible_loads = _filter_by_load_time(loads, None, high_watermark)
        old_pairs = self.pairs.read().selectExpr(
            "symbol", *(f"{name} AS old_{name}" for name in PAIR_COLUMNS)
        )
        if low_watermark is None:
            closes = bars.get_valid_closes(visible_loads)
        else:
            changed_symbols = (
                _filter_by_load_time(loads, low_watermark, high_watermark)
                .select("symbol")
                .distinct()
            )
            closes = bars.get_valid_closes(
                prefilter_symbols(visible_loads, changed_symbols)
            )
            closes, old_pairs = (
                df.join(changed_symbols, "symbol") for df in (closes, old_pairs)
            )
        trading_days = in_sample.prepare_trading_days(
            bars.filter_since(closes, self.start), self.study
        )
        best_pairs = search.select_top_pair(
            in_sample.grid_scores(pack(trading_days), self.study)
        )
        self.pairs.commit(
            with_expr_columns(
                best_pairs.join(old_pairs, "symbol", "full"), run_no=str(run_no)
            ),
            run_no,
        )

    def read(self) -> DataFrame:
        """Return each symbol's pair before and after the last run, and whether it was refreshed."""
        is_refreshed = f"run_no > 0 AND run_no = {self.pairs.next_number() - 1}"
        return self.pairs.read().selectExpr(
            "symbol",
            f"{is_refreshed} AS refreshed",
            *(
                f"if({is_refreshed}, old_{name}, {name}) AS old_{name}"
                for name in PAIR_COLUMNS
            ),
            *PAIR_COLUMNS,
            "sharpe",
        )
