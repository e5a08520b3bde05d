"""Indicators, alerts and forecasts updated incrementally from the stream of loads.

Each job recomputes only the tails of the histories changed by a micro-batch. Its table always
matches the result of a batch run over all data received so far.
"""

from __future__ import annotations

import hashlib
from abc import abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barlab.functions.indicators import rsi, update_smoothed_state
from barlab.functions.values import double
from barlab.functions.windows import SYMBOL_WINDOW
from barlab.model.scoring import FORECAST, forecast
from barlab.model.stored import StoredNetwork
from barlab.operators.backtest import find_crossovers
from barlab.operators.bars import DAY, filter_since
from barlab.operators.dataset import INPUT_COLUMNS, standardize
from barlab.operators.frames import with_expr_columns
from barlab.operators.indicators import build_features
from barlab.operators.skew import build_symbol_filter
from barlab.settings import HISTORY_START, DEFAULT_STUDY, StudyConfig
from barlab.streaming.histories import HistoryStore, explode_bars
from barlab.streaming.job import StreamJob


class _HistoryJob(StreamJob):
    """Base class for jobs that derive their output from the price histories of a batch's symbols."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        history_store = HistoryStore(self.workspace, self.lead_in(), self.study)
        with history_store.advance(batch_df, batch_id) as changed_histories:
            self.table.commit(self.changes(changed_histories), batch_id)

    def lead_in(self) -> str:
        """Return a SQL expression for the number of trailing ``settled`` bars needed as lookback."""
        return "0"

    @abstractmethod
    def changes(self, histories: DataFrame) -> DataFrame:
        """Return the rows to upsert for the changed ``histories``, some of which may now be empty."""


class LatestIndicators(_HistoryJob):
    """Maintains each symbol's latest bar with its EMAs, MACD and Wilder RSI."""

    name = "indicators"
    schema = """symbol string, n_bars bigint, trade_date date, close_price double, fast double,
        slow double, macd double, rsi double"""

    def changes(self, histories: DataFrame) -> DataFrame:
        latest_df = with_expr_columns(
            histories, now=update_smoothed_state("smoothed", "bars", self.study)
        )
        return with_expr_columns(
            latest_df.select("symbol", "now.*"),
            macd="fast - slow",
            rsi=f"if(n_bars > {self.study.rsi_period}, {rsi('gain', 'loss')}, NULL)",
        )

    def result(self) -> DataFrame:
        column_mapping = dict(
            zip(("fast", "slow"), (f"ema_{span}" for span in self.study.macd_spans))
        )
        return self.table.read().where("n_bars > 0").withColumnsRenamed(column_mapping)


class CrossoverAlerts(_HistoryJob):
    """Maintains buy and sell alerts for the default moving average pair.

    Each commit contains only new, updated and retracted alerts, so the commits also serve as a
    change feed for subscribers. A retraction is a tombstone row with a null ``side``.
    """

    name = "alerts"
    schema = "symbol string, trade_date date, side string, close_price double"
    keys = DAY

    def lead_in(self) -> str:
        return str(self.study.default_pair.long)

    def changes(self, histories: DataFrame) -> DataFrame:
        # A change cannot affect earlier alerts, so those are neither recomputed nor read.
        change_dates = histories.selectExpr(
            "symbol",
            f"coalesce(unchanged_through + 1, DATE '{date.min}') AS changed_from",
        )
        min_change_date = (
            change_dates.selectExpr("min(changed_from)").first()[0] or date.max
        )
        symbol_filter = build_symbol_filter(change_dates)
        existing_alerts = self.table.read(
            lambda df: symbol_filter(filter_since(df, min_change_date))
        )
        previous_df = existing_alerts.selectExpr(
            *DAY, "side AS old_side", "close_price AS old_close"
        )
        return (
            find_crossovers(explode_bars(histories), self.study.default_pair)
            .join(previous_df, DAY, "full")
            .where("NOT (side <=> old_side AND close_price <=> old_close)")
            .join(change_dates, "symbol")
            .where("trade_date >= changed_from")
        )

    def result(self) -> DataFrame:
        return self.table.read().where("side IS NOT NULL")


class ModelSignals(_HistoryJob):
    """Forecasts each symbol's price direction after its latest feature row.

    The first run persists ``scalers`` and restarts reuse them, so feature scaling stays consistent.
    Restarting with a different network or start date raises an error. A symbol without a scaler
    gets no forecast.
    """

    name = "forecasts"
    schema = (
        "symbol string, trade_date date, logit_down double, logit_up double, signal int"
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        scalers: DataFrame,
        network: StoredNetwork,
        start: date = HISTORY_START,
        study: StudyConfig = DEFAULT_STUDY,
    ) -> None:
        super().__init__(
            spark, output, study, start, hashlib.sha256(network.weights).hexdigest()
        )
        if not self.workspace.has("scalers"):
            self.workspace.write("scalers", scalers)
        self.scalers = self.workspace.read("scalers")
        self.network = network
        self.first_day = start

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_since(stream_df, self.first_day)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        history_store = HistoryStore(self.workspace, self.lead_in(), self.study)
        self.table.commit(
            self.changes(history_store.advance_to_ends(batch_df, batch_id)), batch_id
        )

    def lead_in(self) -> str:
        """Return a SQL expression for the number of bars needed for one sample and its warm-up.

        Only days on which the close changed are guaranteed to have features.
        """
        warm_up = max(self.study.volatility_window, self.study.rsi_period)
        change_indices = """array_compact(transform(settled, (bar, j) ->
            if(bar.close_price != get(settled, j - 1).close_price, j, NULL)))"""
        start_index = f"coalesce(try_element_at({change_indices}, -{self.study.training.lookback + 1}), 0)"
        return f"size(settled) - {start_index} + {warm_up}"

    def changes(self, histories: DataFrame) -> DataFrame:
        lookback = self.study.training.lookback
        features = with_expr_columns(
            build_features(explode_bars(histories), self.study),
            pos=SYMBOL_WINDOW.position,
            last=f"{SYMBOL_WINDOW.overall('count(*)')} - 1",
        )
        recent_df = features.where(f"last >= {lookback} AND pos >= last - {lookback}")
        scaled_df = standardize(
            self._with_full_macd(recent_df, histories).join(self.scalers, "symbol")
        )
        model_inputs = scaled_df.selectExpr(
            *DAY, "pos = last AS anchor", *INPUT_COLUMNS
        )
        forecasts = forecast(model_inputs, self.network, lookback).selectExpr(
            *DAY, *FORECAST
        )
        return histories.select("symbol").join(forecasts, "symbol", "left")

    def _with_full_macd(self, features: DataFrame, histories: DataFrame) -> DataFrame:
        """Correct MACD for the history before ``bars``, whose first close reseeded the EMAs.

        The difference between a full-history EMA and that close shrinks by the decay factor per bar.
        """
        initial_state_expr = update_smoothed_state(
            "smoothed", "slice(bars, 1, 1)", self.study
        )
        initial_states = histories.selectExpr(
            "symbol", "bars.trade_date AS dates", f"{initial_state_expr} AS opening"
        )
        fast_correction, slow_correction = (
            f"(opening.{name} - opening.close_price) * pow({double(1 - 2 / (span + 1))}, age)"
            for name, span in zip(("fast", "slow"), self.study.macd_spans)
        )
        joined_df = with_expr_columns(
            features.join(initial_states, "symbol"),
            age="array_position(dates, trade_date) - 1",
        )
        return with_expr_columns(
            joined_df, macd=f"macd + {fast_correction} - {slow_correction}"
        )

    def result(self) -> DataFrame:
        return self.table.read().where("signal IS NOT NULL")
