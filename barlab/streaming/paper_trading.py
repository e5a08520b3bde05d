"""Simulate live trading of the default rule on first-seen prices, ignoring later corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import product

from barlab.functions.windows import TimeSeriesWindow
from barlab.operators.backtest import Rule, apply_trading_rules
from barlab.operators.bars import DAY, select_close_versions
from barlab.operators.frames import aggregate, with_expr_columns, repartition_by_keys
from barlab.operators.indicators import with_returns
from barlab.operators.series import pack, unpack
from barlab.operators.skew import build_symbol_filter
from barlab.settings import DEFAULT_STUDY, WindowPair
from barlab.streaming.job import StreamJob

_ARRIVAL_STRUCT = "struct(loaded_at, trade_date, bar_id, close_price)"


def _collect_arrivals(loads: DataFrame) -> DataFrame:
    """Count each symbol's distinct valid records in a batch and collect its in-order bars.

    ``leaders`` holds the bars dated after all earlier arrivals in the batch. Only a date's first
    version can qualify, so each date is reduced to one row before repartitioning by symbol.
    """
    records = select_close_versions(loads).where("close_price IS NOT NULL").distinct()
    daily_df = aggregate(
        records,
        DAY,
        n="count(*)",
        first=f"min({_ARRIVAL_STRUCT})",
        last=f"max({_ARRIVAL_STRUCT})",
    )
    prev_max_date = TimeSeriesWindow(
        ("symbol",), "first.loaded_at, trade_date"
    ).earlier("max(trade_date)")
    bar_struct = "struct(trade_date, first.close_price)"
    return aggregate(
        with_expr_columns(
            repartition_by_keys(daily_df, "symbol"),
            leads=f"coalesce(trade_date > {prev_max_date}, true)",
        ),
        ["symbol"],
        n_records="sum(n)",
        first_id="min(first).bar_id",
        last_id="max(last).bar_id",
        leaders=f"collect_list(if(leads, {bar_struct}, NULL))",
    )


def advance(
    accounts: DataFrame, loads: DataFrame, pair: WindowPair = DEFAULT_STUDY.default_pair
) -> DataFrame:
    """Apply the trading rule to ``loads`` and return the updated accounts for its symbols."""
    joined_df = _collect_arrivals(loads).join(accounts, "symbol", "left")
    initialized_df = with_expr_columns(
        joined_df.fillna({"n_accepted": 0, "n_stale": 0, "equity": 1.0}),
        accepted="filter(leaders, bar -> trade_date IS NULL OR bar.trade_date > trade_date)",
    )
    # Duplicates arrive consecutively, so only a batch's first record can repeat an earlier batch's.
    state_exprs = {
        "n_before": "n_accepted",
        "n_seen": "n_accepted + n_stale + n_records - int(first_id <=> last_bar_id)",
        "last_bar_id": "last_id",
        "equity_before": "equity",
    }
    bars = initialized_df.selectExpr(
        "symbol",
        *(f"{expr} AS {name}" for name, expr in state_exprs.items()),
        "trade_date AS settled",
        "inline(concat(coalesce(recent, array()), accepted))",
    )
    daily_df = apply_trading_rules(
        unpack(pack(with_returns(bars)), *pair.lengths), rule=Rule(*pair.lengths)
    )
    bars_desc_expr = "sort_array(collect_list(struct(trade_date, close_price)), false)"
    totals = aggregate(
        with_expr_columns(daily_df, is_new="settled IS NULL OR trade_date > settled"),
        ["symbol", *state_exprs],
        n_accepted="n_before + count_if(is_new)",
        trade_date="max(trade_date)",
        signal="max_by(rule_signal, trade_date)",
        growth=product(F.expr("if(is_new, 1 + rule_ret, 1D)")),
        recent=f"slice({bars_desc_expr}, 1, {pair.long})",
    )
    return with_expr_columns(
        totals, n_stale="n_seen - n_accepted", equity="equity_before * growth"
    )


class PaperTrading(StreamJob):
    """Maintains one account per symbol, accepting only bars dated after the last accepted bar.

    Batches must arrive ordered by ``loaded_at``, ``trade_date`` and ``bar_id``; rows within a batch
    may be unordered. Each account stores its equity and the closes needed for the moving averages.
    """

    name = "accounts"
    schema = """symbol string, n_accepted bigint, n_stale bigint, trade_date date, signal int,
        equity double, last_bar_id bigint,
        recent array<struct<trade_date: date, close_price: double>>"""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        accounts = self.table.read(build_symbol_filter(batch_df))
        self.table.commit(
            advance(accounts, batch_df, self.study.default_pair), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("last_bar_id", "recent")
