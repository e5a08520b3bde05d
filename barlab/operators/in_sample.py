"""The in-sample study: pairs are chosen and judged on the same days.

It uses Wilder's RSI, searches with the gate on, and ranks pairs by their published geometric
Sharpe ratio. A pair that never earns anything has no score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barlab.functions import metrics
from barlab.functions.signals import is_rsi_below
from barlab.functions.values import array
from barlab.functions.windows import SYMBOL_WINDOW
from barlab.operators import search
from barlab.operators.backtest import RULE_STRATEGIES, backtest_strategies
from barlab.operators.bars import DAY, partition_closes_by_symbol
from barlab.operators.frames import aggregate, with_expr_columns
from barlab.operators.indicators import with_returns, with_wilder_rsi
from barlab.operators.performance import compute_annualized_metrics, summarize_returns
from barlab.operators.search import PAIR_COLUMNS
from barlab.operators.series import previous_day_expr, unpack
from barlab.settings import RSI_LIMITS, DEFAULT_STUDY, WindowPair, StudyConfig


def prepare_trading_days(
    bars: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Each bar's close, return (0 at first) and RSI. Packed, these are the ``series`` below."""
    rows = with_wilder_rsi(
        with_returns(partition_closes_by_symbol(bars)), study.rsi_period
    )
    return rows.selectExpr(*DAY, "close_price", "coalesce(ret, 0D) AS ret", "rsi")


def _with_sharpe(totals: DataFrame, study: StudyConfig) -> DataFrame:
    sharpe = metrics.geometric_sharpe(study.periods_per_year)
    return search.with_scores(totals, metrics.round_metric(sharpe))


def grid_scores(series: DataFrame, study: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Every symbol's score in every cell of the grid."""
    gate = is_rsi_below(study.rsi_limit, previous_day_expr("rsi"))
    gated = with_expr_columns(
        unpack(series, *study.grid.lengths), ret=f"if({gate}, ret, 0D)"
    )
    totals = search.aggregate_pair_totals(gated, study.grid, ["symbol"])
    return _with_sharpe(totals, study).selectExpr(
        "symbol", *PAIR_COLUMNS, "valid", "sharpe"
    )


def best_pairs(scores: DataFrame) -> DataFrame:
    """Each symbol's best pair, or the status ``no_score`` if no pair ever earned anything."""
    return search.select_top_pair(scores).selectExpr(
        "symbol",
        "if(n_scored > 0, 'ok', 'no_score') AS status",
        "n_scored",
        *PAIR_COLUMNS,
        "sharpe",
    )


def sweep_rsi_limits(
    series: DataFrame,
    limits: Sequence[int] = RSI_LIMITS,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Each symbol's best pair under each RSI limit, for the price of a single search.

    A day is summed once, under the lowest limit that lets it through. A limit's totals are those
    of its own band and all lower ones.
    """
    ascending = sorted(set(limits))
    bands = " ".join(
        f"WHEN {is_rsi_below(n, previous_day_expr('rsi'))} THEN {n}" for n in ascending
    )
    banded = with_expr_columns(
        unpack(series, *study.grid.lengths), band=f"CASE {bands} END"
    )
    per_band = search.aggregate_pair_totals(banded, study.grid, ["symbol", "band"])
    totals = aggregate(
        with_expr_columns(per_band, rsi_limit=f"explode({array(ascending)})"),
        ["symbol", "rsi_limit", *PAIR_COLUMNS],
        n_days="sum(n_days)",
        **{
            name: f"sum(if(band <= rsi_limit, {name}, 0D))"
            for name in search.RETURN_TERMS
        },
    )
    return search.select_top_pair(
        _with_sharpe(totals, study), ["symbol", "rsi_limit"]
    ).where("n_scored > 0")


def build_strategy_panel(
    series: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """The four strategies day by day, for each symbol that has a best pair."""
    # The search and the strategies both read the series. Behind a shuffle, they are built once.
    shared = series.hint("rebalance", "symbol")
    return backtest_strategies(
        shared, search.select_top_pair(grid_scores(shared, study)), study
    )


def with_strategy_windows(rows: DataFrame, default: WindowPair) -> DataFrame:
    """Turn the symbol's own pair into the pair that the row's ``strategy`` trades, if any."""
    return with_expr_columns(
        rows,
        **{
            column: f"""CASE WHEN strategy = 'default' THEN {length}
                             WHEN strategy IN ('optimized', 'optimized_rsi') THEN {column} END"""
            for column, length in zip(PAIR_COLUMNS, default.lengths)
        },
    )


def compare_strategies(
    panel: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """The study's result: windows and annualized figures of each symbol's four strategies."""
    table = compute_annualized_metrics(
        panel, RULE_STRATEGIES, ["symbol", *PAIR_COLUMNS], study.periods_per_year
    )
    return with_strategy_windows(table, study.default_pair).selectExpr(
        "symbol", "strategy", *PAIR_COLUMNS, "ann_return", "ann_volatility", "sharpe"
    )


def compute_performance_deltas(table: DataFrame) -> DataFrame:
    """The study's conclusions per symbol, as differences between rows of a performance table."""

    def lead(figure: str, strategy: str, other: str) -> str:
        own, others = (
            f"max(if(strategy = '{s}', {figure}, NULL))" for s in (strategy, other)
        )
        return metrics.round_metric(f"{own} - {others}")

    return aggregate(
        table,
        ["symbol"],
        sharpe_over_default=lead("sharpe", "optimized", "default"),
        sharpe_over_benchmark=lead("sharpe", "optimized", "benchmark"),
        gate_return_change=lead("ann_return", "optimized_rsi", "optimized"),
        gate_volatility_change=lead("ann_volatility", "optimized_rsi", "optimized"),
    )


def buy_and_hold(days: DataFrame, study: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Unrounded figures of staying invested throughout."""
    figures = metrics.annual_metrics(study.periods_per_year)
    return summarize_returns(days, ["symbol"]).selectExpr(
        "symbol",
        "n_days AS n_bars",
        f"{metrics.TOTAL_RETURN} AS total_return",
        *(f"{figure} AS {name}" for name, figure in figures.items()),
    )


def get_latest_signals(panel: DataFrame) -> DataFrame:
    """What each symbol's gated best pair says at its last close: buy, sell, hold or stay flat."""
    return panel.where("is_last").selectExpr(
        *DAY,
        *PAIR_COLUMNS,
        "short_mean",
        "long_mean",
        "rsi",
        "optimized_rsi_signal AS signal",
        """if(optimized_rsi_signal = 1, if(optimized_rsi_held = 1, 'hold', 'buy'),
                                        if(optimized_rsi_held = 1, 'sell', 'flat')) AS advice""",
    )


def compute_rsi_gate_effect(panel: DataFrame) -> DataFrame:
    """Per symbol, the days on which the gate kept the best pair out, and what they brought."""
    blocked = with_expr_columns(panel, blocked="optimized_held > optimized_rsi_held")
    return aggregate(
        with_expr_columns(
            blocked, was_blocked=SYMBOL_WINDOW.previous("blocked", default="false")
        ),
        ["symbol"],
        n_held="sum(optimized_held)",
        n_blocked="count_if(blocked)",
        n_spells="count_if(blocked AND NOT was_blocked)",
        gains_missed="sum(if(blocked AND ret > 0, ret, 0D))",
        losses_avoided="sum(if(blocked AND ret < 0, -ret, 0D))",
    )
