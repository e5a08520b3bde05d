"""Stop-loss overlay that exits a trade once it loses a given percentage of its entry price."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barlab.functions.values import array, double
from barlab.functions.windows import SYMBOL_WINDOW, TimeSeriesWindow
from barlab.operators.bars import DAY
from barlab.operators.frames import with_expr_columns
from barlab.operators.performance import compute_variant_metrics
from barlab.settings import STOP_PERCENTS, DEFAULT_STUDY, TOLERANCE, StudyConfig

_TRADE_TIMELINE = TimeSeriesWindow(("symbol", "trade_no"))
_RUN_TIMELINE = TimeSeriesWindow(("symbol", "stop_pct"))


def compare_stops(
    panel: DataFrame,
    stop_pcts: Sequence[int] = STOP_PERCENTS,
    strategy: str = "optimized_rsi",
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Compute a rule strategy's trade counts and metrics per symbol and stop level (``stop_pct``).

    A trade is a run of consecutive signals, entered at its first close. It is stopped out at the
    first close more than ``stop_pct`` percent below the entry price and takes that day's full loss.
    The position then stays flat until the next trade. A level of 100 disables the stop.
    """
    daily_df = panel.selectExpr(
        *DAY,
        "close_price",
        "benchmark_ret",
        f"{strategy}_signal = 1 AS in_trade",
        f"{strategy}_signal > {strategy}_held AS enters",
    )
    # Compute the ratio of the running minimum close to the entry price once for all stop levels.
    min_price_ratio = f"{_TRADE_TIMELINE.running('min(close_price)')} / {_TRADE_TIMELINE.running('first(close_price)')}"
    daily_df = with_expr_columns(
        daily_df, trade_no=SYMBOL_WINDOW.running("count_if(enters)")
    )
    daily_df = with_expr_columns(daily_df, low=f"if(in_trade, {min_price_ratio}, NULL)")
    daily_df = with_expr_columns(daily_df, low_before=_TRADE_TIMELINE.previous("low"))

    stop_threshold = f"1 - stop_pct / 100 - {double(TOLERANCE)}"
    variants_df = with_expr_columns(
        with_expr_columns(
            daily_df, stop_pct=f"explode({array(sorted(set(stop_pcts)))})"
        ),
        ret=f"if(low_before >= {stop_threshold}, benchmark_ret, 0D)",
        stops=f"low_before >= {stop_threshold} AND low < {stop_threshold}",
    )
    count_exprs = {"n_trades": "count_if(enters)", "n_stopped": "count_if(stops)"}
    return compute_variant_metrics(
        variants_df, _RUN_TIMELINE, [], study.periods_per_year, **count_exprs
    )
