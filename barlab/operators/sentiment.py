"""Market breadth as a sentiment measure, and a gate that blocks signals while breadth is low."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from barlab.functions.signals import is_uptrend
from barlab.functions.values import array
from barlab.functions.windows import SYMBOL_WINDOW, TimeSeriesWindow
from barlab.operators.bars import DAY, partition_closes_by_symbol
from barlab.operators.frames import aggregate, with_expr_columns
from barlab.operators.performance import compute_variant_metrics
from barlab.operators.series import mean, pack, unpack
from barlab.operators.skew import salt_join_inputs
from barlab.operators.universe import with_market
from barlab.settings import BREADTH_PERCENTS, BREADTH_WINDOW, DEFAULT_STUDY, StudyConfig

# Broadcast threshold for the breadth table: roughly a hundred markets over ten years.
MAX_BROADCAST_BYTES = 32 << 20

_MARKET_DAY_KEY = ["market", "trade_date"]
_RUN_TIMELINE = TimeSeriesWindow(("symbol", "min_breadth_pct"))


def compute_market_breadth(
    bars: DataFrame, instruments: DataFrame, window: int = BREADTH_WINDOW
) -> DataFrame:
    """Count the symbols that close above their moving average (``n_up``) per ``market`` and day.

    A symbol is included in ``n_up`` and the total, ``n_symbols``, only on days when it has a bar
    and at least ``window`` bars of history.
    """
    daily_df = unpack(
        with_market(pack(partition_closes_by_symbol(bars)), instruments), window
    )
    return aggregate(
        daily_df.where(f"i + 1 >= {window}"),
        _MARKET_DAY_KEY,
        n_symbols="count(*)",
        n_up=f"count_if({is_uptrend('close_price', mean(window))})",
    )


def compare_breadth_gates(
    panel: DataFrame,
    breadth: DataFrame,
    min_breadth_pcts: Sequence[int] = BREADTH_PERCENTS,
    strategy: str = "optimized_rsi",
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Compute a breadth-gated rule strategy's metrics per symbol and ``min_breadth_pct``.

    ``panel`` must include ``market``; ``breadth`` is the stored output of ``compute_market_breadth``.
    A signal is blocked, and counted in ``n_blocked``, if its market's breadth that day is below the
    threshold. Days with no breadth data are never blocked, and a threshold of 0 disables the gate.
    """
    if not min_breadth_pcts or not all(0 <= pct <= 100 for pct in min_breadth_pcts):
        raise ValueError(
            f"least breadths must lie between 0 and 100, got {list(min_breadth_pcts)}"
        )
    signals_df = panel.selectExpr(
        *DAY, "market", "benchmark_ret", f"{strategy}_signal = 1 AS signals"
    )
    daily_df = with_expr_columns(
        _with_breadth(signals_df, breadth),
        today="struct(signals, coalesce(n_up, 0) AS n_up, coalesce(n_symbols, 0) AS n_symbols)",
    )
    daily_df = with_expr_columns(daily_df, yesterday=SYMBOL_WINDOW.previous("today"))

    def is_below_threshold(day_col: str) -> str:
        return f"100 * {day_col}.n_up < min_breadth_pct * {day_col}.n_symbols"

    variants_df = with_expr_columns(
        with_expr_columns(
            daily_df, min_breadth_pct=f"explode({array(sorted(set(min_breadth_pcts)))})"
        ),
        ret=f"if(yesterday.signals AND NOT {is_below_threshold('yesterday')}, benchmark_ret, 0D)",
    )
    return compute_variant_metrics(
        variants_df,
        _RUN_TIMELINE,
        ["market"],
        study.periods_per_year,
        n_blocked=f"count_if(signals AND {is_below_threshold('today')})",
    )


def _with_breadth(days: DataFrame, breadth: DataFrame) -> DataFrame:
    """Left-join ``breadth`` to ``days`` with a broadcast join, or a salted join if it is too large.

    Breadth scales with markets rather than symbols, so ``days`` rarely needs to be shuffled.
    """
    (estimated_bytes,) = breadth.selectExpr(
        "coalesce(sum(octet_length(market) + 64), 0)"
    ).first()
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        return days.join(broadcast(breadth), _MARKET_DAY_KEY, "left")
    days, breadth = salt_join_inputs(
        days, breadth, _MARKET_DAY_KEY, "symbol", rows_per_lane=100_000
    )
    return days.join(breadth, [*_MARKET_DAY_KEY, "lane"], "left").drop("lane")
