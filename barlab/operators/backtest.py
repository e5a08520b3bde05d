"""Long/flat backtests: a signal earns the next close-to-close return, with no transaction costs.

The input is packed series whose days have ``close_price``, ``ret`` and, for the RSI filter,
``rsi``. Moving averages are computed independently for each series.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from barlab.functions.signals import is_rsi_below, is_uptrend
from barlab.functions.windows import SYMBOL_WINDOW
from barlab.operators.bars import DAY, partition_closes_by_symbol
from barlab.operators.frames import with_expr_columns
from barlab.operators.series import (
    HELPER_COLUMNS,
    IS_LAST_DAY,
    previous_day_expr,
    mean,
    pack,
    unpack,
)
from barlab.settings import DEFAULT_STUDY, WindowPair, StudyConfig

RULE_STRATEGIES = ("default", "optimized", "optimized_rsi", "benchmark")


class Rule(NamedTuple):
    """Go long while the short moving average exceeds the long one and RSI is below any limit.

    Each field is a number or a column name. The window lengths must also be passed to ``unpack``.
    """

    short: int | str
    long: int | str
    rsi_limit: float | str | None = None

    def _condition(self, lag: int, rsi: str) -> str:
        uptrend = is_uptrend(mean(self.short, lag), mean(self.long, lag))
        return (
            uptrend
            if self.rsi_limit is None
            else f"({is_rsi_below(self.rsi_limit, rsi)} AND {uptrend})"
        )

    @property
    def signal(self) -> str:
        """SQL predicate for a long signal at the current day's close."""
        return self._condition(0, "rsi")

    @property
    def held(self) -> str:
        """SQL predicate for a long position during the day, i.e. the previous day's signal."""
        return self._condition(1, previous_day_expr("rsi"))


def apply_trading_rules(days: DataFrame, **rules: Rule) -> DataFrame:
    """For each named rule, add ``name_signal``, ``name_held`` and ``name_ret`` to unpacked days."""
    positions = with_expr_columns(
        days,
        **{f"{name}_signal": f"int({rule.signal})" for name, rule in rules.items()},
        **{f"{name}_held": f"int({rule.held})" for name, rule in rules.items()},
    )
    return_exprs = {f"{name}_ret": f"if({name}_held = 1, ret, 0D)" for name in rules}
    return with_expr_columns(positions, **return_exprs).drop(*HELPER_COLUMNS)


def backtest_pair(series: DataFrame, pair: WindowPair, rsi_limit: float) -> DataFrame:
    """Backtest a window pair, with two rows per day: unfiltered and RSI-filtered (``gated``)."""
    days = unpack(series, *pair.lengths)
    results = apply_trading_rules(
        days, plain=Rule(*pair.lengths), gated=Rule(*pair.lengths, rsi_limit)
    )
    return results.selectExpr(
        *(key for key in series.columns if key != "days"),
        "trade_date",
        """stack(2, false, plain_signal, plain_held, plain_ret,
                    true, gated_signal, gated_held, gated_ret)
           AS (gated, signal, held, strategy_ret)""",
    )


def backtest_strategies(
    series: DataFrame, pairs: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Return daily results of the four ``RULE_STRATEGIES`` for symbols with a pair in ``pairs``.

    ``default`` trades the study's default pair, ``optimized`` the symbol's own pair,
    ``optimized_rsi`` that pair with the RSI filter, and ``benchmark`` is buy-and-hold.
    """
    selected_pairs = pairs.where("short_w IS NOT NULL").selectExpr(
        "symbol", "short_w", "long_w"
    )
    series_with_pairs = series.join(selected_pairs.hint("shuffle_hash"), "symbol")
    days = with_expr_columns(
        unpack(series_with_pairs, "short_w", "long_w", *study.default_pair.lengths),
        short_mean=mean("short_w"),
        long_mean=mean("long_w"),
        benchmark_ret="ret",
        is_last=IS_LAST_DAY,
    )
    return apply_trading_rules(
        days,
        default=Rule(*study.default_pair.lengths),
        optimized=Rule("short_w", "long_w"),
        optimized_rsi=Rule("short_w", "long_w", study.rsi_limit),
    )


def _with_signal_changes(bars: DataFrame, pair: WindowPair) -> DataFrame:
    """Return bars with ``signal`` and ``turned``, which flags a change from the previous bar."""
    rule = Rule(*pair.lengths)
    return unpack(pack(partition_closes_by_symbol(bars)), *pair.lengths).selectExpr(
        *DAY,
        "close_price",
        "i AS pos",
        f"{IS_LAST_DAY} AS is_last",
        f"{rule.signal} AS signal",
        f"{rule.signal} != {rule.held} AS turned",
    )


def find_crossovers(
    bars: DataFrame, pair: WindowPair = DEFAULT_STUDY.default_pair
) -> DataFrame:
    """Return the bars where a moving average crossover triggers a ``buy`` or ``sell``."""
    crossovers = _with_signal_changes(bars, pair).where("turned")
    return crossovers.selectExpr(
        *DAY, "if(signal, 'buy', 'sell') AS side", "close_price"
    )


def extract_trades(
    bars: DataFrame, pair: WindowPair = DEFAULT_STUDY.default_pair
) -> DataFrame:
    """Return one row per trade, from buy to next sell. Open trades are valued at the last bar."""
    events = with_expr_columns(
        _with_signal_changes(bars, pair).where("turned OR is_last"),
        closing=SYMBOL_WINDOW.following("struct(trade_date, pos, close_price, signal)"),
    )
    return events.where("turned AND signal").selectExpr(
        "symbol",
        "trade_date AS entry_date",
        "if(closing.signal, NULL, closing.trade_date) AS exit_date",
        "coalesce(closing.pos - pos, 0L) AS n_days",
        "coalesce(closing.close_price / close_price - 1, 0D) AS trade_return",
    )
