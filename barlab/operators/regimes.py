"""Market regimes, used to test whether the model outperforms in uptrends and the rules in sideways markets.

Trend strength is the efficiency ratio: the net change in the close over the sum of its absolute
changes. It is 1 for a monotonic rise, -1 for a monotonic fall and near 0 in a sideways market.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barlab.functions import metrics
from barlab.functions.values import double
from barlab.functions.windows import SYMBOL_WINDOW
from barlab.operators.frames import with_expr_columns
from barlab.operators.performance import unpivot_strategies, summarize_returns
from barlab.settings import DEFAULT_STUDY, TOLERANCE


def with_regimes(
    df: DataFrame, window: int = 40, trend_threshold: float = 0.2
) -> DataFrame:
    """Add each day's ``regime`` and ``spell``, the ID of its run of consecutive days in that regime.

    A day is ``rising`` or ``falling`` if the absolute efficiency ratio of the previous ``window``
    changes exceeds ``trend_threshold``, otherwise ``range_bound``. Its own change is excluded to avoid
    look-ahead bias favoring long positions in rising regimes. Days with too little history get null.
    """
    changes = with_expr_columns(
        df, move=f"close_price - {SYMBOL_WINDOW.previous('close_price')}"
    )
    lookback_stats = with_expr_columns(
        changes,
        n_moves=SYMBOL_WINDOW.earlier("count(move)", window),
        net=SYMBOL_WINDOW.earlier("sum(move)", window),
        travelled=SYMBOL_WINDOW.earlier("sum(abs(move))", window),
    )
    classified = with_expr_columns(
        lookback_stats,
        regime=f"""CASE
            WHEN n_moves < {window} THEN NULL
            WHEN abs(net) <= {double(trend_threshold + TOLERANCE)} * travelled THEN 'range_bound'
            WHEN net > 0 THEN 'rising'
            ELSE 'falling'
        END""",
    )
    with_transitions = with_expr_columns(
        classified, turned=f"NOT regime <=> {SYMBOL_WINDOW.previous('regime')}"
    )
    with_episode_ids = with_expr_columns(
        with_transitions, spell=SYMBOL_WINDOW.running("count_if(turned)")
    )
    return with_episode_ids.drop("move", "n_moves", "net", "travelled", "turned")


def compare_by_regime(
    panel: DataFrame,
    strategies: Sequence[str],
    periods: int = DEFAULT_STUDY.periods_per_year,
) -> DataFrame:
    """Compute each strategy's metrics per symbol and regime, and the model's excess return over it."""
    daily = unpivot_strategies(
        panel.where("regime IS NOT NULL"), strategies, ["symbol", "regime", "spell"]
    )
    keys = ["symbol", "regime", "strategy"]
    model_growth = (
        "max(if(strategy = 'model', growth, NULL)) OVER (PARTITION BY symbol, regime)"
    )
    return summarize_returns(daily, keys, n_spells="count(DISTINCT spell)").selectExpr(
        *keys,
        "n_spells",
        "n_days",
        f"{metrics.TOTAL_RETURN} AS total_return",
        f"{metrics.annual_volatility(periods)} AS ann_volatility",
        f"{metrics.arithmetic_sharpe(periods)} AS sharpe",
        f"{model_growth} - growth AS model_lead",
    )
