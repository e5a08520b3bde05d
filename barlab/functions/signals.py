"""Trading signals that determine when a strategy holds a position. Signals are never null."""

from __future__ import annotations

from barlab.functions.values import double
from barlab.settings import TOLERANCE, TREND_TOLERANCE


def is_uptrend(short_ma: str, long_ma: str) -> str:
    """Check whether the short moving average exceeds the long one; false on ties and in warm-up."""
    return f"coalesce({short_ma} > {double(1 + TREND_TOLERANCE)} * {long_ma}, false)"


def is_rsi_below(limit: float | str, rsi: str = "rsi") -> str:
    """Check whether the RSI is below ``limit``, a number or a column; false if the RSI is null."""
    limit_expr = limit if isinstance(limit, str) else double(limit)
    return f"coalesce({rsi} < {limit_expr} - {double(TOLERANCE)}, false)"


def predicted_class(logit_down: str, logit_up: str) -> str:
    """Return 1 if the classifier predicts a rise, else 0. Ties give 0 (no position)."""
    return f"if({logit_up} > {logit_down}, 1, 0)"
