"""SQL expressions for technical indicators.

``SMOOTHED_STATE_TYPE`` defines the full state of the recursive indicators.
``update_smoothed_state`` folds new bars into that state without a window or a shuffle.
"""

from __future__ import annotations

from barlab.functions.values import double
from barlab.settings import StudyConfig

SMOOTHED_STATE_TYPE = """struct<n_bars: bigint, trade_date: date, close_price: double, fast: double,
    slow: double, gain: double, loss: double>"""


def rsi(gains: str, losses: str) -> str:
    """Compute the RSI from summed or smoothed gains and losses; null if both are zero."""
    return f"(100 * try_divide({gains}, {gains} + {losses}))"


def update_smoothed_state(state: str, bars: str, study: StudyConfig) -> str:
    """Fold a date-ordered array of bars into ``state``, which is null before a series' first bar.

    During warm-up, price change ``i`` is weighted by ``1 / i``. This gives the simple averages
    that seed Wilder's smoothing.
    """
    emas = [
        f"""coalesce(was.{name} + {double(2 / (span + 1))} * (bar.close_price - was.{name}),
            bar.close_price) AS {name}"""
        for name, span in zip(("fast", "slow"), study.macd_spans)
    ]
    wilder_averages = [
        f"""coalesce(was.{name} + (greatest({sign}(bar.close_price - was.close_price), 0D)
            - was.{name}) / least(was.n_bars, {study.rsi_period}), 0D) AS {name}"""
        for name, sign in (("gain", "+"), ("loss", "-"))
    ]
    bar_fields = "bar.trade_date AS trade_date, bar.close_price AS close_price"
    next_state = f"struct(coalesce(was.n_bars, 0L) + 1 AS n_bars, {bar_fields}, {', '.join(emas + wilder_averages)})"
    return f"aggregate({bars}, {state}, (was, bar) -> {next_state})"
