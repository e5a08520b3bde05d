"""Technical indicators on the close price, computed per symbol with no look-ahead.

Apply ``with_returns`` first: the other transforms depend on the columns it adds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlab.functions.indicators import rsi
from barlab.functions.values import double
from barlab.functions.windows import SYMBOL_WINDOW
from barlab.operators.bars import DAY, partition_closes_by_symbol
from barlab.operators.frames import with_expr_columns
from barlab.operators.smoothing import with_decayed_sums
from barlab.settings import FEATURES, DEFAULT_STUDY, StudyConfig

_RSI_EXPR = rsi("gains", "losses")


def with_returns(bars: DataFrame) -> DataFrame:
    """Add ``pos``, the return ``ret`` (null on the first bar), and the price change as ``gain`` and ``loss``."""
    lagged = with_expr_columns(
        bars,
        pos=SYMBOL_WINDOW.position,
        previous_close=SYMBOL_WINDOW.previous("close_price"),
    )
    return with_expr_columns(
        lagged,
        ret="close_price / previous_close - 1",
        gain="greatest(close_price - previous_close, 0D)",
        loss="greatest(previous_close - close_price, 0D)",
    ).drop("previous_close")


def with_simple_rsi(
    rows: DataFrame, period: int = DEFAULT_STUDY.rsi_period
) -> DataFrame:
    """Add ``rsi`` from simple averages of gains and losses; null if the close is flat over the period."""
    sums = with_expr_columns(
        rows,
        gains=SYMBOL_WINDOW.trailing("sum(gain)", period),
        losses=SYMBOL_WINDOW.trailing("sum(loss)", period),
    )
    return with_expr_columns(sums, rsi=_RSI_EXPR).drop("gains", "losses")


def with_wilder_rsi(
    rows: DataFrame, period: int = DEFAULT_STUDY.rsi_period
) -> DataFrame:
    """Add ``rsi`` using Wilder's smoothing, seeded with simple averages at bar ``period``."""
    decay = (period - 1) / period
    # Scale up the initial changes to offset their decay, so they are equally weighted at the seed bar.
    seed_weight = f"if(pos < {period}, pow({double(decay)}, pos - {period}), 1D)"
    sums = with_decayed_sums(
        rows,
        {
            "gains": (f"gain * {seed_weight}", decay),
            "losses": (f"loss * {seed_weight}", decay),
        },
    )
    return with_expr_columns(sums, rsi=f"if(pos >= {period}, {_RSI_EXPR}, NULL)").drop(
        "gains", "losses"
    )


def with_macd(
    rows: DataFrame, spans: tuple[int, int] = DEFAULT_STUDY.macd_spans
) -> DataFrame:
    """Add ``ema_N`` for both spans, seeded with the first close, and their difference ``macd``.

    Smoothing is applied to the offset between the close and each EMA, so flat prices give exactly 0.
    """
    decays = {span: 1 - 2 / (span + 1) for span in spans}
    ema_offsets = {
        f"trail_{span}": (f"(gain - loss) * {double(decay)}", decay)
        for span, decay in decays.items()
    }
    fast, slow = spans
    return with_expr_columns(
        with_decayed_sums(rows, ema_offsets),
        **{f"ema_{span}": f"close_price - trail_{span}" for span in spans},
        macd=f"trail_{slow} - trail_{fast}",
    ).drop(*ema_offsets)


def with_volatility(
    rows: DataFrame, window: int = DEFAULT_STUDY.volatility_window
) -> DataFrame:
    """Add ``volatility``, the sample standard deviation of the last ``window`` returns, not annualized."""
    rolling_stddev = SYMBOL_WINDOW.trailing("stddev_samp(ret)", window)
    return with_expr_columns(
        rows, volatility=f"if(pos >= {window}, {rolling_stddev}, NULL)"
    )


def build_features(bars: DataFrame, study: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Return the close and the four model features for bars where all of them are defined.

    Drops warm-up bars and bars with no price change over the RSI period, where RSI is undefined.
    """
    features = (
        with_returns(partition_closes_by_symbol(bars))
        .transform(with_macd, study.macd_spans)
        .transform(with_simple_rsi, study.rsi_period)
        .transform(with_volatility, study.volatility_window)
    )
    # Derive completeness from the closes so Spark can prune feature columns the caller does not use.
    with_last_change = with_expr_columns(
        features, moved_at=SYMBOL_WINDOW.running("max(if(gain + loss > 0, pos, NULL))")
    )
    warm_up = max(study.volatility_window, study.rsi_period - 1)
    complete_rows = with_last_change.where(
        f"pos >= {warm_up} AND pos - moved_at < {study.rsi_period}"
    )
    return complete_rows.selectExpr(*DAY, "close_price", *FEATURES)
