import numpy as np
import pandas as pd
import pytest
from pytest import approx

from barlab.operators import indicators
from barlab.operators.bars import partition_closes_by_symbol
from barlab.operators.frames import with_expr_columns
from barlab.operators.series import (
    HELPER_COLUMNS,
    mean,
    pack,
    unpack,
    with_moving_averages,
)
from tests.awkward_data import date_at, make_random_walk
from tests.compare import assert_tables_equal, collect_column

CLOSES = [10, 11, 12, 15, 12, 9, 15]


@pytest.fixture
def returns_of(bars_of):
    return lambda closes: indicators.with_returns(
        partition_closes_by_symbol(bars_of(A=closes))
    )


def test_indicators_match_hand_computed_values(returns_of):
    returns_df = returns_of(CLOSES)
    assert collect_column(returns_df, "ret") == approx(
        [None, 0.1, 1 / 11, 0.25, -0.2, -0.25, 2 / 3]
    )
    assert collect_column(with_moving_averages(returns_df, [3]), "sma_3") == approx(
        [None, None, 11, 38 / 3, 13, 12, 12]
    )
    assert collect_column(indicators.with_macd(returns_df, (3, 5)), "ema_3") == approx(
        [10, 10.5, 11.25, 13.125, 12.5625, 10.78125, 12.890625]
    )
    assert collect_column(indicators.with_simple_rsi(returns_df, 3), "rsi") == approx(
        [None, None, 100, 100, 400 / 7, 100 / 3, 50]
    )
    assert collect_column(indicators.with_wilder_rsi(returns_df, 3), "rsi") == approx(
        [None, None, None, 100, 52.631579, 30.769231, 69.178082]
    )


def test_exponential_smoothing_carries_state_across_blocks(returns_of):
    closes = pd.Series(
        make_random_walk(4000, 1) + [60.0] * 3500 + make_random_walk(6000, 2)
    )
    indicators_df = indicators.with_wilder_rsi(
        indicators.with_macd(returns_of(closes), (2, 26))
    )
    actual = indicators_df.toArrow().sort_by("trade_date")
    for span in (2, 26):
        expected = closes.ewm(span=span, adjust=False).mean()
        np.testing.assert_allclose(actual[f"ema_{span}"], expected, rtol=1e-12)

    moves = np.maximum(np.diff(closes)[:, None] * [1, -1], 0)
    smoothed = [moves[:14].mean(axis=0)]
    for move in moves[14:]:
        smoothed.append((13 * smoothed[-1] + move) / 14)
    expected_rsi = [
        100 * avg_gain / (avg_gain + avg_loss) for avg_gain, avg_loss in smoothed
    ]
    np.testing.assert_allclose(actual["rsi"][14:], expected_rsi, rtol=1e-11)


def test_moving_average_recovers_full_precision_after_outlier(returns_of):
    means = collect_column(
        with_moving_averages(returns_of([1e12] + [0.07] * 50), [5]), "sma_5"
    )
    assert means[5:] == approx([0.07] * 46, rel=1e-13, abs=0)


@pytest.mark.parametrize(
    "huge", [[3.4028235e38, 1e30, 9.99e37], [1.7e308, 1.7e308, 1.0]]
)
def test_moving_average_ignores_values_outside_window(returns_of, huge):
    closes = make_random_walk(30, 1) + huge + make_random_walk(270, 2)
    series_df = with_expr_columns(pack(returns_of(closes)), length="13")
    means_df = with_expr_columns(
        unpack(series_df, "length"), fixed=mean(13), chosen=mean("length")
    ).drop(*HELPER_COLUMNS)
    expected = [np.mean(closes[end - 13 : end]) for end in range(46, len(closes) + 1)]
    for name in ("fixed", "chosen"):
        assert collect_column(means_df, name)[45:] == approx(expected, rel=1e-14)


def test_constant_prices_produce_exact_zeros_and_no_features(returns_of, bars_of):
    indicators_df = indicators.with_volatility(
        indicators.with_macd(returns_of([100.1] * 200))
    )
    assert set(collect_column(indicators_df, "macd")) == {0}
    assert set(collect_column(indicators_df, "volatility")) == {None, 0}
    assert indicators.build_features(bars_of(A=[100.1] * 200)).isEmpty()


def test_features_are_independent_of_future_prices_and_other_symbols(bars_of):
    closes = make_random_walk(120, 3)
    single_symbol_df = indicators.build_features(bars_of(A=closes[:90]))
    multi_symbol_df = indicators.build_features(
        bars_of(B=make_random_walk(50, 4), A=closes).repartition(5)
    )
    assert_tables_equal(
        multi_symbol_df.where(f"symbol = 'A' AND trade_date < '{date_at(90)}'"),
        single_symbol_df,
    )
