import math

import pytest
from pytest import approx

from barlab.functions.signals import predicted_class, is_rsi_below
from barlab.functions.text import format_percent
from barlab.operators import backtest, in_sample, performance, regimes
from barlab.operators.bars import partition_closes_by_symbol
from barlab.operators.series import pack
from barlab.settings import ParameterGrid, WindowPair, StudyConfig, TrainingConfig
from tests.awkward_data import date_at, make_random_walk
from tests.compare import collect_column, collect_sorted_tuples


def make_returns_panel(spark, returns):
    rows = [("A", date_at(i), ret) for i, ret in enumerate(returns)]
    return spark.createDataFrame(
        rows, "symbol string, trade_date date, only_ret double"
    )


def test_backtest_matches_hand_computed_values(bars_of):
    days_df = in_sample.prepare_trading_days(
        bars_of(A=[10, 11, 12, 15, 12, 9, 15]), StudyConfig(rsi_period=3)
    )
    backtest_df = backtest.backtest_pair(pack(days_df), WindowPair(2, 3), rsi_limit=75)
    ungated_df = backtest_df.where("NOT gated")
    gated_df = backtest_df.where("gated")
    assert collect_column(ungated_df, "signal") == [0, 0, 1, 1, 1, 0, 0]
    assert collect_column(ungated_df, "strategy_ret") == approx(
        [0, 0, 0, 0.25, -0.2, -0.25, 0]
    )
    assert collect_column(gated_df, "held") == [0, 0, 0, 0, 0, 1, 0]


def test_trade_returns_compound_to_total_return(bars_of):
    bars_df = bars_of(A=make_random_walk(400, 1))
    pair = WindowPair(3, 11)
    daily_df = backtest.backtest_pair(
        pack(in_sample.prepare_trading_days(bars_df)), pair, 75
    ).where("NOT gated")
    trade_returns = collect_column(
        backtest.extract_trades(bars_df, pair), "trade_return", "entry_date"
    )
    assert len(trade_returns) > 5
    total_growth = math.prod(
        1 + ret for ret in collect_column(daily_df, "strategy_ret")
    )
    assert math.prod(1 + ret for ret in trade_returns) == approx(total_growth)


def test_trade_entered_on_last_bar_is_open_with_zero_return(bars_of):
    trades_df = backtest.extract_trades(bars_of(A=[5, 4, 3, 9]), WindowPair(1, 2))
    assert collect_sorted_tuples(trades_df) == [("A", date_at(3), None, 0, 0.0)]


def test_first_day_loss_counts_as_drawdown(spark):
    curves_df = performance.compute_equity_curves(
        make_returns_panel(spark, [-0.1, 0.0]), ["only"]
    )
    assert collect_column(curves_df, "drawdown") == approx([-0.1, -0.1])


def test_drawdown_episodes_use_earliest_trough_and_can_remain_open(spark):
    panel_df = make_returns_panel(spark, [0.0, -0.5, 0.0, 1.0, -0.25])
    assert collect_sorted_tuples(
        performance.find_drawdown_episodes(panel_df, ["only"]).drop(
            "symbol", "strategy"
        )
    ) == [
        (date_at(1), date_at(1), date_at(3), 2, -0.5),
        (date_at(4), date_at(4), None, 1, -0.25),
    ]


def test_regimes_have_no_lookahead(bars_of):
    closes = [10, 11, 12, 13, 12, 13, 12, 11, 10, 50]
    regimes_df = regimes.with_regimes(
        partition_closes_by_symbol(bars_of(A=closes)), window=2
    )
    expected = [None] * 3 + ["rising"] * 2 + ["range_bound"] * 3 + ["falling"] * 2
    assert collect_column(regimes_df, "regime") == expected
    assert collect_column(regimes_df, "spell") == [0, 0, 0, 1, 1, 2, 2, 2, 3, 3]


@pytest.mark.parametrize(
    ("formula", "expected"),
    [
        (is_rsi_below(75, "75D"), False),
        (is_rsi_below(75, "74.9999999999999D"), False),
        (is_rsi_below(75, "74.99D"), True),
        (is_rsi_below(75, "double(NULL)"), False),
        (predicted_class("0.5D", "0.5D"), 0),
        (format_percent("0.123D"), "12.30%"),
        (format_percent("0.01005D"), "1.01%"),
        (format_percent("-0.00045D"), "-0.05%"),
        (format_percent("-0.00001D"), "0.00%"),
        (format_percent("12345.678D"), "1234567.80%"),
        (format_percent("1e30D"), "1" + "0" * 32 + ".00%"),
        (format_percent("double(NULL)"), None),
    ],
)
def test_sql_expressions_handle_boundary_values(spark, formula, expected):
    assert spark.sql(f"SELECT {formula}").first()[0] == expected


@pytest.mark.parametrize(
    "build",
    [
        lambda: WindowPair(30, 30),
        lambda: WindowPair(0, 5),
        lambda: ParameterGrid([10, 5], [30]),
        lambda: ParameterGrid([40], [30]),
        lambda: StudyConfig(train_share=1),
        lambda: TrainingConfig(dropout=1),
    ],
)
def test_invalid_config_raises_value_error(build):
    with pytest.raises(ValueError):
        build()
