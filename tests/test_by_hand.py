"""Small hand-computed cases that catch mistakes shared by the operators and the reference SQL."""

from dataclasses import replace
from datetime import date, timedelta
from math import nan, sqrt

import pytest
from pytest import approx

from barlab.operators import (
    bars,
    dataset,
    fine_search,
    heatmaps,
    holdout,
    in_sample,
    performance,
    quotes,
    reconciliation,
    stops,
    universe,
)
from barlab.operators.requests import run_backtest_requests
from barlab.operators.series import pack
from barlab.settings import ParameterGrid, WindowPair, StudyConfig, TrainingConfig
from tests.awkward_data import (
    LATE_TIMESTAMP,
    date_at,
    make_download,
    make_history,
    make_load,
)
from tests.compare import collect_column


def assert_rows(df, expected):
    actual = sorted(map(tuple, df.collect()), key=str)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, sorted(expected, key=str)):
        assert actual_row == tuple(
            approx(v, abs=1e-6) if isinstance(v, float) else v for v in expected_row
        )


@pytest.fixture(scope="module")
def rows_of(spark):
    return lambda schema, rows: spark.createDataFrame(list(rows), schema).coalesce(1)


# Use seven periods per year so that the annualized return equals the total return.
#
#   close        10   11    12    15    12    9     15
#   return       0    .1    1/11  .25   -.2   -.25  2/3
#   RSI          -    -     -     100   52.6  30.8  69.2
#   signal 1/2   0    1     1     1     0     0     1
#   signal 1/3   0    0     1     1     0     0     1
#   signal 2/3   0    0     1     1     1     0     0
#
# With the RSI gate, only pair 2/3 has a nonzero return: -.25 on one day. A series whose only
# nonzero return is x has a volatility of |x|.
CLOSES = [10, 11, 12, 15, 12, 9, 15]
WEEKLY_STUDY = StudyConfig(
    ParameterGrid([1, 2], [2, 3]), WindowPair(1, 2), rsi_period=3, periods_per_year=7
)
EXPECTED_METRICS = [
    ("A", "default", 1, 2, 0.0909, 0.3548, 0.2562),
    ("A", "optimized", 2, 3, -0.25, 0.4311, -0.5799),
    ("A", "optimized_rsi", 2, 3, -0.25, 0.25, -1.0),
    ("A", "benchmark", None, None, 0.5, 0.8126, 0.6153),
]


@pytest.fixture(scope="module")
def week(bars_of):
    return in_sample.prepare_trading_days(bars_of(A=CLOSES), WEEKLY_STUDY).checkpoint()


@pytest.fixture(scope="module")
def panel(week):
    return in_sample.build_strategy_panel(pack(week), WEEKLY_STUDY).checkpoint()


def test_strategy_metrics_deltas_and_market_summary(panel, table):
    metrics_df = in_sample.compare_strategies(panel, WEEKLY_STUDY)
    assert_rows(metrics_df, EXPECTED_METRICS)
    assert_rows(
        in_sample.compute_performance_deltas(metrics_df),
        [("A", -0.8361, -1.1952, 0.0, -0.1811)],
    )
    assert_rows(
        universe.summarize_strategies_by_market(metrics_df, table("instruments", [])),
        [
            ("unknown", "default", 1, 0.0909, 0.3548, 0.2562, 0, 0, 1),
            ("unknown", "optimized", 1, -0.25, 0.4311, -0.5799, 0, 0, 1),
            ("unknown", "optimized_rsi", 1, -0.25, 0.25, -1.0, 0, 0, 1),
            ("unknown", "benchmark", 1, 0.5, 0.8126, 0.6153, 0, 1, 0),
        ],
    )


def test_fund_study_uses_latest_mark_per_date(table):
    marks = enumerate([(3, 99.0), *enumerate(CLOSES), (7, nan)])
    rows = [
        dict(mark_id=n, symbol="A", trade_date=date_at(i), close_price=c)
        for n, (i, c) in marks
    ]
    bars_df = bars.bars_from_marks(table("close_series", rows))
    assert_rows(
        bars_df.where("close_price = 9"),
        [("A", date_at(5), 9.0, 9.0, 9.0, 9.0, 1_000_000)],
    )
    series_df = pack(in_sample.prepare_trading_days(bars_df, WEEKLY_STUDY))
    assert_rows(
        in_sample.compare_strategies(
            in_sample.build_strategy_panel(series_df, WEEKLY_STUDY), WEEKLY_STUDY
        ),
        EXPECTED_METRICS,
    )


def test_buy_and_hold_annualizes_over_252_trading_days(bars_of):
    # Returns 0, .1 and -.1 have a standard deviation of .1, and .99 compounds 84 times a year.
    metrics_df = in_sample.buy_and_hold(
        in_sample.prepare_trading_days(bars_of(A=[100, 110, 99]))
    )
    assert_rows(metrics_df, [("A", 3, -0.01, -0.570111, 1.587451, -0.359136)])


def test_rsi_gate_effect_and_latest_signal(panel):
    assert_rows(in_sample.compute_rsi_gate_effect(panel), [("A", 3, 2, 1, 0.25, 0.2)])
    expected_signal = ("A", date_at(6), 2, 3, 12.0, 12.0, 69.178082, 0, "flat")
    assert_rows(in_sample.get_latest_signals(panel), [expected_signal])


def test_rsi_limit_sweep_and_hill_climb(week):
    # With a limit of 101, the RSI gate passes every signal from day four. Pairs 1/2 and 1/3 tie
    # on a single return of -.2, and 2/3 has two losing days.
    sweep_df = in_sample.sweep_rsi_limits(pack(week), [50, 75, 101], WEEKLY_STUDY)
    assert_rows(sweep_df, [("A", 75, 1, 2, 3, -1.0), ("A", 101, 3, 1, 2, -1.0)])
    initial_study = replace(WEEKLY_STUDY, grid=ParameterGrid([2], [3]), rsi_limit=101)
    assert_rows(
        fine_search.hill_climb(week, WEEKLY_STUDY.grid, initial_study),
        [("A", -1.3653, 1, 2, -1.0, 1)],
    )


def test_backtest_requests_return_status_and_metrics(week, rows_of):
    requests = [(1, "A", 2, 3, None), (2, "A", 2, 3, True), (3, "A", 2, 9, False)]
    requests += [(4, None, 2, 3, False), (5, "A", 3, 3, False)]
    schema = "request_id long, symbol string, short_w int, long_w int, use_rsi_filter boolean"
    assert_rows(
        run_backtest_requests(rows_of(schema, requests), pack(week), WEEKLY_STUDY),
        [
            (1, "ok", -0.25, -0.25, 0.431084, -0.579933),
            (2, "ok", -0.25, -0.25, 0.25, -1.0),
            (3, "ok", 0.0, 0.0, 0.0, None),
            (4, "no_data", None, None, None, None),
            (5, "invalid", None, None, None, None),
        ],
    )


def test_stop_losses(rows_of):
    # The first trade enters at 10, touches -5%, falls to -6% and exits at 8. The second loses
    # 25%.
    closes = [10.0, 10.0, 9.5, 9.4, 12.0, 8.0, 8.0, 6.0]
    signals = [0, 1, 1, 1, 1, 0, 1, 1]
    days = zip(range(8), closes, [10.0, *closes], signals, [0, *signals])
    panel_df = rows_of(
        "symbol string, trade_date date, close_price double, benchmark_ret double, "
        "own_signal int, own_held int",
        [
            ("A", date_at(i), close, close / prev_close - 1, *flags)
            for i, close, prev_close, *flags in days
        ],
    )
    comparison_df = stops.compare_stops(
        panel_df, [5, 10, 100], "own", StudyConfig(periods_per_year=8)
    )
    assert_rows(
        comparison_df.drop("symbol", "ann_volatility", "sharpe"),
        [(5, 2, 2, -0.295, -0.295), (10, 2, 1, -0.4, -0.5), (100, 2, 0, -0.4, -0.5)],
    )


def test_plateau_ranks_above_isolated_peak(rows_of):
    cells = [("A", 5, 30, 3.0), ("A", 10, 40, -2.0), ("A", 5, 40, None)]
    cells += [("A", 30, 90, 1.0), ("A", 35, 90, 2.0), ("A", 40, 100, 0.0)]
    scores_df = rows_of("symbol string, short_w int, long_w int, sharpe double", cells)
    assert_rows(
        heatmaps.find_best_plateaus(scores_df), [("A", 30, 90, 1.0, 1.5, 1.0, 2)]
    )


def test_yearly_metrics_and_equal_weight_portfolio(rows_of):
    dec_31 = date(2023, 12, 31)
    jan_1 = date(2024, 1, 1)
    jan_2 = date(2024, 1, 2)
    rows = [("A", dec_31, 0.0, 0.5), ("A", jan_1, 0.1, 0.1), ("A", jan_2, -0.1, 0.1)]
    schema = "symbol string, trade_date date, own_ret double, benchmark_ret double"
    panel_df = rows_of(schema, [*rows, ("B", jan_1, 0.3, 0.3)])
    yearly_df = performance.compute_metrics_by_year(
        panel_df, ["own", "benchmark"], periods=2
    )
    assert_rows(
        yearly_df.where("symbol = 'A' AND strategy = 'own'").drop("symbol", "strategy"),
        [(2023, 1, 0.0, None, -0.5), (2024, 2, -0.01, 0.2, -0.22)],
    )
    assert_rows(
        performance.build_equal_weight_portfolio(panel_df, ["own"]).drop("strategy"),
        [
            (dec_31, 1, 0.0, 1.0, 0.0),
            (jan_1, 2, 0.2, 1.2, 0.0),
            (jan_2, 1, -0.1, 1.08, -0.1),
        ],
    )


# Five training days in 2023 and five test days in 2024, with five periods per year.
#
#   close    10  11  12    15   12   |  9     15   18  9    12
#   return   0   .1  1/11  .25  -.2  |  -.25  2/3  .2  -.5  1/3
#
# In training, pair 1/2 returns 1/11, .25 and -.2 for a Sharpe ratio of .3857. The other pairs miss
# the 1/11 and score .1400. The RSI gate blocks the signal only on the day that closes at 18.
TRAIN_TEST_STUDY = StudyConfig(
    ParameterGrid([1], [2, 3]),
    WindowPair(2, 3),
    periods_per_year=5,
    train_share=0.5,
    training=TrainingConfig(2),
)
DATES = [date(2023, 12, 27) + timedelta(days=i) for i in range(10)]


@pytest.fixture(scope="module")
def features(rows_of):
    closes = [10.0, 11.0, 12.0, 15.0, 12.0, 9.0, 15.0, 18.0, 9.0, 12.0]
    rows = [
        (
            "A",
            DATES[i],
            close,
            close / prev_close - 1,
            80.0 if close == 18 else 50.0,
            float(i),
            1.0,
        )
        for i, (close, prev_close) in enumerate(zip(closes, [10.0, *closes]))
    ]
    feature_schema = (
        "close_price double, ret double, rsi double, macd double, volatility double"
    )
    return rows_of(
        f"symbol string, trade_date date, {feature_schema}", rows
    ).checkpoint()


def test_train_test_split_row_counts_and_sequences(features):
    split_df = dataset.with_split(features, TRAIN_TEST_STUDY)
    assert collect_column(split_df, "split") == ["train"] * 5 + ["test"] * 5
    assert collect_column(split_df, "label") == [1, 1, 1, 0, 0, 1, 1, 0, 1, 0]
    expected_counts = ("A", 10, DATES[0], DATES[9], 10, 5, 5, 2, DATES[7], DATES[8])
    assert_rows(dataset.count_rows_by_stage(features, split_df), [expected_counts])

    # The MACD column holds the day index, so its training mean is 2 and its stddev is sqrt(2).
    samples = sorted(
        dataset.build_sequences(
            dataset.fit_and_standardize(split_df), TRAIN_TEST_STUDY
        ).collect()
    )
    indexed_labels = [
        (DATES.index(sample.trade_date), sample.label) for sample in samples
    ]
    assert indexed_labels == [(2, 1), (3, 0), (7, 0), (8, 1)]
    input_day_indices = [
        2 + sqrt(2) * step[2] for sample in samples for step in sample.inputs
    ]
    assert input_day_indices == approx([0, 1, 1, 2, 5, 6, 6, 7])


def test_rule_strategies_reset_at_start_of_test_split(features):
    split_df = dataset.with_split(features, TRAIN_TEST_STUDY)
    assert_rows(
        holdout.backtest_splits(split_df, TRAIN_TEST_STUDY)
        .select("split", "gated", "sharpe")
        .distinct(),
        [("train", gated, 0.140028) for gated in (False, True)]
        + [("test", False, -1.0), ("test", True, 0.0)],
    )
    assert_rows(
        holdout.compute_score_decay(split_df, TRAIN_TEST_STUDY),
        [("A", 1, 2, 0.385666, -0.514496, -0.514496, 1)],
    )
    evaluated_df = holdout.search_and_backtest(split_df, study=TRAIN_TEST_STUDY).where(
        "evaluated"
    )
    assert_rows(
        evaluated_df.select("trade_date", *holdout.RULE_RETURN_COLUMNS),
        [(DATES[7], 0.2, 0.0, 0.2, 0.2), (DATES[8], -0.5, -0.5, -0.5, 0.0)],
    )


def test_walk_forward_uses_previous_year_best_pair(features):
    expected = ("A", 2024, 5, 5, 1, 2, 0.385666, -0.4, 0.0)
    assert_rows(holdout.walk_forward(features, TRAIN_TEST_STUDY), [expected])


def test_load_quality_requested_bars_and_calendar_spine(table):
    first, second = make_history("A", [1, 2])
    rows = [
        first,
        first,
        second,
        make_load("A", date_at(1), -2.0, loaded_at=LATE_TIMESTAMP),
        make_load("A", date_at(3), 4.0),
    ]
    loads_df = table("daily_bars", [*rows, make_load("A", None, nan)])
    assert_rows(bars.summarize_load_quality(loads_df), [("A", 6, 1, 1, 1, 1, 3, 1, 1)])

    request = make_download(
        ["A", "A", None, "B"], start_date=date_at(0), end_date=date_at(3)
    )
    requested_bars_df = quotes.get_requested_bars(
        table("downloads", [request]), loads_df
    )
    assert_rows(
        requested_bars_df.select("trade_date", "close_price"), [(date_at(0), 1.0)]
    )

    spine_df = bars.build_calendar_spine(bars.get_valid_closes(loads_df))
    assert collect_column(spine_df, "has_bar", "calendar_date") == [
        True,
        False,
        False,
        True,
    ]
    assert collect_column(spine_df, "last_close", "calendar_date") == [1, 1, 1, 4]


def test_price_levels_deduplicate_point_changes(rows_of):
    changes = [(1, date_at(0), 2.0), (1, date_at(0), 2.0), (2, date_at(0), 0.5)]
    changes += [(3, date_at(1), nan), (4, date_at(5), -4.0)]
    changes_df = rows_of("step_id long, step_date date, points double", changes)
    levels_df = bars.levels_from_point_changes(
        changes_df.selectExpr("'A' AS symbol", "*")
    )
    assert collect_column(levels_df, "price_level", "step_date") == [102.5, 102.5, 98.5]


def test_reconciliation_flags_gaps_within_date_range_and_close_mismatches(table):
    local = (
        make_history("A", [1, 2, 3, 4])
        + make_history("ALONE", [1])
        + make_history("ALONE", [1], first=5)
    )
    stored = make_history("A", [2.000001], first=1) + make_history(
        "A", [4.1, 5], first=3
    )
    sources = {
        "local": table("daily_bars", local),
        "stored": table("daily_bars", stored),
    }
    assert_rows(
        reconciliation.find_discrepancies(**sources),
        [
            ("A", date_at(2), 3.0, None, 2, True, False),
            ("A", date_at(3), 4.0, 4.1, 2, False, True),
        ],
    )
