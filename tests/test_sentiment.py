import pytest

from barlab import cli
from barlab.operators import sentiment
from barlab.plans.catalog import QUERIES
from tests.awkward_data import date_at, make_history, make_random_walk, write_tables
from tests.compare import assert_tables_equal, collect_sorted_tuples
from tests.test_scale import get_executed_plan

METRIC_COLUMNS = ["symbol", "ann_return", "ann_volatility", "sharpe", "max_drawdown"]


def test_breadth_counts_symbols_above_moving_average(table, bars_of):
    bars = bars_of(UP=[1, 2, 3], FLAT=[0.1] * 3, DOWN=[3, 2], NEW=[5], UNLISTED=[1, 2])
    instruments = [
        {"symbol": symbol, "market": "M"} for symbol in ("UP", "FLAT", "DOWN", "NEW")
    ]
    assert collect_sorted_tuples(
        sentiment.compute_market_breadth(
            bars, table("instruments", instruments), window=2
        )
    ) == [
        ("M", date_at(1), 3, 1),
        ("M", date_at(2), 2, 1),
        ("unknown", date_at(1), 1, 1),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, sentiment.MAX_BROADCAST_BYTES])
def test_low_breadth_blocks_next_day_return(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(sentiment, "MAX_BROADCAST_BYTES", broadcast_bytes)
    panel_rows = [
        ("A", date_at(i), "M", ret, 1) for i, ret in enumerate([0.0, 0.25, -0.5, -0.2])
    ]
    panel = spark.createDataFrame(panel_rows).toDF(
        "symbol", "trade_date", "market", "benchmark_ret", "optimized_rsi_signal"
    )
    breadth_rows = [
        ("M", date_at(1), 10, 3),
        ("M", date_at(2), 10, 5),
        ("M", date_at(3), 10, 0),
    ]
    breadth = spark.createDataFrame(
        breadth_rows, ["market", "trade_date", "n_symbols", "n_up"]
    )
    report = sentiment.compare_breadth_gates(panel, breadth, [30, 50, 100])
    assert ("lane" in get_executed_plan(report)) == (broadcast_bytes == 0)
    assert collect_sorted_tuples(
        report, "min_breadth_pct", "n_blocked", "max_drawdown"
    ) == [
        (30, 1, pytest.approx(-0.6)),
        (50, 2, pytest.approx(-0.2)),
        (100, 3, 0),
    ]


def test_zero_min_breadth_matches_ungated_baseline(spark, sample_dir):
    zero_threshold_df = QUERIES["sentiment_gate_study"](spark, sample_dir).where(
        "min_breadth_pct = 0"
    )
    no_stop_loss_df = QUERIES["stop_loss_study"](spark, sample_dir).where(
        "stop_pct = 100"
    )
    assert_tables_equal(
        zero_threshold_df.where("n_blocked = 0").select(METRIC_COLUMNS),
        no_stop_loss_df.select(METRIC_COLUMNS),
    )


def test_symbol_filter_does_not_restrict_market_breadth(
    spark, sample_dir, tmp_path, output
):
    loads = make_history("CHOSEN", make_random_walk(90, 1)) + make_history(
        "OTHER", make_random_walk(90, 2)
    )
    data_dir = write_tables(tmp_path, sample_dir, {"daily_bars": loads}, [])
    options = "--symbols CHOSEN --shorts 3 --longs 9 --min-breadth 75".split()
    cli.main(
        ["job", "sentiment-study", "--data", data_dir, "--output", output, *options]
    )
    report, breadth = (
        spark.read.parquet(f"{output}/{name}") for name in ("report", "breadth")
    )
    assert collect_sorted_tuples(report, "symbol", "min_breadth_pct") == [
        ("CHOSEN", 75)
    ]
    assert set(collect_sorted_tuples(breadth, "n_symbols")) == {(2,)}
