"""Check that sketch and bootstrap estimates stay within their error bounds of exact results."""

import math

import numpy as np
import pytest
from pytest import approx

from barlab.operators import bars, bootstrap
from barlab.plans.catalog import QUERIES
from tests.compare import assert_tables_equal, run_reference_sql, sql


def assert_quantiles(estimates, get_values):
    assert estimates
    for row in estimates:
        values = np.sort(get_values(row))
        assert row.n_values == len(values)
        for name in (name for name in row.asDict() if name.startswith("p")):
            quantile = int(name[1:]) / 100
            min_rank = max(math.floor((quantile - 0.001) * len(values)), 1)
            max_rank = min(math.ceil((quantile + 0.001) * len(values)), len(values))
            assert (
                values[min_rank - 1] - 1e-9 <= row[name] <= values[max_rank - 1] + 1e-9
            )


def test_approx_return_quantiles_are_within_error_bounds(spark, awkward_dir):
    exact_pdf = run_reference_sql(awkward_dir, "strategy_return_panel").to_pandas(
        date_as_object=False
    )
    years = exact_pdf.trade_date.dt.year
    estimates = QUERIES["approx_return_quantiles"](spark, awkward_dir).collect()
    assert len(estimates) == 4 * years.nunique()
    assert_quantiles(
        estimates, lambda row: exact_pdf[years == row.trade_year][f"{row.strategy}_ret"]
    )


def test_approx_coverage_at_low_cardinality(spark, awkward_dir):
    exact_pdf = sql(
        awkward_dir,
        """SELECT count(*), count(DISTINCT symbol), count(DISTINCT (symbol, trade_date))
           FROM daily_bars WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
           GROUP BY date_trunc('month', trade_date) ORDER BY min(trade_date)""",
    ).to_pandas()
    estimates = sorted(QUERIES["approx_coverage"](spark, awkward_dir).collect())
    assert [row.n_rows for row in estimates] == list(exact_pdf.iloc[:, 0])
    assert np.array([row[1:] for row in estimates]) == approx(
        exact_pdf.to_numpy(), rel=0.05, abs=2
    )


def test_approx_coverage_at_high_cardinality_ignores_duplicates_and_order(spark):
    loads_df = spark.range(300_000, numPartitions=1).selectExpr(
        "string(id div 10) AS symbol", "DATE '2024-03-01' + int(id % 10) AS trade_date"
    )
    baseline = bars.estimate_monthly_coverage(loads_df).first()
    with_duplicates = bars.estimate_monthly_coverage(
        loads_df.union(loads_df).repartition(7)
    ).first()
    assert baseline[2:] == approx((30_000, 300_000), rel=0.05)
    assert with_duplicates[1:] == (600_000, *baseline[2:])


def geometric_sharpe(returns):
    ann_volatility = returns.std(axis=-1, ddof=1) * math.sqrt(252)
    ann_return = np.prod(1 + returns, axis=-1) ** (252 / returns.shape[-1]) - 1
    return np.divide(
        ann_return,
        ann_volatility,
        out=np.zeros_like(ann_return),
        where=ann_volatility > 0,
    )


@pytest.fixture(scope="module")
def panel(sample_dir):
    return run_reference_sql(sample_dir, "strategy_return_panel")


def test_bootstrap_matches_numpy_resampling(spark, sample_dir, panel):
    estimates = QUERIES["bootstrap_sharpe_edge"](spark, sample_dir).collect()
    results = {row.symbol: row for row in estimates}
    histories = panel.to_pandas().groupby("symbol")
    assert set(results) == set(histories.groups)
    for symbol, history_pdf in histories:
        returns = history_pdf[["optimized_ret", "benchmark_ret"]].to_numpy().T
        sample_indices = np.random.default_rng(0).integers(
            len(history_pdf), size=(4000, len(history_pdf))
        )
        strategy_sharpe, benchmark_sharpe = geometric_sharpe(returns[:, sample_indices])
        assert results[symbol].n_days == len(history_pdf)
        assert results[symbol].edge == approx(
            np.subtract(*geometric_sharpe(returns)), abs=1e-9
        )
        assert results[symbol].win_share == approx(
            np.mean(strategy_sharpe > benchmark_sharpe), abs=0.06
        )


def test_bootstrap_ignores_row_order_and_other_symbols(spark, panel):
    panel_df = spark.createDataFrame(panel)
    symbol_filter = f"symbol = '{panel['symbol'][0]}'"
    single_symbol_df = bootstrap.bootstrap_sharpe_difference(
        panel_df.where(symbol_filter).repartition(3)
    )
    assert_tables_equal(
        bootstrap.bootstrap_sharpe_difference(panel_df).where(symbol_filter),
        single_symbol_df,
    )
