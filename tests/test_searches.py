import random

import pytest

from barlab.operators import (
    dataset,
    fine_search,
    heatmaps,
    holdout,
    in_sample,
    search,
    universe,
)
from barlab.operators.search import PAIR_COLUMNS
from barlab.operators.series import pack
from barlab.settings import DENSE_GRID, DEFAULT_STUDY, ParameterGrid, StudyConfig
from tests.awkward_data import make_random_walk
from tests.compare import assert_tables_equal, collect_column, collect_sorted_tuples


def make_scores_df(spark, rows):
    return spark.createDataFrame(
        rows, "symbol string, short_w int, long_w int, sharpe double"
    )


def test_in_sample_and_holdout_break_ties_differently(spark):
    scores = make_scores_df(
        spark, [("A", 5, 40, 1.0), ("A", 10, 30, 1.0), ("A", 5, 30, None)]
    )
    assert collect_sorted_tuples(in_sample.best_pairs(scores), *PAIR_COLUMNS) == [
        (10, 30)
    ]
    assert collect_sorted_tuples(holdout.best_pairs(scores), *PAIR_COLUMNS) == [(5, 40)]


def test_pairs_without_trades_score_null_in_sample_and_zero_in_training(bars_of):
    bars = bars_of(FALLING=range(200, 0, -1))
    in_sample_best = in_sample.best_pairs(
        in_sample.grid_scores(pack(in_sample.prepare_trading_days(bars)))
    )
    assert collect_sorted_tuples(in_sample_best) == [
        ("FALLING", "no_score", 0, None, None, None)
    ]
    holdout_best = holdout.best_pairs(
        holdout.compute_grid_scores(holdout.split_rows(bars))
    )
    assert collect_sorted_tuples(holdout_best) == [("FALLING", 5, 30, 0.0)]


def test_exhaustive_search_matches_grid_search_with_custom_config(bars_of):
    study = StudyConfig(
        ParameterGrid([1, 3, 7], [2, 7, 19, 150]),
        rsi_period=5,
        rsi_limit=66,
        periods_per_year=52,
    )
    trading_days = in_sample.prepare_trading_days(
        bars_of(
            A=make_random_walk(300, 1),
            B=make_random_walk(90, 2),
            C=make_random_walk(12, 3),
        ),
        study,
    )
    expected = search.select_top_pair(
        in_sample.grid_scores(pack(trading_days), study)
    ).where("n_scored > 0")
    assert_tables_equal(
        fine_search.exhaustive_search(trading_days, study.grid, study).drop(
            "coarse_sharpe"
        ),
        expected,
    )


def test_holdout_rows_do_not_leak_into_scores_or_scalers(bars_of):
    closes = make_random_walk(420, 4)
    modified_closes = closes[:340] + make_random_walk(80, 5)
    original_df, modified_df = (
        holdout.split_rows(bars_of(A=values)) for values in (closes, modified_closes)
    )
    assert_tables_equal(
        holdout.compute_grid_scores(original_df),
        holdout.compute_grid_scores(modified_df),
    )
    assert_tables_equal(
        dataset.fit_scalers(original_df), dataset.fit_scalers(modified_df)
    )


def test_regions_connect_long_paths_without_diagonals_or_wraparound(spark):
    profitable_mask = [
        "########",
        ".......#",
        "########",
        "#.......",
        "######.#",
        "#.....#.",
        ".......#",
        "#......#",
    ]
    cells = [
        ("A", short, long, 1.0 if marker == "#" else 0.0)
        for short, mask_row in zip(DEFAULT_STUDY.grid.shorts, profitable_mask)
        for long, marker in zip(DEFAULT_STUDY.grid.longs, mask_row)
    ]
    regions = heatmaps.find_profitable_regions(make_scores_df(spark, cells))
    expected = [(5, 30, 25), (25, 100, 1), (30, 90, 1), (35, 100, 2), (40, 30, 1)]
    assert collect_sorted_tuples(regions, *PAIR_COLUMNS, "n_cells") == expected


def test_dense_grid_regions_match_flood_fill(spark):
    rng = random.Random(1)
    scores = {
        (pair.short, pair.long): rng.uniform(-0.4, 0.6) for pair in DENSE_GRID.pairs
    }
    unvisited = {cell for cell, score in scores.items() if score > 0}
    expected = []
    while unvisited:
        region = [unvisited.pop()]
        for short, long in region:
            neighbors = {
                (short - 1, long),
                (short + 1, long),
                (short, long - 1),
                (short, long + 1),
            }
            region += neighbors & unvisited
            unvisited -= neighbors
        expected.append((*max(region, key=scores.get), len(region)))
    scores_df = make_scores_df(
        spark, [("A", *cell, score) for cell, score in scores.items()]
    )
    regions = heatmaps.find_profitable_regions(scores_df, DENSE_GRID)
    assert collect_sorted_tuples(regions, *PAIR_COLUMNS, "n_cells") == sorted(expected)


def test_coarse_and_dense_searches_agree_after_extreme_close_prices(bars_of):
    closes = make_random_walk(300, 1)
    closes[30:33] = 3.4028235e38, 1e30, 9.99e37
    trading_days = in_sample.prepare_trading_days(bars_of(A=closes))
    dense_result = fine_search.exhaustive_search(trading_days, DEFAULT_STUDY.grid).drop(
        "coarse_sharpe"
    )
    assert_tables_equal(
        dense_result, search.select_top_pair(in_sample.grid_scores(pack(trading_days)))
    )


def test_pivot_and_unpivot_round_trip_non_null_scores(spark):
    scores = make_scores_df(
        spark, [("A", 5, 30, 1.5), ("A", 5, 40, None), ("B", 40, 100, -1.0)]
    )
    assert_tables_equal(
        heatmaps.unpivot_scores(heatmaps.pivot_scores(scores)), scores.dropna()
    )


@pytest.mark.parametrize(
    ("values", "median"),
    [([1, 1, 1, 9], 1), ([1, 1, 4, 9], 2.5), ([-3, 2, 2, 2, 8], 2)],
)
def test_histogram_median_is_exact(spark, values, median):
    scores = make_scores_df(
        spark, [(str(i), 5, 30, float(value)) for i, value in enumerate(values)]
    )
    assert collect_sorted_tuples(
        universe.summarize_pairs(scores, ParameterGrid([5], [30])), "median_sharpe"
    ) == [(median,)]


def test_top_score_ties_are_broken_by_symbol_code_point(spark, table):
    symbols = ["B", "a", "Ａ", "\U0001f600"]
    best_pairs = make_scores_df(
        spark, [(symbol, 5, 30, -1.0) for symbol in reversed(symbols)]
    )
    top_symbols = universe.get_top_symbols_by_market(
        best_pairs, table("instruments", []), places=3
    )
    assert collect_column(top_symbols, "symbol", "place") == symbols[:3]
