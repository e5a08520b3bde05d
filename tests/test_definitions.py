"""Check that named queries expressible in SQL match their definitions on edge-case data."""

import pytest

from barlab.operators.frames import InvalidInputError
from barlab.plans.catalog import QUERIES


@pytest.mark.parametrize(
    "name",
    [
        "download_and_study",
        "refresh_best_pairs",
        "sentiment_gate_study",
        "stream_crossovers",
        "stream_paper_trading",
    ],
)
def test_empty_tables_return_empty_results(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).isEmpty()


@pytest.mark.parametrize("name", ["clean_bars", "validate_bars"])
def test_validation_rejects_empty_loads(spark, empty_dir, name):
    with pytest.raises(InvalidInputError):
        QUERIES[name](spark, empty_dir)


def test_universe_heatmap_includes_unscored_pairs(spark, empty_dir):
    summary_df = QUERIES["universe_heatmap"](spark, empty_dir)
    assert summary_df.where("n_scored = 0 AND median_sharpe IS NULL").count() == 60
