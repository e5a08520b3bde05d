"""CLI tests for fitting and saving strategies in one run and applying them in later runs."""

from pathlib import Path

import numpy as np
import pytest
from pytest import approx

from barlab import cli
from tests.awkward_data import date_at, make_history, make_random_walk, write_tables
from tests.compare import collect_sorted_tuples

CUTOFF_DATE = date_at(150)


@pytest.fixture(scope="module")
def data_dir(sample_dir, tmp_path_factory):
    loads = make_history("OLD", make_random_walk(260, 1)) + make_history(
        "NEW", make_random_walk(60, 2), first=125
    )
    loads += make_history("UNCHOSEN", make_random_walk(152, 3))
    return write_tables(
        tmp_path_factory.mktemp("forward"), sample_dir, {"daily_bars": loads}, []
    )


@pytest.fixture(scope="module")
def fixed(spark, data_dir, tmp_path_factory):
    strategies_dir = str(tmp_path_factory.mktemp("fixed"))
    config_args = "--symbols OLD NEW --shorts 3 --longs 9 --lookback 8 --hidden 4 --steps 3".split()
    path_args = ["--data", data_dir, "--output", strategies_dir]
    strategy_args = ["--cut-day", str(CUTOFF_DATE), "--rsi-limit", "60"]
    cli.main(["job", "fix-strategies", *path_args, *strategy_args, *config_args])
    return strategies_dir


def test_scoring_requires_complete_strategy_set(spark, data_dir, tmp_path, output):
    with pytest.raises(SystemExit, match="no complete set"):
        cli.main(
            [
                "job",
                "score",
                "--data",
                data_dir,
                "--fixed",
                str(tmp_path),
                "--output",
                output,
            ]
        )
