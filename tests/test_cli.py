import pytest

from barlab import cli
from barlab.plans.catalog import QUERIES
from tests.awkward_data import (
    make_csv_text,
    make_history,
    make_random_walk,
    write_tables,
)
from tests.compare import collect_sorted_tuples


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_query_prints_and_writes_result(spark, sample_dir, output, capsys):
    cli.main(["query", "buy_and_hold", "--data", sample_dir, "--output", output])
    assert "ann_volatility" in capsys.readouterr().out
    assert not spark.read.parquet(f"{output}/buy_and_hold").isEmpty()


def test_load_job_reads_exported_csv_files(spark, sample_dir, tmp_path, output):
    cli.main(
        ["job", "export", "--data", sample_dir, "--output", str(tmp_path / "export")]
    )
    source_args = [
        "--csv-folder",
        str(tmp_path / "export" / "price_files"),
        "--start",
        "2025-01-01",
    ]
    cli.main(["job", "load-price-files", *source_args, "--output", output])
    years_df = (
        spark.read.parquet(f"{output}/bars").selectExpr("year(trade_date)").distinct()
    )
    assert years_df.collect() == [(2025,)]


@pytest.mark.parametrize("job", ["in-sample-study", "watchlist-study"])
def test_study_runs_on_csv_only_input_with_custom_symbols_and_grid(
    spark, tmp_path, job
):
    for seed, symbol in enumerate(["CHOSEN", "OTHER"]):
        (tmp_path / f"{symbol}.csv").write_text(
            make_csv_text(make_random_walk(80, seed))
        )
    (tmp_path / "BROKEN.csv").write_text("Date,Close\n")
    output = str(tmp_path / "output")
    options = "--symbols CHOSEN BROKEN --shorts 3 4 --longs 9 --rsi-limit 90".split()
    cli.main(["job", job, "--csv-folder", str(tmp_path), "--output", output, *options])
    cells = collect_sorted_tuples(
        spark.read.parquet(f"{output}/grid_cells"), "symbol", "short_w", "long_w"
    )
    assert cells == [("CHOSEN", 3, 9), ("CHOSEN", 4, 9)]
    (skipped,) = spark.read.parquet(f"{output}/skipped_symbols").collect()
    assert skipped.symbol == "BROKEN" and "missing_columns" in tuple(skipped)


def test_stream_processes_available_data_and_stops(
    spark, bars_of, tmp_path, output, capsys
):
    bars_of(STREAMED=[1, 2]).write.parquet(str(tmp_path / "landing"))
    cli.main(
        [
            "stream",
            "bar-store",
            "--landing",
            str(tmp_path / "landing"),
            "--output",
            output,
        ]
    )
    assert capsys.readouterr().out.count("STREAMED") == 2


def test_invalid_input_exits_with_error_message(spark, empty_dir, output):
    with pytest.raises(SystemExit, match="barlab: the loads hold no usable bar"):
        cli.main(["job", "clean-bars", "--data", empty_dir, "--output", output])


def test_hyperparameter_search_tries_given_values(spark, sample_dir, tmp_path, output):
    data_dir = write_tables(
        tmp_path,
        sample_dir,
        {"daily_bars": make_history("A", make_random_walk(90, 1))},
        [],
    )
    grid_args = "--lookback 4 6 --hidden 3 --steps 2 1 --learning-rate 0.1".split()
    options = ["--data", data_dir, "--output", output, *grid_args]
    cli.main(["job", "search-settings", *options])
    trials_df = spark.read.parquet(f"{output}/settings")
    assert collect_sorted_tuples(
        trials_df, "lookback", "hidden", "steps", "learning_rate"
    ) == [(lookback, 3, steps, 0.1) for lookback in (4, 6) for steps in (1, 2)]
    with pytest.raises(SystemExit, match="only search-settings takes several values"):
        cli.main(["job", "train", *options])
