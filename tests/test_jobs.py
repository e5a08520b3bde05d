"""Tests for the side outputs and rerun behavior of batch jobs."""

from datetime import date, timedelta
from math import nan
from pathlib import Path

import pytest

from barlab.jobs import in_sample
from barlab.jobs.best_pairs import BestPairTable
from barlab.sources.csv_files import read_price_folder
from tests.awkward_data import (
    LATE_TIMESTAMP,
    make_vendor_response,
    make_csv_text,
    date_at,
    make_download,
    make_history,
    make_load,
    make_price_file,
    make_random_walk,
)
from tests.compare import assert_tables_equal, collect_column, collect_sorted_tuples
from tests.faults import stopped_at


@pytest.fixture
def vendor(table):
    """Return requests and responses for a long history, one too short to score, and a missing one."""
    long_request = make_download(["LONG"])
    short_request = make_download(["SHORT"])
    unanswered_request = make_download(["SILENT"])
    response_rows = make_vendor_response(
        long_request, None, make_random_walk(150, 1)
    ) + make_vendor_response(short_request, "SHORT", [1.0, 2.0])
    return table("downloads", [long_request, short_request, unanswered_request]), table(
        "vendor_frames", response_rows
    )


@pytest.fixture
def written(spark, output):
    return lambda name: spark.read.parquet(f"{output}/{name}")


def test_empty_file_does_not_fall_back_to_vendor(spark, vendor, tmp_path):
    (tmp_path / "LONG.csv").touch()
    bars_df = in_sample.load_study_bars(
        read_price_folder(spark, str(tmp_path)), *vendor
    )
    assert set(collect_sorted_tuples(bars_df, "symbol", "source")) == {
        ("SHORT", "vendor")
    }


def test_in_sample_study_writes_reports_and_skips_unusable_symbols(
    table, vendor, output, written
):
    files = [
        make_price_file("LOCAL", make_csv_text(make_random_walk(140, 2))),
        make_price_file("BROKEN", "no prices here"),
    ]
    run_date = date_at(10) + timedelta(days=1825)
    result_df = in_sample.run_study(
        table("price_files", files), *vendor, output, run_date
    )
    assert collect_sorted_tuples(
        written("skipped_symbols"), "symbol", "status", "file_status"
    ) == [
        ("BROKEN", "no_data", "no_date_column"),
        ("SHORT", "no_data", None),
        ("SILENT", "no_data", None),
    ]
    best_sharpe_df = written("grid_cells").groupBy("symbol").max("sharpe")
    gated_df = result_df.where("strategy = 'optimized_rsi'")
    assert collect_sorted_tuples(best_sharpe_df) == collect_sorted_tuples(
        gated_df, "symbol", "sharpe"
    )
    assert collect_sorted_tuples(written("curves").groupBy("symbol").count()) == [
        ("LOCAL", 520),
        ("LONG", 560),
    ]
    benchmark_df = written("curves").where("symbol = 'LONG' AND strategy = 'benchmark'")
    closes = make_random_walk(150, 1)
    assert collect_column(benchmark_df, "cumulative_return")[-1] == pytest.approx(
        closes[-1] / closes[10] - 1
    )


def test_download_and_study_reruns_only_incomplete_stages(vendor, output):
    def snapshot_csv_files():
        return {(file, file.stat().st_mtime_ns) for file in Path(output).rglob("*.csv")}

    with stopped_at("file_list"):
        in_sample.download_and_study(*vendor, output)
    incomplete_snapshot = snapshot_csv_files()
    with stopped_at("result"):
        in_sample.download_and_study(*vendor, output)
    complete_snapshot = snapshot_csv_files()
    result_df = in_sample.download_and_study(*vendor, output)
    assert (
        snapshot_csv_files() == complete_snapshot
        and not complete_snapshot & incomplete_snapshot
    )
    assert collect_sorted_tuples(result_df, "symbol", "status", "n_bars") == [
        ("LONG", "ok", 150),
        ("SHORT", "no_score", 2),
        ("SILENT", "no_data", 0),
    ]
    assert_tables_equal(in_sample.download_and_study(*vendor, output), result_df)


def test_refresh_recomputes_only_changed_symbols_and_recovers_from_failure(
    spark, table, tmp_path
):
    rows = (
        make_history("STILL", make_random_walk(150, 1))
        + make_history("MOVED", make_random_walk(150, 2))
        + make_history("GONE", [1])
    )
    rows += [
        row | {"loaded_at": LATE_TIMESTAMP}
        for row in make_history("MOVED", make_random_walk(150, 3))
    ]
    loads_df = table(
        "daily_bars",
        [*rows, make_load("GONE", date_at(0), nan, loaded_at=LATE_TIMESTAMP)],
    )
    incremental_table, full_refresh_table = (
        BestPairTable(spark, str(tmp_path / name)) for name in "ab"
    )
    incremental_table.refresh(loads_df, until=LATE_TIMESTAMP)
    with stopped_at("best_pairs"):
        incremental_table.refresh(loads_df)
    for _ in range(2):
        incremental_table.refresh(loads_df)
        refreshed = dict(
            collect_sorted_tuples(incremental_table.read(), "symbol", "refreshed")
        )
        assert refreshed == {"GONE": True, "MOVED": True, "STILL": False}
    assert collect_sorted_tuples(incremental_table.pairs.last_changes(), "symbol") == [
        ("GONE",),
        ("MOVED",),
    ]
    full_refresh_table.refresh(loads_df)
    full_refresh_table.refresh(loads_df)
    current_columns = ["symbol", "short_w", "long_w", "sharpe"]
    assert (
        full_refresh_table.read().where("NOT refreshed AND old_long_w = long_w").count()
        == 2
    )
    assert_tables_equal(
        incremental_table.read().where("symbol != 'GONE'").select(current_columns),
        full_refresh_table.read().select(current_columns),
    )
