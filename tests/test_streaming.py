"""Test corrections, batch boundaries and restarts. Full replays are covered by the query definition tests."""

from datetime import datetime, timedelta
from math import nan
from unittest.mock import patch

import pytest
from barlab.operators import backtest, bars, dataset, holdout
from barlab.plans import inputs
from barlab.settings import DEFAULT_STUDY
from barlab.sources.workspace import Workspace
from barlab.streaming.histories import OPEN_DAYS, HistoryStore
from barlab.streaming.monitor import LoadMonitor
from barlab.streaming.paper_trading import PaperTrading
from barlab.streaming.replay import replay, replay_in_load_order
from barlab.streaming.signals import CrossoverAlerts, LatestIndicators, ModelSignals
from barlab.streaming.stores import BarStore, PriceFileStore
from tests.awkward_data import (
    LATE_TIMESTAMP,
    make_csv_text,
    date_at,
    make_history,
    make_load,
    make_price_file,
    make_random_walk,
)
from tests.compare import assert_tables_equal, collect_sorted_tuples
from tests.faults import stopped_at


@pytest.fixture
def feed(table, tmp_path):
    """Provide a helper that writes rows to one landing file, processes all pending input and returns the job's result."""
    landing_dir = str(tmp_path / "landing")

    def run_job(job, rows):
        if rows:
            table(job.source, rows).coalesce(1).write.mode("append").parquet(
                landing_dir
            )
        job.start(job.watch(landing_dir)).awaitTermination()
        return job.result()

    return run_job


def test_older_version_does_not_restore_deleted_bar(spark, feed, output):
    store = BarStore(spark, output)
    initial_rows = make_history("A", [1, 2])
    assert feed(store, initial_rows).count() == 2
    assert (
        feed(store, [make_load("A", date_at(0), nan, loaded_at=LATE_TIMESTAMP)]).count()
        == 1
    )
    assert collect_sorted_tuples(
        feed(store, [*initial_rows, make_load("A", date_at(0), 5.0)]), "close_price"
    ) == [(2.0,)]


def test_latest_price_file_replaces_all_rows_for_symbol(spark, feed, output):
    store = PriceFileStore(spark, output)
    contents = [make_csv_text([1, 2, 3]), make_csv_text([4]), "no prices here"]
    old_file, newer_file, malformed_file = (
        make_price_file("A", text, datetime(2025, 1, 1 + i))
        for i, text in enumerate(contents)
    )
    assert feed(store, [old_file]).count() == 3
    assert collect_sorted_tuples(feed(store, [newer_file]), "close_price") == [(4.0,)]
    with stopped_at("files"):
        feed(store, [malformed_file])
    assert feed(store, [old_file]).isEmpty()
    assert collect_sorted_tuples(store.quarantine.read(), "reason") == [
        ("no_date_column",)
    ]


def test_corrections_retract_alerts_and_commits_contain_only_changes(
    spark, table, feed, output
):
    alerts = CrossoverAlerts(spark, output)
    unaffected_rows = make_history("B", make_random_walk(200, 1))
    rows_with_spike = make_history("A", [10] * 70 + [20] + [10] * 30)
    initial_alerts = feed(alerts, rows_with_spike + unaffected_rows).where(
        "symbol = 'A'"
    )
    assert collect_sorted_tuples(initial_alerts, "trade_date", "side") == [
        (date_at(70), "buy"),
        (date_at(90), "sell"),
    ]
    result = feed(
        alerts,
        [
            make_load("A", date_at(70), 10.0, loaded_at=LATE_TIMESTAMP),
            *unaffected_rows[:5],
        ],
    )
    assert_tables_equal(
        result,
        backtest.find_crossovers(
            bars.get_valid_closes(table("daily_bars", unaffected_rows))
        ),
    )
    tombstones = [("A", date_at(70), None, None), ("A", date_at(90), None, None)]
    assert collect_sorted_tuples(alerts.table.last_changes()) == tombstones


def test_alerts_detect_crossovers_at_batch_boundaries(spark, table, feed, output):
    rows = make_history("A", make_random_walk(400, 1))
    expected = backtest.find_crossovers(table("daily_bars", rows))
    crossover_indices = [
        (trade_date - date_at(0)).days
        for (trade_date,) in collect_sorted_tuples(expected, "trade_date")
    ]
    batch_boundaries = [
        0,
        crossover_indices[1],
        crossover_indices[2] + 1,
        crossover_indices[2] + 2,
        len(rows),
    ]
    alerts = CrossoverAlerts(spark, output)
    for start, end in zip(batch_boundaries, batch_boundaries[1:]):
        result = feed(alerts, rows[start:end])
    assert_tables_equal(result, expected)


@pytest.mark.parametrize("after_writing", [False, True])
def test_state_recovers_from_failure_before_or_after_commit(
    spark, feed, output, after_writing
):
    rows = make_history("A", range(1, 31))
    feed(LatestIndicators(spark, output), rows[20:] + make_history("ERASED", [1]))
    with stopped_at("indicators", after_writing):
        feed(
            LatestIndicators(spark, output),
            [*rows[:10], make_load("ERASED", date_at(0), nan)],
        )
    result = feed(LatestIndicators(spark, output), rows[5:20])
    assert collect_sorted_tuples(result, "symbol", "n_bars", "close_price", "rsi") == [
        ("A", 30, 30.0, 100.0)
    ]


def test_paper_trading_is_unaffected_by_batch_boundaries_and_restarts(
    spark, table, feed, output, tmp_path
):
    rows = make_history("A", make_random_walk(200, 1))
    late_rows = [
        make_load("A", date_at(3), 99.0, loaded_at=LATE_TIMESTAMP),
        make_load("A", date_at(199), 99.0, loaded_at=LATE_TIMESTAMP),
    ]
    batches = [rows[:100], rows[99:170], [*rows[170:], late_rows[0]], late_rows]
    feed(PaperTrading(spark, output), batches[0])
    with stopped_at("accounts", after_writing=True):
        feed(PaperTrading(spark, output), batches[1])
    feed(PaperTrading(spark, output), batches[2])
    result = feed(PaperTrading(spark, output), batches[3])
    assert collect_sorted_tuples(result, "n_accepted", "n_stale") == [(200, 2)]
    assert result.first().equity != 1
    single_batch_job = PaperTrading(spark, str(tmp_path / "at-once"))
    single_batch_job.apply(table("daily_bars", late_rows + rows), 0)
    assert_tables_equal(result, single_batch_job.result())


def test_monitor_deduplicates_records_across_batches_and_restarts(
    spark, table, feed, output
):
    instruments = table("instruments", [{"symbol": "A", "market": "M"}])
    monitor = LoadMonitor(spark, output, instruments)
    rows = [
        row | {"loaded_at": LATE_TIMESTAMP} for row in make_history("A", [1, 2, nan])
    ]
    feed(monitor, rows[:2])
    with stopped_at("counts"):
        feed(monitor, rows[1:])
    assert collect_sorted_tuples(feed(monitor, rows)) == [
        (LATE_TIMESTAMP.date(), "M", 3, 3, 1)
    ]


@pytest.mark.parametrize("folders", [[], ["symbol"]])
def test_multi_file_table_is_replayed_in_place(
    spark, bars_of, tmp_path, output, folders
):
    loads = bars_of(A=make_random_walk(30, 1), B=make_random_walk(30, 2)).repartition(6)
    loads.write.partitionBy(*folders).parquet(str(tmp_path / "daily_bars.parquet"))
    store = BarStore(spark, output)
    with patch.object(store, "watch", wraps=store.watch) as watch_spy:
        assert_tables_equal(
            replay(store, str(tmp_path)).drop("bar_id"), bars.get_valid_bars(loads)
        )
    assert watch_spy.call_args.args[0] == str(tmp_path / "daily_bars.parquet")
    assert store.table.next_number() == 3


def test_replay_batch_count_scales_with_table_size(spark, bars_of, tmp_path, output):
    bars_of(A=make_random_walk(100, 1)).write.parquet(
        str(tmp_path / "daily_bars.parquet")
    )
    job = PaperTrading(spark, output)
    result = replay_in_load_order(job, str(tmp_path), rows_per_batch=25)
    assert collect_sorted_tuples(result, "n_accepted", "n_stale") == [(100, 0)]
    assert job.table.next_number() == 4


def test_duplicates_and_unchanged_restatements_do_not_trigger_replay(
    spark, table, output
):
    history_store = HistoryStore(Workspace(spark, output), "5", DEFAULT_STUDY)
    rows = make_history("A", range(1, 41))
    late_row = rows.pop(7)

    def process_batch(batch_id, rows):
        with history_store.advance(table("daily_bars", rows), batch_id) as changed_df:
            return {
                row.symbol: [bar.close_price for bar in row.bars]
                for row in changed_df.collect()
            }

    process_batch(0, rows)
    restated_row = make_load(
        "A", date_at(2), 3.0, loaded_at=LATE_TIMESTAMP + timedelta(hours=1)
    )
    assert process_batch(1, [*rows[:20], restated_row]) == {}
    assert collect_sorted_tuples(
        history_store.closes.last_changes(), "trade_date", "restated"
    ) == [(date_at(2), True)]
    superseded_row = make_load("A", date_at(2), 99.0, loaded_at=LATE_TIMESTAMP)
    assert process_batch(2, [superseded_row, late_row]) == {"A": list(range(1, 41))}


def test_only_corrections_to_finalized_days_trigger_full_replay(spark, table, output):
    history_store = HistoryStore(Workspace(spark, output), "5", DEFAULT_STUDY)
    closes = make_random_walk(100, 1)

    def process_batch(batch_id, rows):
        with patch.object(
            history_store.closes, "read", wraps=history_store.closes.read
        ) as read_spy:
            with history_store.advance(
                table("daily_bars", rows), batch_id
            ) as changed_df:
                return read_spy.called, {
                    row.symbol: len(row.bars) for row in changed_df.collect()
                }

    assert process_batch(0, make_history("A", closes) + make_history("B", closes)) == (
        False,
        {"A": 100, "B": 100},
    )
    recent_rows = [
        make_load("A", date_at(100), 1.0),
        make_load("A", date_at(90), 2.0, loaded_at=LATE_TIMESTAMP),
    ]
    assert process_batch(1, recent_rows) == (False, {"A": 5 + OPEN_DAYS + 1})
    assert process_batch(
        2, [make_load("A", date_at(90), nan, loaded_at=LATE_TIMESTAMP)]
    ) == (True, {"A": 100})


@pytest.mark.parametrize("kind", [LatestIndicators, CrossoverAlerts, ModelSignals])
def test_incremental_run_with_restart_matches_single_batch(
    spark, table, feed, sample_dir, tmp_path, kind
):
    # The constant-price period has no feature rows, so a sample window must span the gap.
    rows = make_history(
        "A", make_random_walk(200, 1) + [50.0] * 40 + make_random_walk(40, 2)
    )
    scalers = dataset.fit_scalers(holdout.split_rows(table("daily_bars", rows)))
    model_args = (
        (scalers, inputs.network(spark, sample_dir)) if kind is ModelSignals else ()
    )
    job, single_batch_job = (
        kind(spark, str(tmp_path / name), *model_args) for name in ("job", "at-once")
    )
    tombstone = make_load("A", date_at(262), nan, loaded_at=LATE_TIMESTAMP)
    feed(job, rows[:150])
    with stopped_at(job.name):
        feed(job, rows[150:270])
    restarted_job = kind(spark, job.workspace.root, *model_args)
    feed(restarted_job, [*rows[270:], tombstone])
    result = feed(restarted_job, rows[:100])
    assert restarted_job.table.last_changes().isEmpty()
    single_batch_job.apply(table("daily_bars", [*rows, tombstone]), 0)
    assert not result.isEmpty()
    assert_tables_equal(result, single_batch_job.result())


def test_restart_rejects_different_start_date_or_network(
    spark, sample_dir, tmp_path, output
):
    PriceFileStore(spark, output)
    with pytest.raises(FileExistsError, match="other settings"):
        PriceFileStore(spark, output, date_at(0))
    network = inputs.network(spark, sample_dir)
    signals_dir = str(tmp_path / "signals")
    ModelSignals(spark, signals_dir, spark.range(1), network)
    for changed_args in (
        (network, date_at(0)),
        (network._replace(weights=network.weights + 1),),
    ):
        with pytest.raises(FileExistsError, match="other settings"):
            ModelSignals(spark, signals_dir, spark.range(1), *changed_args)


def test_restart_rejects_existing_output_without_checkpoint(
    spark, bars_of, feed, output
):
    store = BarStore(spark, output)
    store.apply(bars_of(A=[1]), 0)
    with pytest.raises(RuntimeError, match="checkpoint"):
        feed(store, make_history("B", [1]))
