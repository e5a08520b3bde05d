"""Tests for query plan properties that determine scalability on large, skewed data."""

import re
from datetime import datetime
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from barlab.operators import bars, quotes, skew
from barlab.plans.catalog import QUERIES
from barlab.session import get_parallelism
from barlab.sources.tables import read_table
from tests.awkward_data import make_vendor_response, date_at, make_download, make_load
from tests.compare import collect_sorted_tuples


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df) -> str:
    df.collect()
    return get_executed_plan(df).split("== Initial Plan ==")[0]


def test_versions_are_filtered_pruned_and_partially_aggregated_before_first_shuffle(
    spark, sample_dir
):
    plan = get_executed_plan(QUERIES["buy_and_hold"](spark, sample_dir))
    before_shuffle = plan[plan.rindex("Exchange") :]
    assert re.search("HashAggregate.*partial_max_by", before_shuffle)
    assert "Sort" not in before_shuffle
    assert re.search(r"DataFilters: .*trade_date#\d+ >= 2020-11-18", before_shuffle)
    assert "adj_close" not in before_shuffle


@pytest.mark.parametrize("clock", ["timestamp_ntz", "timestamp"])
def test_hash_deduplication_orders_by_timestamp_then_id_across_full_range(table, clock):
    timestamps = [
        None,
        datetime(2, 1, 1),
        *(datetime(2024, 1, 2, 0, 0, 0, us) for us in (0, 1)),
    ]
    versions = product(
        [*timestamps, datetime(9999, 1, 1)], [None, 1 - 2**63, -1, 0, 2**63 - 1]
    )
    rows = [
        make_load("A", date_at(i), close, loaded_at=loaded_at, bar_id=bar_id)
        for i, version_pair in enumerate(pairwise(versions))
        for close, (loaded_at, bar_id) in zip((1.0, 2.0), version_pair)
    ]
    rows_in_both_orders = [*rows, *(row | {"symbol": "B"} for row in reversed(rows))]
    loads_df = table("daily_bars", rows_in_both_orders).withColumn(
        "loaded_at", col("loaded_at").cast(clock)
    )
    assert collect_sorted_tuples(bars.get_valid_closes(loads_df), "close_price") == [
        (2.0,)
    ] * len(rows)


def test_requested_date_range_is_pushed_down_to_scan(spark, table, sample_dir):
    request = make_download(["A"], start_date=date_at(0), end_date=date_at(9))
    loads_df = read_table(spark, sample_dir, "daily_bars")
    requested_bars_df = quotes.get_requested_bars(
        table("downloads", [request]), loads_df
    )
    leaves = requested_bars_df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = "".join(
        leaves.apply(i).verboseStringWithOperatorId() for i in range(leaves.size())
    )
    assert f"GreaterThanOrEqual(trade_date,{date_at(0)})" in scans
    assert f"LessThan(trade_date,{date_at(9)})" in scans


def test_salting_splits_hot_key_and_preserves_join_result(spark):
    large_df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, -1, id % 50) AS key")
    small_df = spark.range(-1, 40).selectExpr("id AS key")
    salted_df, replicated_df = skew.salt_join_inputs(
        large_df, small_df, ["key"], "id", rows_per_lane=100
    )
    joined_df = salted_df.join(replicated_df, ["key", "lane"])
    assert collect_sorted_tuples(joined_df, "id") == collect_sorted_tuples(
        large_df.join(small_df, "key"), "id"
    )
    assert joined_df.groupBy("key", "lane").count().agg(F.max("count")).first()[0] < 500


def test_null_and_non_null_hot_keys_get_same_salt_bucket_count(spark):
    large_df = spark.range(6400).selectExpr(
        "id", "if(id % 2 = 0, 'A', NULL) AS key", "1 AS other"
    )
    salted_df, _ = skew.salt_join_inputs(
        large_df, large_df.limit(0), ["key", "other"], "id", rows_per_lane=100
    )
    bucket_counts_df = salted_df.groupBy("key").agg(count_distinct("lane"))
    assert dict(bucket_counts_df.collect()) == {"A": 32, None: 32}


def test_flatten_frames_removes_bulk_duplicates(table):
    request = make_download(["A"])
    frames_df = table("vendor_frames", make_vendor_response(request, None, [1.0, 2.0]))
    duplicated_df = frames_df.selectExpr(
        "*", "explode(sequence(1, 60000)) AS copy"
    ).repartition(5, "copy")
    flattened_df = quotes.flatten_frames(
        table("downloads", [request]), duplicated_df.drop("copy")
    )
    assert collect_sorted_tuples(flattened_df, "symbol", "close_price") == [
        ("A", 1.0),
        ("A", 2.0),
    ]


def test_symbol_prefilter_is_skipped_above_broadcast_threshold(bars_of, monkeypatch):
    bars_df = bars_of(A=[1], B=[1], C=[1])
    requested_df = bars_of(A=[1], B=[1])
    assert collect_sorted_tuples(
        skew.prefilter_symbols(bars_df, requested_df), "symbol"
    ) == [("A",), ("B",)]
    monkeypatch.setattr(skew, "MAX_LISTED_SYMBOLS", 1)
    assert collect_sorted_tuples(
        skew.prefilter_symbols(bars_df, requested_df), "symbol"
    ) == [("A",), ("B",)]
    monkeypatch.setattr(skew, "MAX_BROADCAST_SYMBOLS", 1)
    assert skew.prefilter_symbols(bars_df, requested_df) is bars_df


def test_validation_scales_partitions_with_input_size_and_merges_counts(spark, table):
    n = 3 * get_parallelism(spark)
    versions = [make_load("A", date_at(0), float(i), bar_id=i) for i in range(n)]
    null_key_rows = [
        make_load("A", date_at(0), 1.0, bar_id=n + i) | dict.fromkeys(bars.DAY)
        for i in range(n)
    ]
    quality_df = bars.summarize_load_quality(
        table("daily_bars", 2 * (versions + null_key_rows)), loads_per_task=4
    )
    exchange_pattern = r"Exchange hashpartitioning\(symbol#\d+, trade_date#.*, (\d+)\)"
    assert re.findall(exchange_pattern, get_final_plan(quality_df)) == [str(n)] * 2
    assert {row.symbol: row[1:] for row in quality_df.collect()} == {
        "A": (2 * n, n, 0, 0, 1, 1, 1, 1),
        None: (2 * n, n, n, 0, 0, 0, 0, 0),
    }
