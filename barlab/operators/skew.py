"""Salting and prefiltering for joins with skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, lit

from barlab.operators.frames import aggregate, with_expr_columns
from barlab.session import get_parallelism

# Maximum number of symbols to inline in an IN predicate, and maximum number to broadcast as
# 8-byte hashes.
MAX_LISTED_SYMBOLS = 100
MAX_BROADCAST_SYMBOLS = 500_000

# Salt buckets are hash-partitioned, so several per partition are needed to balance the load.
_SALT_BUCKETS_PER_PARTITION = 8


def salt_join_inputs(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    rows_per_lane: int,
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides so that a join on ``keys`` and ``lane`` spreads hot keys across tasks.

    Hot-key rows in ``skewed_df`` are assigned a salt bucket (``lane``) by hashing ``salt_by``.
    ``lookup_df`` has a bounded number of rows per key, replicated to each of that key's buckets.

    With P partitions, a key outside the P most frequent is smaller than an average partition and
    gets a single bucket. The broadcast table of hot keys therefore never exceeds P rows. It stores
    key hashes, so keys containing nulls are matched and salted like any other.
    """
    n_partitions = get_parallelism(skewed_df.sparkSession)
    max_buckets = n_partitions * _SALT_BUCKETS_PER_PARTITION
    key_hash = f"xxhash64({', '.join(keys)})"
    hot_keys_df = broadcast(
        aggregate(
            skewed_df.selectExpr(f"{key_hash} AS hot_key"),
            ["hot_key"],
            n_rows="count(*)",
        )
        .where(f"n_rows > {rows_per_lane}")
        .orderBy(desc("n_rows"), "hot_key")
        .limit(n_partitions)
        .selectExpr(
            "hot_key",
            f"least(ceil(n_rows / {rows_per_lane}), {max_buckets}) AS n_lanes",
        )
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.join(hot_keys_df, expr(f"{key_hash} = hot_key"), "left")
        return with_expr_columns(joined_df, lane=salt_expr).drop("hot_key", "n_lanes")

    return (
        add_salt(skewed_df, f"pmod(xxhash64({salt_by}), coalesce(n_lanes, 1))"),
        add_salt(lookup_df, "explode(sequence(0L, coalesce(n_lanes, 1) - 1))"),
    )


def build_symbol_filter(requested_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that filters rows to the symbols in ``requested_df`` before any shuffle.

    This is only an optimization. Small symbol sets use predicate pushdown, and larger ones use a
    broadcast semi join. Above the broadcast limit the transform is a no-op, and the caller's own
    join on symbol does the filtering after deduplication.
    """
    symbols_df = requested_df.select("symbol").distinct()
    n_symbols = symbols_df.count()
    if n_symbols > MAX_BROADCAST_SYMBOLS:
        return lambda rows: rows
    if n_symbols > MAX_LISTED_SYMBOLS:
        hashes_df = broadcast(symbols_df.selectExpr("xxhash64(symbol) AS symbol_hash"))
        return lambda rows: rows.join(
            hashes_df, expr("xxhash64(symbol) = symbol_hash"), "left_semi"
        )
    symbols = [row.symbol for row in symbols_df.collect()]
    condition = col("symbol").isin(symbols) | (
        col("symbol").isNull() & lit(None in symbols)
    )
    return lambda rows: rows.where(condition)


def prefilter_symbols(rows: DataFrame, requested_df: DataFrame) -> DataFrame:
    """Apply the filter from ``build_symbol_filter`` to ``rows``."""
    return build_symbol_filter(requested_df)(rows)
