"""Join and grouping helpers that keep partitions balanced under key skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from barlab.operators.frames import aggregate, with_expr_columns
from barlab.operators.skew import salt_join_inputs

# Broadcast limit for tables with a few fixed-width columns, amounting to tens of MB.
MAX_BROADCAST_ROWS = 500_000

_ROWS_PER_SALT = 128
_BINS_PER_BUCKET = 64


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, salting hot keys by ``salt_by``.

    ``rows`` is read twice, so it should be materialized or cheap to compute.
    """
    rows, lookup = salt_join_inputs(rows, lookup, keys, salt_by, _ROWS_PER_SALT)
    return rows.join(lookup, [*keys, "lane"], how).drop("lane")


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, and ``salted_join`` otherwise.

    ``lookup`` should be materialized and have fixed-width rows.
    """
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, salt_by, how)


def broadcast_if_few(rows: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Broadcast fixed-width rows if within the row limit, to avoid shuffling the other join side."""
    n_rows = rows.count() if n_rows is None else n_rows
    return broadcast(rows) if n_rows <= MAX_BROADCAST_ROWS else rows


def deduplicate_keys(rows: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Keep one row for each key in ``duplicate_keys``. Other rows pass through unaggregated."""
    n_duplicate_keys = duplicate_keys.count()
    if not n_duplicate_keys:
        return rows
    keys = duplicate_keys.columns
    duplicate_keys = broadcast_if_few(duplicate_keys, n_duplicate_keys)
    deduplicated = rows.join(duplicate_keys, keys, "left_semi").dropDuplicates(keys)
    return rows.join(duplicate_keys, keys, "left_anti").unionByName(deduplicated)


def with_duplicate_groups(rows: DataFrame, key: str) -> DataFrame:
    """Add the minimum key (``original``) and row count (``copies``) of each ``digest`` group.

    Both are null for a null digest. ``key`` must be unique.
    """
    groups = aggregate(rows, ["digest"], original=f"min({key})", copies="count(*)")
    return salted_join(rows, groups, ["digest"], key)


def replicate_to_tiles(rows: DataFrame, n_blocks_expr: str) -> DataFrame:
    """Replicate each row to the tiles pairing its ``block`` with the first ``n_blocks_expr`` blocks.

    A tile is a pair of blocks, identified by ``low_block`` and ``high_block``. It is the unit of
    work for pairwise comparison within a group too large for one task.
    """
    pairs = with_expr_columns(
        rows, partner=f"explode(sequence(0L, ({n_blocks_expr}) - 1))"
    )
    tiles = with_expr_columns(
        pairs, low_block="least(block, partner)", high_block="greatest(block, partner)"
    )
    return tiles.drop("partner")


def with_cost_bins(
    rows: DataFrame, keys: Sequence[str], cost_expr: str
) -> tuple[DataFrame, int]:
    """Assign each group a cost-balanced bin (the ``turn`` column) and also return the bin count.

    Consecutive groups fill a bin until ``cost_expr`` sums to about 1 over their rows, so an
    expensive group gets its own bin and cheap groups share one. Cumulative sums are computed within
    hash buckets of a limited number of bins. ``rows`` should be materialized and its groups bounded
    in size.
    """
    total_cost = rows.selectExpr(f"coalesce(sum({cost_expr}), 0)").first()[0]
    n_bins = max(total_cost, rows.sparkSession.sparkContext.defaultParallelism)
    n_buckets = math.ceil(n_bins / _BINS_PER_BUCKET)
    bins_per_bucket = math.ceil(n_bins / n_buckets)
    keys_sql = ", ".join(keys)
    cost_fraction = f"""sum({cost_expr}) OVER (PARTITION BY hand ORDER BY {keys_sql})
        / sum({cost_expr}) OVER (PARTITION BY hand)"""
    bucketed = with_expr_columns(rows, hand=f"pmod(xxhash64({keys_sql}), {n_buckets})")
    bin_expr = f"int(hand * {bins_per_bucket} + least(floor({bins_per_bucket} * {cost_fraction}), {bins_per_bucket - 1}))"
    return (
        with_expr_columns(bucketed, turn=bin_expr).drop("hand"),
        n_buckets * bins_per_bucket,
    )
