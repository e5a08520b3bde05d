"""Detection of cliques of near-duplicate vectors without pairwise comparison.

By the triangle inequality, two vectors within half the threshold angle of a common centre are
within the threshold angle of each other. A large cluster of near-duplicates shows up as oversized
buckets, and its normalized centroid serves as that centre.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    greatest,
    sqrt,
    transform,
    try_divide,
    zip_with,
)

from barlab.llm.components import connected_components, with_component
from barlab.llm.expressions import let, total
from barlab.llm.joins import salted_join
from barlab.llm.scratch import ScratchSpace
from barlab.operators.frames import aggregate, with_expr_columns

_ROUNDING_MARGIN = 1e-9


def find_cliques(
    postings: DataFrame,
    vectors: DataFrame,
    threshold: float,
    min_rows: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``vec_id``, ``clique`` and ``clique_size`` for every clique member.

    ``clique`` is the smallest member id, and ``clique_size`` includes exact duplicates.

    ``postings`` has ``vec_id`` and ``cell``, a bucket narrow enough that two clusters rarely share
    one. Only buckets with at least ``min_rows`` rows are considered, and those that share several
    vectors are merged into one cluster. ``vectors`` has ``vec_id``, ``dims``, ``copies`` and
    ``embedding``. An inaccurate centroid only makes a clique smaller.
    """
    hot_buckets = aggregate(postings, ["cell"], n="count(*)").where(f"n >= {min_rows}")
    hot_postings = salted_join(postings, hot_buckets, ["cell"], "vec_id", "inner")
    vector_buckets = scratch.store(
        aggregate(hot_postings, ["vec_id"], home="min(cell)", own="collect_set(cell)")
    )
    overlaps = aggregate(
        with_expr_columns(vector_buckets, other="explode(own)"),
        ["home", "other"],
        n="count(*)",
    )
    clusters = connected_components(overlaps.where("n > 1").drop("n"))
    members = with_component(vector_buckets, clusters, "home", "vec_id").join(
        vectors, "vec_id"
    )
    cluster_keys = ["component", "dims"]
    members = scratch.store(
        _with_unit_vector(members).select("vec_id", "copies", "unit", *cluster_keys)
    )

    coordinates = members.selectExpr(*cluster_keys, "posexplode(unit) AS (axis, x)")
    sums = aggregate(coordinates, [*cluster_keys, "axis"], x="sum(x)")
    centroids = aggregate(
        sums, cluster_keys, embedding="sort_array(collect_list(struct(axis, x))).x"
    )
    centroids = scratch.store(
        _with_unit_vector(centroids).selectExpr(*cluster_keys, "unit AS centre")
    )
    min_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN
    clique_members = salted_join(members, centroids, cluster_keys, "vec_id").where(
        _dot("unit", "centre") >= min_cosine
    )
    clique_members = scratch.store(clique_members.drop("unit", "centre"))
    cliques = aggregate(
        clique_members, cluster_keys, clique="min(vec_id)", clique_size="sum(copies)"
    )
    return salted_join(clique_members, cliques, cluster_keys, "vec_id").select(
        "vec_id", "clique", "clique_size"
    )


def _dot(left: Column | str, right: Column | str) -> Column:
    return total(zip_with(left, right, lambda a, b: a * b))


def _with_unit_vector(df: DataFrame) -> DataFrame:
    """Add ``unit``, the L2-normalized ``embedding``. Scaling first keeps the squares in range."""

    def divide(vector: Column | str, divisor: Column) -> Column:
        return let(
            divisor,
            lambda denom: transform(vector, lambda value: try_divide(value, denom)),
        )

    max_abs = greatest(array_max("embedding"), -array_min("embedding")).cast("double")
    scaled = divide("embedding", max_abs)
    return df.withColumn(
        "unit", let(scaled, lambda vec: divide(vec, sqrt(_dot(vec, vec))))
    )
