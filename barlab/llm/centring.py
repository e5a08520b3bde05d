"""Centring of unit vectors before sign-based locality-sensitive hashing (LSH).

Many embedding models are anisotropic: all their vectors lie in a narrow cone. Most sign bits then
agree, and a few LSH buckets hold nearly all vectors. Subtracting the mean spreads the vectors
evenly again.

However, centring widens the angle between two similar vectors, increasingly so the closer they are
to the mean. The number of bands is therefore chosen for a minimum distance from the mean, which
covers every pair with at least one vector beyond that radius. The few vectors inside the radius
(the core) are also bucketed by their uncentred sign bits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barlab.llm.tasks import Output, map_batches
from barlab.llm.words import rebatch_by_size
from barlab.operators.frames import aggregate

CHUNK_COMPONENTS = 250_000

# Sum components as fixed-point integers so that the mean does not depend on summation order.
_FIXED_POINT_SCALE = 1 << 20
_RINGS_PER_UNIT = 256
# Very few pairs outside the core approach the worst-case position, so the worst case may have this
# many times the miss rate that the target recall allows.
_WORST_CASE_MISSES = 10


@dataclass(frozen=True)
class Centring:
    """The ``centre`` for vectors of its dimension, core ``radius`` and band count outside it."""

    centre: np.ndarray
    radius: float
    n_bands: int


def required_bands(angle: float, bits: int, recall: float) -> int:
    """Return the LSH bands needed for a pair at ``angle`` to collide with the given ``recall``."""
    return math.ceil(math.log1p(-recall) / math.log1p(-((1 - angle / math.pi) ** bits)))


def choose_centring(
    vectors: DataFrame, threshold: float, bits: int, recall: float
) -> Centring | None:
    """Return the centring that yields the fewest candidate pairs, or None to hash uncentred.

    ``vectors`` must hold valid ``embedding`` values. Only vectors of the most common dimension are
    centred. Two fixed-size aggregates over all of them give their mean and a histogram of their
    distances from it.
    """
    dim_counts = aggregate(
        vectors.selectExpr("size(embedding) AS dims"), ["dims"], n="count(*)"
    )
    n_vectors, dims = dim_counts.selectExpr("max(struct(n, dims))").first()[0] or (0, 0)
    if not n_vectors:
        return None
    embeddings = vectors.select("embedding").where(f"size(embedding) = {dims}")
    centre = (
        _sum_over_unit_vectors(
            embeddings,
            lambda unit_vectors: np.rint(_FIXED_POINT_SCALE * unit_vectors).sum(axis=0),
        )
        / _FIXED_POINT_SCALE
        / n_vectors
    )

    def estimate_uncentred_cost(cosine: float) -> float:
        """Return the expected number of uncentred band collisions for a pair at this cosine."""
        bit_match_prob = 1 - math.acos(min(cosine, 1)) / math.pi
        return required_bands(math.acos(threshold), bits, recall) * bit_match_prob**bits

    best = None
    min_cost = estimate_uncentred_cost(centre @ centre)
    if min_cost < 2 * estimate_uncentred_cost(0):
        return None

    def count_by_distance(unit_vectors: np.ndarray) -> np.ndarray:
        bins = _RINGS_PER_UNIT * np.linalg.norm(unit_vectors - centre, axis=1)
        return np.bincount(bins.astype(np.int64), minlength=2 * _RINGS_PER_UNIT + 1)

    fractions = _sum_over_unit_vectors(embeddings, count_by_distance) / n_vectors
    chord = math.sqrt(2 - 2 * threshold)
    radii = (np.arange(len(fractions)) + 1) / _RINGS_PER_UNIT
    core_fractions = np.cumsum(fractions)
    core_cosines = 1 - np.cumsum(fractions * radii**2) / np.maximum(
        core_fractions, 1 / n_vectors
    )
    for bin_idx in np.flatnonzero((radii > chord) & (radii <= 1)):
        n_bands = required_bands(
            math.asin(chord / radii[bin_idx]), bits, recall**_WORST_CASE_MISSES
        )
        cost = n_bands / 2**bits + core_fractions[
            bin_idx
        ] ** 2 * estimate_uncentred_cost(core_cosines[bin_idx])
        if cost < min_cost:
            best = Centring(centre, radii[bin_idx], n_bands)
            min_cost = cost
    return best


def as_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast vectors to float64 and scale by exact powers of two so that squaring cannot overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _sum_over_unit_vectors(
    vectors: DataFrame, chunk_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``chunk_fn`` to each chunk of unit vectors and sum the integer-valued results."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Output]:
        chunks = rebatch_by_size(batches, CHUNK_COMPONENTS, "embedding")
        sums = np.ravel(
            sum(
                chunk_fn(l2_normalize(as_matrix(chunk["embedding"])))
                for chunk in chunks
            )
        )
        yield {"place": np.arange(len(sums)), "total": sums.astype(np.int64)}

    partial_sums = map_batches(vectors, sum_partition, "place long, total long")
    sums = aggregate(partial_sums, ["place"], total="sum(total)").toArrow()
    return sums.sort_by("place")["total"].to_numpy()
