"""Product quantization at one byte per subvector, searching codebooks by Orchard's method (1991).

Each vector is split into subvectors, and each subvector is replaced by the index of the nearest
centroid in its codebook. Codebooks are trained with Lloyd's algorithm (k-means): in each iteration,
tasks assign their subvectors and emit one partial sum per centroid, so vectors are never shuffled.
Only the fixed-size codebooks are collected or broadcast. All arithmetic uses exact integers, so
results do not depend on the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, lit

from barlab.llm.tasks import Output, map_batches
from barlab.llm.words import rebatch_by_size
from barlab.operators.frames import aggregate

_CHUNK_COMPONENTS = 1 << 19
_MAX_MAGNITUDE = 2.0**62


@dataclass(frozen=True)
class QuantizationConfig:
    """Product quantization settings.

    Each component ``x`` is converted to the integer ``floor(scale * x)``, clipped to +/-2^62.
    """

    parts: int = 4
    entries: int = 256
    rounds: int = 4
    scale: int = 1024

    def __post_init__(self) -> None:
        if (
            min(self.parts, self.entries, self.scale) < 1
            or self.entries > 256
            or self.rounds < 0
        ):
            raise ValueError(
                "sizes must be positive, and an entry's number must fit in a byte"
            )


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids for vectors of ``dims`` components.

    ``entries`` is indexed by (subspace, centroid, component).
    """

    entries: np.ndarray
    dims: int
    scale: int

    def parts_of(self, vectors: pa.Array) -> np.ndarray:
        """Return zero-padded integer subvectors, indexed by (subspace, vector, component)."""
        n_subspaces, _, sub_dims = self.entries.shape
        values = (
            vectors.flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(vectors), self.dims)
        )
        bound = _MAX_MAGNITUDE / self.scale
        padded = np.zeros((len(vectors), n_subspaces * sub_dims), np.int64)
        padded[:, : self.dims] = np.floor(values.clip(-bound, bound) * self.scale)
        return padded.reshape(len(vectors), n_subspaces, sub_dims).swapaxes(0, 1)


class OrchardSearch:
    """Nearest-centroid search using a distance-sorted neighbour list for each centroid.

    By the triangle inequality, a centroid more than twice as far from the current best as the point
    is cannot be nearer to the point, so the best centroid's list is scanned only up to that bound.
    When a better centroid is found, the scan restarts on its list. Visited centroids are tracked to
    avoid computing a distance twice.
    """

    def __init__(self, entries: np.ndarray) -> None:
        self._entries = _cast_to_safe_int(entries)
        pairwise_distances = np.array(
            [_squared_norms(self._entries - centroid) for centroid in self._entries]
        )
        neighbours = np.argsort(pairwise_distances, axis=1, kind="stable")
        # Flatten the lists so that a single offset identifies both a list and a position in it.
        self._neighbours = neighbours.ravel()
        self._gaps = np.sort(pairwise_distances, axis=1).ravel()
        self.n_measured = 0

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index and squared distance.

        Ties go to the lowest index. The search is vectorized, with each point scanning its own list.
        """
        n_centroids = len(self._entries)
        points = _cast_to_safe_int(points)
        best, offsets = np.zeros((2, len(points)), np.int64)
        distances = _squared_norms(points - self._entries[0])
        active = np.arange(len(points))
        unvisited = np.tile(np.arange(n_centroids) > 0, len(points))
        while len(active):
            candidates = self._neighbours.take(offsets)
            pair_ids = active * n_centroids + candidates
            pending = np.flatnonzero(unvisited.take(pair_ids))
            unvisited[pair_ids] = False
            point_ids = active.take(pending)
            candidates = candidates.take(pending)
            self.n_measured += len(point_ids)
            new_distances = _squared_norms(
                points.take(point_ids, axis=0) - self._entries.take(candidates, axis=0)
            )
            thresholds = distances.take(point_ids) + (candidates < best.take(point_ids))
            improved = np.flatnonzero(new_distances < thresholds)
            best[point_ids[improved]], distances[point_ids[improved]] = (
                candidates[improved],
                new_distances[improved],
            )
            offsets += 1
            offsets[pending[improved]] = candidates[improved] * n_centroids
            # The bound is inclusive: a centroid exactly on it can tie and may have a lower index.
            in_bounds = self._gaps.take(offsets, mode="clip") <= 4 * distances.take(
                active
            )
            in_bounds &= offsets < (best.take(active) + 1) * n_centroids
            active = active[in_bounds]
            offsets = offsets[in_bounds]
        return best, distances


def fit_codebooks(
    df: DataFrame, settings: QuantizationConfig = QuantizationConfig()
) -> Codebooks:
    """Train on every valid ``embedding``, initializing from those with the smallest ``vec_id``.

    Each iteration moves a centroid to the floored mean of its assigned subvectors; a centroid with
    no assignments is unchanged. A vector is valid if all its components are finite and it has the
    most common length among such vectors (the larger on a tie). Duplicate rows each count. For
    initialization, ties on id are broken by the smaller vector, and null ids sort last. With fewer
    vectors than ``entries`` the codebooks shrink to match, and empty input gives empty codebooks.
    Other columns are ignored.
    """
    dim_counts = aggregate(
        _filter_finite(df).selectExpr("size(embedding) AS dims"), ["dims"], n="count(*)"
    )
    dims = dim_counts.selectExpr("coalesce(max(struct(n, dims)).dims, 0)").first()[0]
    shape = settings.parts, 0, math.ceil(dims / settings.parts)
    codebooks = Codebooks(np.zeros(shape, np.int64), dims, settings.scale)
    valid_df = _filter_by_dims(df, dims)
    seeds = valid_df.select("vec_id", "embedding").orderBy(
        asc_nulls_last("vec_id"), "embedding"
    )
    seeds = seeds.limit(settings.entries).toArrow()
    if not len(seeds):
        return codebooks
    codebooks = replace(
        codebooks, entries=codebooks.parts_of(seeds["embedding"].combine_chunks())
    )
    for _ in range(settings.rounds):
        codebooks = _update_centroids(valid_df.select("embedding"), codebooks)
    return codebooks


def encode(df: DataFrame, codebooks: Codebooks, *passthrough_cols: str) -> DataFrame:
    """Return ``vec_id``, ``code`` (one byte per subvector), ``error`` and any ``passthrough_cols``.

    ``error`` is the squared quantization error in integer units, or null if it overflows a long.
    Rows without a valid vector are dropped. Ids may be null or duplicated, other columns are
    ignored, and empty input or empty codebooks give empty output.
    """
    valid_df = _filter_by_dims(df, codebooks.dims).where(
        lit(codebooks.entries.shape[1] > 0)
    )
    valid_df = valid_df.select("vec_id", *passthrough_cols, "embedding")
    codebooks_bc = df.sparkSession.sparkContext.broadcast(vars(codebooks))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Output]:
        for batch, _, centroid_ids, distances in _assign_to_centroids(
            batches, Codebooks(**codebooks_bc.value)
        ):
            errors = distances.astype(object).sum(axis=0)
            yield dict(zip(batch.column_names, batch.columns)) | {
                "code": [code.tobytes() for code in centroid_ids.T.astype(np.uint8)],
                "error": [error if error < 2**63 else None for error in errors],
            }

    id_field, *passthrough_fields, _ = (
        f"`{name}` {dtype}" for name, dtype in valid_df.dtypes
    )
    return map_batches(
        valid_df,
        encode_batches,
        ", ".join([id_field, "code binary, error long", *passthrough_fields]),
    )


def decode(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Return ``vec_id`` and the ``embedding`` reconstructed from each non-null ``code``.

    Half a unit is added to each component to correct the average bias from rounding down.
    """
    centroids = (codebooks.entries + 0.5) / codebooks.scale
    dims = codebooks.dims
    centroids_bc = codes.sparkSession.sparkContext.broadcast(centroids)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Output]:
        subspaces = np.arange(len(centroids_bc.value))
        for batch in batches:
            centroid_ids = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8)
            vectors = centroids_bc.value[
                subspaces, centroid_ids.reshape(len(batch), len(subspaces))
            ]
            yield {
                "vec_id": batch["vec_id"],
                "embedding": [vector.ravel()[:dims] for vector in vectors],
            }

    valid_df = codes.where("code IS NOT NULL").select("vec_id", "code")
    return map_batches(
        valid_df,
        decode_batches,
        f"vec_id {valid_df.dtypes[0][1]}, embedding array<double>",
    )


def _filter_finite(df: DataFrame) -> DataFrame:
    return df.where("forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))")


def _filter_by_dims(df: DataFrame, dims: int) -> DataFrame:
    return _filter_finite(df).where(f"size(embedding) = {dims}")


def _cast_to_safe_int(vectors: np.ndarray) -> np.ndarray:
    """Cast vectors to the narrowest integer type that holds four times any squared distance."""
    upper_bound = 16 * int(np.abs(vectors).max(initial=0)) ** 2 * vectors.shape[1]
    dtype = next(
        (
            int_type
            for int_type in (np.int32, np.int64)
            if upper_bound < np.iinfo(int_type).max
        ),
        object,
    )
    return np.ascontiguousarray(vectors, dtype)


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", differences, differences)


def _assign_to_centroids(
    batches: Iterator[pa.RecordBatch], codebooks: Codebooks
) -> Iterator[tuple]:
    """Yield each batch with its subvectors, nearest centroid indices and squared distances.

    The arrays are indexed by subspace, then by vector.
    """
    searchers = []
    for batch in rebatch_by_size(batches, _CHUNK_COMPONENTS, "embedding"):
        searchers = searchers or list(map(OrchardSearch, codebooks.entries))
        subvectors = codebooks.parts_of(batch["embedding"])
        assignments = [
            searcher.nearest(points) for searcher, points in zip(searchers, subvectors)
        ]
        yield batch, subvectors, *map(np.array, zip(*assignments))


def _update_centroids(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one iteration of Lloyd's algorithm. A ``cell`` is one component of one centroid."""
    codebooks_bc = vectors.sparkSession.sparkContext.broadcast(vars(codebooks))
    shape = codebooks.entries.shape

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Output]:
        totals = np.zeros(shape, object)
        counts = np.zeros(shape, np.int64)
        for _, subvectors, centroid_ids, _ in _assign_to_centroids(
            batches, Codebooks(**codebooks_bc.value)
        ):
            for subspace, (points, nearest) in enumerate(
                zip(map(_cast_to_safe_int, subvectors), centroid_ids)
            ):
                points = points.astype(np.result_type(points, np.int64))
                np.add.at(sums := np.zeros(shape[1:], points.dtype), nearest, points)
                totals[subspace] += sums.astype(object)
                counts[subspace] += np.bincount(nearest, minlength=shape[1])[:, None]
        cells = np.flatnonzero(counts)
        yield {
            "cell": cells,
            "total": totals.ravel()[cells].tolist(),
            "n": counts.ravel()[cells],
        }

    partial_sums = map_batches(
        vectors, compute_partial_sums, "cell long, total decimal(38, 0), n long"
    )
    sums = aggregate(partial_sums, ["cell"], total="sum(total)", n="sum(n)")
    means = sums.selectExpr("cell", "(total - pmod(total, n)) DIV n AS mean").toArrow()
    codebooks_bc.destroy()
    centroids = codebooks.entries.copy()
    centroids.put(means["cell"].to_numpy(), means["mean"].to_numpy())
    return replace(codebooks, entries=centroids)
