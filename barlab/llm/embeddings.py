"""Near-duplicate embedding search using binary quantization with error bounds (Gao and Long, 2024).

Each unit vector is encoded by the direction of its residual from a common centre (see
``centring``). The direction is randomly rotated and quantized to sign bits. Dividing the signs by a
stored correction factor, the cosine between code and direction, gives an unbiased estimate of the
direction. The error norm is also stored, along with the distance from the centre, which is needed
to recover the inner product of the unit vectors. Each vector gets two codes from independent
rotations, so the first code of one vector and the second of another give an unbiased estimate of
their inner product with known variance.

Candidate pairs come from LSH banding on the code bits, which shuffles codes instead of full
vectors. A pair is verified exactly if the upper confidence bound of its estimate reaches the
threshold, and full vectors are fetched only for those pairs. Tasks return link counts and a
spanning forest, never the pairs themselves. Pairwise comparisons within a dense cluster are skipped
entirely (see ``cliques``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barlab.llm.arrays import lengths_to_offsets
from barlab.llm.centring import (
    CHUNK_COMPONENTS,
    Centring,
    as_matrix,
    required_bands,
    choose_centring,
    l2_normalize,
    rescale_vectors,
)
from barlab.llm.cliques import find_cliques
from barlab.llm.components import connected_components, local_connected_components
from barlab.llm.joins import (
    with_duplicate_groups,
    replicate_to_tiles,
    salted_join,
    broadcast_or_salted_join,
)
from barlab.llm.scratch import ScratchSpace
from barlab.llm.tasks import Output, map_batches, map_groups
from barlab.llm.words import rebatch_by_size
from barlab.operators.frames import aggregate, with_expr_columns

_BUCKET_KEYS = ["dims", "band", "bucket"]
# Most buckets are small, so tiles from several adjacent buckets are decoded in one batch.
_BUCKETS_PER_BATCH = 16
_TASK_KEYS = ["dims", "band", "range", "low_block", "high_block"]
_TILE_SCHEMA = (
    "dims int, band int, bucket long, range long, low_block long, high_block long"
)
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class CosineSearchConfig:
    """Similarity threshold and sizing parameters for near-duplicate search.

    ``recall`` is the probability that a pair exactly at ``threshold`` collides in at least one
    band; more similar pairs collide more often. With centring, the worst-case miss rate is ten
    times as high. Band width and count grow with the table to keep about ``bucket_rows`` vectors
    per bucket at roughly constant recall. The upper confidence bound is ``sigmas`` standard
    deviations above the estimate. ``tile_rows`` controls task size and does not affect results.
    """

    threshold: float = 0.95
    recall: float = 0.999
    sigmas: float = 5.0
    min_code_bits: int = 256
    bucket_rows: int = 128
    tile_rows: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")

    def bands(self, n_vectors: int) -> tuple[int, int]:
        """Return the band count and bits per band for ``n_vectors`` distinct vectors."""
        bits = max(1, math.ceil(math.log2(max(n_vectors, 1) / self.bucket_rows)))
        return required_bands(math.acos(self.threshold), bits, self.recall), bits


def near_duplicate_vectors(
    rows: DataFrame, config: CosineSearchConfig = CosineSearchConfig()
) -> DataFrame:
    """Link and cluster vectors whose double-precision cosine similarity reaches the threshold.

    ``rows`` must contain ``vec_id`` and ``embedding``. Returns one row per id with ``n_links`` (the
    number of other directly linked vectors), ``component_id`` (the smallest id in the connected
    component) and ``kept`` (whether the row has that id). Exact duplicates are searched once and
    always linked.

    Vectors that are null, empty or all zeros, or contain a null, NaN or infinity, are invalid and
    have no links. Vectors of different dimensions are never linked. Rows are deduplicated by id,
    keeping the valid vector with the smallest digest. Rows with a null id are dropped, other
    columns are ignored, and empty input produces empty output.
    """
    scratch = ScratchSpace(rows.sparkSession, "near-duplicate-vectors")
    is_valid = """forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
        AND exists(embedding, x -> x != 0)"""
    vectors = scratch.store(
        rows.where("vec_id IS NOT NULL").selectExpr(
            "bigint(vec_id) AS vec_id",
            "embedding",
            f"if({is_valid}, unhex(sha2(string(embedding), 256)), NULL) AS digest",
        )
    )
    members = aggregate(vectors, ["vec_id"], digest="min(digest)")
    members = scratch.store(with_duplicate_groups(members, "vec_id"))
    representatives = members.where("vec_id = original").drop("original")
    distinct = vectors.dropDuplicates(["vec_id", "digest"]).join(
        representatives, ["vec_id", "digest"]
    )
    distinct = scratch.store(distinct.drop("digest"))
    scratch.discard(vectors)
    n_bands, bits = config.bands(distinct.count())
    centring = choose_centring(distinct, config.threshold, bits, config.recall)
    codec = Codec(config, n_bands, bits, centring)
    coded = scratch.store(_with_codes(distinct, codec))
    scratch.discard(distinct)

    bucket_sizes = aggregate(_build_postings(coded), _BUCKET_KEYS, n_rows="count(*)")
    overfull = scratch.store(bucket_sizes.where(f"n_rows > {config.tile_rows}"))
    if not overfull.isEmpty():
        coded = scratch.store(_with_cliques(coded, config, scratch))

    candidates = scratch.store(_suspects(coded, overfull, codec, scratch))
    tiles = candidates.join(coded.drop("dims", "buckets"), "vec_id")
    verified_links = map_groups(
        tiles, _TASK_KEYS, codec.link, "vec_id long, links long, root long"
    )
    clique_links = coded.selectExpr(
        "vec_id", "clique_size - copies AS links", "clique AS root"
    )
    all_links = scratch.store(verified_links.union(clique_links.where("links > 0")))
    scratch.keep_only(members, all_links)

    components = connected_components(all_links.select("vec_id", "root")).toDF(
        "vec_id", "component"
    )
    linked = aggregate(all_links, ["vec_id"], links="sum(links)").join(
        components, "vec_id", "left"
    )
    joined = salted_join(
        members, linked.withColumnRenamed("vec_id", "original"), ["original"], "vec_id"
    )
    return joined.selectExpr(
        "vec_id",
        "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(component, original, vec_id) AS component_id",
        "coalesce(component, original, vec_id) = vec_id AS kept",
    )


@dataclass(frozen=True)
class DecodedVectors:
    """Unbiased direction estimates and squared errors by (code, row); centre distances by row."""

    vectors: np.ndarray
    squared_errors: np.ndarray
    distances: np.ndarray


@dataclass(frozen=True)
class Codec:
    """Binary quantizer whose rotations and LSH bands are seeded to be identical in every task.

    ``n_bands`` is the band count for uncentred codes. With centring, the uncentred bands of core
    vectors (those near the centre) are numbered after the centred bands.
    """

    search: CosineSearchConfig
    n_bands: int
    band_bits: int
    centring: Centring | None = None
    _drawn: dict = field(default_factory=dict, compare=False, repr=False)

    def encode(self, vectors: np.ndarray) -> dict[str, pa.Array]:
        """Encode vectors of equal dimension as binary codes, decoding metadata and ``buckets``."""
        normalized = l2_normalize(vectors)
        dims = vectors.shape[1]
        centring, (rotations, _) = self._centring(dims), self._draw(dims)
        distances = np.linalg.norm(normalized - centring.centre, axis=1)
        directions = l2_normalize(
            np.where(distances[:, None] > 0, normalized - centring.centre, normalized)
        )
        rotated = directions @ rotations.mT
        signs = np.where(rotated > 0, 1.0, -1.0) / math.sqrt(rotations.shape[1])
        factors = (signs * rotated).sum(axis=2)
        errors = np.linalg.norm(
            signs @ rotations / factors[..., None] - directions, axis=2
        )

        bits = np.hstack(rotated > 0)
        in_core = distances < centring.radius
        core_bits = np.zeros_like(bits)
        core_bits[in_core] = np.hstack(normalized[in_core] @ rotations.mT > 0)
        core_buckets = self._buckets(core_bits, dims, self.n_bands)
        buckets = np.hstack([self._buckets(bits, dims, centring.n_bands), core_buckets])
        n_postings = centring.n_bands + in_core * self.n_bands
        postings = buckets[np.arange(buckets.shape[1]) < n_postings[:, None]]
        return {
            "code": _pack_bits(bits),
            "factors": _to_list_array(factors.T.astype(np.float32)),
            "errors": _to_list_array(errors.T.astype(np.float32)),
            "distance": pa.array(distances.astype(np.float32)),
            "core_code": pc.if_else(in_core, _pack_bits(core_bits), None),
            "buckets": pa.ListArray.from_arrays(
                lengths_to_offsets(n_postings), postings
            ),
        }

    def decode(self, rows: pa.RecordBatch, dims: int) -> DecodedVectors:
        """Reconstruct approximate directions from the rows' codes and correction factors."""
        rotations, _ = self._draw(dims)
        bits = _bits(rows["code"])
        width = rotations.shape[1]
        signs = bits.reshape(len(rows), 2, width).swapaxes(0, 1) * np.float32(2) - 1
        factors = as_matrix(rows["factors"]).T[..., None] * math.sqrt(width)
        vectors = signs @ rotations.astype(np.float32) / factors
        return DecodedVectors(
            vectors, as_matrix(rows["errors"]).T ** 2, rows["distance"].to_numpy()
        )

    def estimate(
        self, decoded: DecodedVectors, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's estimated cosine and its maximum standard deviation for a true match.

        By the law of cosines, the similarity is linear in the cosine between the two directions.
        Quantization error is orthogonal to the encoded direction and otherwise isotropic.
        """
        left_dist = decoded.distances[left]
        right_dist = decoded.distances[right]
        base = 1 - np.add.outer(left_dist**2, right_dist**2) / 2
        scale = np.outer(left_dist, right_dist)
        orthogonal_sq = np.maximum(
            scale**2 - np.maximum(self.search.threshold - base, 0) ** 2, 0
        )
        squared_errors = (
            decoded.squared_errors[0, left],
            decoded.squared_errors[1, right],
        )
        variance = orthogonal_sq * np.add.outer(
            *squared_errors
        ) + scale**2 * np.outer(*squared_errors)
        stddevs = np.sqrt(variance / max(decoded.vectors.shape[2] - 1, 1))
        return (
            base + scale * (decoded.vectors[0, left] @ decoded.vectors[1, right].T),
            stddevs,
        )

    def screen(self, tiles: pa.RecordBatch) -> Output:
        """Filter tiles to the rows in candidate pairs that need exact verification."""
        is_candidate = np.zeros(len(tiles), bool)
        for left, right, pair_mask in self._doubtful_pairs(tiles):
            is_candidate[left[pair_mask.any(axis=1)]] = is_candidate[
                right[pair_mask.any(axis=0)]
            ] = True
        candidates = tiles.filter(is_candidate)
        return dict(zip(candidates.column_names, candidates.columns))

    def link(self, tiles: pa.RecordBatch) -> Output:
        """Verify candidates and return each linked row's in-tile link count and local ``root``."""
        ids = tiles["vec_id"].to_numpy()
        copies = tiles["copies"].to_numpy()
        vectors = rescale_vectors(as_matrix(tiles["embedding"]))
        squared_norms = (vectors**2).sum(axis=1)
        links = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for left, right, pair_mask in self._doubtful_pairs(tiles):
            norms = np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
            linked = pair_mask & (
                vectors[left] @ vectors[right].T / norms >= self.search.threshold
            )
            links[left] += linked @ copies[right]
            links[right] += copies[left] @ linked
            left_idx, right_idx = np.nonzero(linked)
            roots = np.minimum(
                roots,
                local_connected_components(len(ids), left[left_idx], right[right_idx]),
            )
        has_links = links > 0
        return {
            "vec_id": ids[has_links],
            "links": links[has_links],
            "root": ids[roots[has_links]],
        }

    def _doubtful_pairs(
        self, tiles: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the left and right row indices and the candidate pair mask for each tile.

        Candidates are pairs whose upper confidence bound reaches the threshold. A pair counts only
        in the first band where it collides, and pairs within a clique are skipped. Pairs of core
        vectors count only in the core bands.
        """
        dims, band, _, low, high = (tiles[name][0].as_py() for name in _TASK_KEYS)
        buckets, blocks, cliques = (
            tiles[name].to_numpy() for name in ("bucket", "block", "clique")
        )
        decoded = self.decode(tiles, dims)
        n_centred = self._centring(dims).n_bands
        in_core = tiles["core_code"].is_valid().to_numpy(zero_copy_only=False)
        if band < n_centred:
            bits, is_deferred = _bits(tiles["code"]), in_core
        else:
            bits, is_deferred, band = (
                _bits(tiles["core_code"]),
                ~in_core,
                band - n_centred,
            )
        for bucket in np.unique(buckets):
            left, right = (
                np.flatnonzero((buckets == bucket) & (blocks == b)) for b in (low, high)
            )
            estimates, stddevs = self.estimate(decoded, left, right)
            upper_bounds = (
                estimates + self.search.sigmas * stddevs + _ROUNDING_TOLERANCE
            )
            eligible = (np.less if low == high else np.not_equal).outer(
                cliques[left], cliques[right]
            )
            eligible &= ~np.outer(is_deferred[left], is_deferred[right])
            pair_mask = eligible & (upper_bounds >= self.search.threshold)
            rows = pair_mask.any(axis=1)
            columns = pair_mask.any(axis=0)
            left, right, pair_mask = (
                left[rows],
                right[columns],
                pair_mask[np.ix_(rows, columns)],
            )
            earlier_buckets = (
                self._buckets(bits[side], dims, band).T for side in (left, right)
            )
            for left_buckets, right_buckets in zip(*earlier_buckets):
                pair_mask &= left_buckets[:, None] != right_buckets
            if pair_mask.any():
                yield left, right, pair_mask

    def _centring(self, dims: int) -> Centring:
        if self.centring and len(self.centring.centre) == dims:
            return self.centring
        return Centring(np.zeros(dims), 0.0, self.n_bands)

    def _buckets(self, bits: np.ndarray, dims: int, n_bands: int) -> np.ndarray:
        _, bands = self._draw(dims)
        return bits[:, bands[:n_bands]] @ (1 << np.arange(self.band_bits))

    def _draw(self, dims: int) -> tuple[np.ndarray, np.ndarray]:
        """Sample and cache two uniform rotations for zero-padded vectors, plus band bit indices."""
        if dims not in self._drawn:
            rng = np.random.default_rng([self.search.seed, dims])
            width = 8 * math.ceil(max(dims, self.search.min_code_bits) / 8)
            q, r = np.linalg.qr(rng.standard_normal((2, width, dims)))
            rotations = q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None]
            n_bands = max(self.n_bands, self._centring(dims).n_bands)
            n_bits = n_bands * self.band_bits
            permutations = [
                rng.permutation(2 * width) for _ in range(math.ceil(n_bits / width / 2))
            ]
            self._drawn[dims] = rotations, np.concatenate(permutations)[
                :n_bits
            ].reshape(n_bands, -1)
        return self._drawn[dims]


def _with_codes(vectors: DataFrame, codec: Codec) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Output]:
        for batch in rebatch_by_size(batches, CHUNK_COMPONENTS, "embedding"):
            for dims in pc.unique(batch["dims"]):
                rows = batch.filter(pc.equal(batch["dims"], dims))
                codes = codec.encode(as_matrix(rows["embedding"]))
                yield dict(zip(rows.column_names, rows.columns)) | codes

    prepared = with_expr_columns(
        vectors, dims="size(embedding)", clique="vec_id", clique_size="copies"
    )
    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in prepared.dtypes)
    code_schema = """code binary, factors array<float>, errors array<float>, distance float,
        core_code binary, buckets array<long>"""
    return map_batches(prepared, encode_batches, f"{input_schema}, {code_schema}")


def _build_postings(
    coded: DataFrame, buckets: DataFrame | None = None, how: str = "inner"
) -> DataFrame:
    """Explode codes to one row per bucket, optionally joined to a materialized ``buckets`` table."""
    columns = (
        "vec_id",
        "clique",
        "dims",
        "code",
        "factors",
        "errors",
        "distance",
        "core_code",
    )
    postings = coded.selectExpr(*columns, "posexplode(buckets) AS (band, bucket)")
    return (
        postings
        if buckets is None
        else broadcast_or_salted_join(postings, buckets, _BUCKET_KEYS, "vec_id", how)
    )


def _with_cliques(
    coded: DataFrame, config: CosineSearchConfig, scratch: ScratchSpace
) -> DataFrame:
    """Assign cliques within dense clusters of vectors that collide in two adjacent bands."""
    cell_expr = "(bucket, band) -> xxhash64(dims, band, bucket, buckets[(band + 1) % size(buckets)])"
    cells = coded.selectExpr(
        "vec_id", f"explode(transform(buckets, {cell_expr})) AS cell"
    )
    cliques = find_cliques(
        cells, coded, config.threshold, config.tile_rows // 4, scratch
    )
    joined = coded.join(cliques.toDF("vec_id", "found", "found_size"), "vec_id", "left")
    return with_expr_columns(
        joined,
        clique="coalesce(found, clique)",
        clique_size="coalesce(found_size, clique_size)",
    ).drop("found", "found_size")


def _suspects(
    coded: DataFrame, overfull: DataFrame, codec: Codec, scratch: ScratchSpace
) -> DataFrame:
    """Return the ids of the candidate vectors to fetch for each tile.

    Oversized buckets are split into blocks, with vectors outside the largest clique first and that
    clique's vectors last. The clique's blocks are never compared with each other.
    """
    clique_sizes = aggregate(
        _build_postings(coded, overfull), [*_BUCKET_KEYS, "clique"], n="count(*)"
    )
    splits = aggregate(
        clique_sizes,
        _BUCKET_KEYS,
        largest="max(struct(n, clique)).clique",
        n_inner=f"ceil(max(n) / {codec.search.tile_rows})",
        n_outer=f"ceil((sum(n) - max(n)) / {codec.search.tile_rows})",
    )
    postings = with_expr_columns(
        _build_postings(coded, scratch.store(splits), "left").fillna(
            {"n_inner": 0, "n_outer": 1}
        ),
        block="""if(clique = largest, n_outer + pmod(xxhash64(vec_id), n_inner),
            pmod(xxhash64(vec_id), n_outer))""",
    )
    tiles = replicate_to_tiles(
        postings.where("n_outer > 0"), "n_outer + if(clique = largest, 0, n_inner)"
    )
    tiles = tiles.drop("largest", "n_inner", "n_outer")
    tiles = with_expr_columns(tiles, range=f"bucket DIV {_BUCKETS_PER_BATCH}")
    return map_groups(
        tiles, _TASK_KEYS, codec.screen, f"{_TILE_SCHEMA}, block long, vec_id long"
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _pack_bits(bits: np.ndarray) -> pa.Array:
    return pa.array([code.tobytes() for code in np.packbits(bits, axis=1)])


def _bits(codes: pa.Array) -> np.ndarray:
    packed = b"".join(codes.to_numpy(zero_copy_only=False))
    return np.unpackbits(np.frombuffer(packed, np.uint8)).reshape(len(codes), -1)
