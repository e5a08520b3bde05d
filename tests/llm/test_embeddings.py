import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barlab.llm import embeddings, joins, queries
from barlab.llm.centring import Centring, choose_centring
from barlab.llm.embeddings import Codec, CosineSearchConfig
from tests.llm.texts import to_multiset, find_connected_components

SCHEMA = "vec_id long, embedding array<double>"


def make_vectors_at_cosine(vectors, cosine, rng):
    """Return a random unit vector at exactly the given cosine similarity to each input vector."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def sample_cone_vectors(n_vectors, mean_cosine, rng, dims=64):
    """Sample vectors around one axis with pairwise cosine similarity close to `mean_cosine`."""
    noise = rng.standard_normal((n_vectors, dims)) * math.sqrt((1 - mean_cosine) / dims)
    return math.sqrt(mean_cosine / dims) + noise


def reference_duplicate_groups(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return {
        (i, int(adjacency[i].sum()), root, i == root): 1 for i, root in roots.items()
    }


def test_links_and_groups_match_brute_force(frame, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 32))
    cluster = make_vectors_at_cosine(np.repeat(centres[:1], 150, axis=0), 0.975, rng)
    above_threshold = make_vectors_at_cosine(centres, 0.9501, rng)
    below_threshold = make_vectors_at_cosine(centres, 0.9499, rng)
    vectors = np.vstack(
        [
            centres,
            cluster,
            above_threshold,
            below_threshold,
            cluster[:20],
            cluster[:1],
            3 * centres[5:8],
        ]
    )
    expected = reference_duplicate_groups(vectors)

    rows = list(enumerate(vectors.tolist()))
    degenerate_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [1.0],
    ]
    edge_case_rows = [
        *enumerate(degenerate_vectors, 900),
        (910, [1e300, 1e300]),
        (911, [1e-300, 1e-300]),
    ]
    expected |= {(i, 0, i, True): 1 for i in range(900, 908)}
    expected |= {(910, 1, 910, True): 1, (911, 1, 910, False): 1}
    vectors_df = frame(SCHEMA, [*rows, *edge_case_rows, rows[0], (None, rows[0][1])])
    config = CosineSearchConfig(recall=1 - 1e-8, bucket_rows=32, tile_rows=64)
    assert (
        to_multiset(embeddings.near_duplicate_vectors(vectors_df, config)) == expected
    )


def test_dense_clusters_are_counted_without_exact_comparison(frame, monkeypatch):
    find_candidates = embeddings._suspects
    candidate_counts = []

    def count_candidates(*args):
        candidate_counts.append((candidates_df := find_candidates(*args)).count())
        return candidates_df

    monkeypatch.setattr(embeddings, "_suspects", count_candidates)
    rng = np.random.default_rng(11)
    centres = np.repeat(rng.standard_normal((2, 32)), 800, axis=0)
    vectors = np.vstack(
        [make_vectors_at_cosine(centres, 0.995, rng), rng.standard_normal((400, 32))]
    )
    vectors = np.vstack(
        [vectors, vectors[:5], make_vectors_at_cosine(centres[:1], 0.955, rng)]
    )
    vectors_df = frame(SCHEMA, enumerate(vectors.tolist()))
    config = CosineSearchConfig(recall=1 - 1e-8, bucket_rows=16, tile_rows=100)
    assert to_multiset(
        embeddings.near_duplicate_vectors(vectors_df, config)
    ) == reference_duplicate_groups(vectors)
    # Only one cluster needs exact comparison, because of the single vector on its boundary.
    assert candidate_counts[0] < 1_000


def test_near_duplicate_query_finds_links_in_anisotropic_vectors_with_dense_core(
    spark, tmp_path, monkeypatch
):
    centrings = []
    monkeypatch.setattr(
        embeddings,
        "choose_centring",
        lambda *args: centrings.append(choose_centring(*args)) or centrings[0],
    )
    rng = np.random.default_rng(12)
    vectors = np.vstack(
        [sample_cone_vectors(30, 0.94, rng), sample_cone_vectors(4_000, 0.7, rng)]
    )
    vectors = np.vstack(
        [vectors, make_vectors_at_cosine(vectors[:300], 0.96, rng), vectors[:5]]
    )
    table = pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert to_multiset(
        queries.near_duplicate_embeddings(spark, str(tmp_path))
    ) == reference_duplicate_groups(vectors)
    assert 0.4 < centrings[0].radius < 0.6


def test_centring_reduces_collisions_and_preserves_recall_for_anisotropic_vectors(
    spark,
):
    def mean_collisions_per_pair(codec, vectors):
        bucket_lists = codec.encode(vectors)["buckets"].to_pylist()
        bucket_sizes = Counter(
            bucket_key for buckets in bucket_lists for bucket_key in enumerate(buckets)
        )
        return sum(math.comb(n, 2) for n in bucket_sizes.values()) / math.comb(
            len(vectors), 2
        )

    rng = np.random.default_rng(13)
    config = CosineSearchConfig()
    cone_vectors, (n_bands, bits) = sample_cone_vectors(3_000, 0.7, rng), config.bands(
        10**6
    )
    vectors_df = spark.createDataFrame(pa.table({"embedding": list(cone_vectors)}))
    centring = choose_centring(vectors_df, config.threshold, bits, config.recall)
    baseline_codec = Codec(config, n_bands, bits)
    centred_codec = Codec(config, n_bands, bits, centring)
    assert mean_collisions_per_pair(baseline_codec, cone_vectors) > 0.5
    assert mean_collisions_per_pair(
        centred_codec, cone_vectors
    ) < 7 * mean_collisions_per_pair(baseline_codec, sample_cone_vectors(3_000, 0, rng))
    neighbours = make_vectors_at_cosine(cone_vectors, 0.95, rng)
    paired_buckets = (
        centred_codec.encode(vectors)["buckets"].to_pylist()
        for vectors in (cone_vectors, neighbours)
    )
    assert (
        np.mean([any(map(int.__eq__, *pair)) for pair in zip(*paired_buckets)]) >= 0.99
    )


@pytest.mark.parametrize("dims, mean_cosine", [(8, 0), (64, 0), (300, 0), (64, 0.7)])
def test_cosine_estimates_are_unbiased_with_calibrated_standard_deviations(
    dims, mean_cosine
):
    centring = Centring(np.full(dims, math.sqrt(mean_cosine / dims)), 0, 1)
    rng = np.random.default_rng(6)
    codec = Codec(CosineSearchConfig(), 1, 1, centring)
    left = sample_cone_vectors(1_500, mean_cosine, rng, dims)
    encoded = pa.record_batch(
        codec.encode(np.vstack([left, make_vectors_at_cosine(left, 0.95, rng)]))
    )
    pair_indices = np.split(np.arange(3_000), 2)
    estimates, std_devs = map(
        np.diagonal, codec.estimate(codec.decode(encoded, dims), *pair_indices)
    )
    z_scores = (estimates - 0.95) / std_devs
    assert abs(z_scores.mean()) < 0.15
    assert 0.85 < z_scores.std() < 1.15
    assert z_scores.min() > -codec.search.sigmas


def test_upper_bound_prunes_nearly_all_unrelated_pairs():
    codec = Codec(CosineSearchConfig(), 1, 1)
    encoded = pa.record_batch(
        codec.encode(np.random.default_rng(7).standard_normal((1_000, 64)))
    )
    estimates, std_devs = codec.estimate(
        codec.decode(encoded, 64), *np.split(np.arange(1_000), 2)
    )
    assert (estimates + codec.search.sigmas * std_devs >= 0.95).mean() < 1e-4


@pytest.mark.parametrize("n_vectors", [1_000, 10**6, 10**10])
def test_recall_at_threshold_holds_across_table_sizes(n_vectors):
    rng = np.random.default_rng(8)
    config = CosineSearchConfig()
    codec = Codec(config, *config.bands(n_vectors))
    left = rng.standard_normal((2_000, 64))
    left_buckets, right_buckets = (
        np.array(codec.encode(vectors)["buckets"].to_pylist())
        for vectors in (left, make_vectors_at_cosine(left, 0.95, rng))
    )
    assert (left_buckets == right_buckets).any(axis=1).mean() > 0.985


def test_empty_input_returns_empty_result(frame):
    assert embeddings.near_duplicate_vectors(frame(SCHEMA, [])).count() == 0
