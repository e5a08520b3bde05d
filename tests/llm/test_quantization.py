import math
from collections import Counter

import numpy as np
import pytest

from barlab.llm import quantization
from barlab.llm.quantization import OrchardSearch, QuantizationConfig
from tests.llm.texts import to_multiset

SCHEMA = "vec_id long, embedding array<double>"


def reference_nearest_centroids(centroids, points):
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_quantize(vectors, settings=QuantizationConfig(), kind=np.int64):
    """Compute codebooks, codes and errors by brute-force search. Vectors must be in ID order."""
    scaled = np.array(
        [[math.floor(settings.scale * x) for x in vector] for vector in vectors], kind
    )
    codebooks, codes, errors = [], [], 0
    for subvectors in np.split(scaled, settings.parts, axis=1):
        centroids = subvectors[: settings.entries].copy()
        for _ in range(settings.rounds):
            labels, _ = reference_nearest_centroids(centroids, subvectors)
            for label in set(labels):
                centroids[label] = subvectors[labels == label].sum(axis=0) // int(
                    sum(labels == label)
                )
        labels, distances = reference_nearest_centroids(centroids, subvectors)
        codebooks, codes, errors = (
            [*codebooks, centroids.tolist()],
            [*codes, labels],
            errors + distances,
        )
    return (
        codebooks,
        [bytes(code) for code in np.transpose(codes).tolist()],
        errors.tolist(),
    )


@pytest.mark.parametrize(
    "width, spread, n_entries", [(1, 9, 6), (2, 4, 60), (16, 500, 256), (3, 5, 1)]
)
def test_orchard_search_matches_brute_force_including_ties(width, spread, n_entries):
    rng = np.random.default_rng(width)
    centroids, points = (
        rng.integers(-spread, spread, (n, width)) for n in (n_entries, 1_000)
    )
    actual = OrchardSearch(centroids).nearest(points)
    np.testing.assert_array_equal(
        actual, reference_nearest_centroids(centroids, points)
    )


@pytest.mark.parametrize(
    "peak", [5_792, 5_793, 11_586, 379_625_062, 379_625_063, 759_250_125]
)
def test_distances_are_exact_at_integer_overflow_boundaries(peak):
    corners = np.array([[peak] * 4, [peak] * 3 + [-peak], [-peak] * 3 + [peak]], object)
    for centroids, points in [
        (corners, -corners),
        (corners // 9, corners),
        (corners, corners // 9),
    ]:
        actual = OrchardSearch(centroids.astype(np.int64)).nearest(
            points.astype(np.int64)
        )
        np.testing.assert_array_equal(
            actual, reference_nearest_centroids(centroids, points)
        )


def test_orchard_search_prunes_most_candidates_for_points_near_centroids():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1_000, 1_000, (256, 4))
    search = OrchardSearch(centroids)
    search.nearest(np.repeat(centroids, 4, axis=0) + rng.integers(-20, 20, (1_024, 4)))
    assert search.n_measured < 1_024 * 256 / 8


def test_codes_match_reference_with_edge_case_rows(frame):
    vectors = np.random.default_rng(1).normal(0, 0.002, (200, 8)).tolist()
    rows = [
        *enumerate(vectors[:150], -5),
        *[(150, vectors[0])] * 70,
        (None, vectors[199]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0] * 7,
        *([value, *[1.0] * 7] for value in (None, math.nan, math.inf)),
    ]
    vectors_df = frame(SCHEMA, [*rows, *enumerate(invalid_vectors, -99)])
    config = QuantizationConfig(entries=16)
    expected_codebooks, codes, errors = reference_quantize(
        [vector for _, vector in rows], config
    )

    codebooks = quantization.fit_codebooks(vectors_df, config)
    assert codebooks.entries.tolist() == expected_codebooks
    encoded_df = quantization.encode(vectors_df, codebooks)
    assert to_multiset(encoded_df) == Counter(
        zip((vec_id for vec_id, _ in rows), codes, errors)
    )
    decoded = dict(quantization.decode(encoded_df, codebooks).collect())
    for (vec_id, vector), error in zip(rows, errors):
        scaled = np.floor(1024 * np.array([vector, decoded[vec_id]]))
        assert (np.diff(scaled, axis=0) ** 2).sum() == error


def test_large_components_stay_exact_and_error_is_null_on_long_overflow(frame):
    vectors = [[0.0, 1.0], [1e12, -3e12], [1e12 + 5, -3e12], [0.5, 1.0], [-9e14, 0.0]]
    vectors_df = frame(SCHEMA, enumerate(vectors))
    config = QuantizationConfig(1, entries=2, rounds=1)
    _, codes, errors = reference_quantize(vectors, config, object)
    encoded_df = quantization.encode(
        vectors_df, quantization.fit_codebooks(vectors_df, config)
    )
    errors = [error if error < 2**63 else None for error in errors]
    assert sorted(encoded_df.collect()) == list(zip(range(5), codes, errors))
    assert None in errors and errors[1] > 0


def test_pads_vectors_when_dimension_is_not_divisible_by_subvector_count(frame):
    vectors_df = frame(SCHEMA, [(1, [1.0] * 1_001), (2, [-1.0] * 1_001)])
    codebooks = quantization.fit_codebooks(vectors_df, QuantizationConfig(rounds=1))
    assert codebooks.entries.shape == (4, 2, 251)
    encoded_df = quantization.encode(vectors_df, codebooks)
    assert to_multiset(encoded_df) == {(1, b"\0" * 4, 0): 1, (2, b"\1" * 4, 0): 1}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_encode_returns_empty_result_without_valid_vectors(frame, rows):
    vectors_df = frame(SCHEMA, rows)
    assert quantization.encode(
        vectors_df, quantization.fit_codebooks(vectors_df)
    ).isEmpty()
