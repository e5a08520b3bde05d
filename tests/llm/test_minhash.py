import random
from itertools import combinations

import pytest

from barlab.llm import exchange, joins, minhash
from barlab.llm.minhash import MinHashConfig
from tests.llm.texts import (
    to_multiset,
    find_connected_components,
    replace_words,
    generate_text,
    words_of,
)


def reference_duplicate_groups(rows, width):
    shingles = {}
    for doc_id, text in rows:
        words = words_of(text, lower=True)
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    roots = find_connected_components(shingles, edges)
    return {(i, len(shingles[i]), roots[i], roots[i] == i): 1 for i in shingles}


def test_duplicate_groups_match_brute_force(docs, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(exchange, "FAN_OUT", 3)
    monkeypatch.setattr(exchange, "KEYS_PER_NODE", 3_000)
    rng = random.Random(4)
    chain_words = generate_text(400, "stream").split()
    long_text = generate_text(40_000, "long")
    texts = [None, "", " \n", " \n", "One two", "one\tTWO ", "one two three", "É", "é"]
    texts += [long_text, replace_words(long_text, 7), "la " * 50, "la " * 9]
    # One pair exactly at the Jaccard threshold (40 of 50 shingles) and one just below it.
    texts += [
        generate_text(53, "tie"),
        generate_text(43, "tie"),
        generate_text(54, "miss"),
        generate_text(43, "miss"),
    ]
    # A transitive chain whose endpoints share no shingles, and a cluster in which only some
    # pairs meet the threshold.
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        replace_words(
            generate_text(90, "cloud"), *rng.sample(range(5, 90, 6), rng.randint(3, 5))
        )
        for _ in range(70)
    ]
    texts += [
        f"{generate_text(70, 'boilerplate')} {generate_text(rng.randint(6, 20), n)}"
        for n in range(40)
    ]
    rows = list(zip(rng.sample(range(-50, 950), len(texts)), texts))
    config = MinHashConfig(shingle_words=4, tile_rows=16, tile_bytes=100_000)
    edge_case_rows = [
        rows[20],
        (None, long_text),
        *((doc_id, None) for doc_id, _ in rows[21:30]),
    ]
    groups_df = minhash.near_duplicate_groups(docs(rows + edge_case_rows), config)
    assert to_multiset(groups_df.drop("n_rows")) == reference_duplicate_groups(rows, 4)


def test_large_near_duplicate_group_is_not_replicated_per_block(docs, monkeypatch):
    original_broadcast = minhash.broadcast_if_few
    row_counts = []
    monkeypatch.setattr(
        minhash,
        "broadcast_if_few",
        lambda tiles_df: row_counts.append(tiles_df.count())
        or original_broadcast(tiles_df),
    )
    base_text = generate_text(300, "base")
    rows = [
        (n, replace_words(base_text, n % 300, word=f"own{n}")) for n in range(1_500)
    ]
    rows += [(n, base_text) for n in range(1_500, 3_000)]
    groups_df = minhash.near_duplicate_groups(docs(rows), MinHashConfig(tile_rows=50))
    assert to_multiset(groups_df, "component_id") == {(0,): 3_000}
    assert sum(row_counts) < 3 * 1_500


def test_tiles_are_assigned_to_cost_balanced_bins(spark):
    members_df = spark.range(30_000).selectExpr(
        "if(id < 10000, id DIV 100, id DIV 2) AS tile"
    )
    binned_df, n_bins = joins.with_cost_bins(members_df, ["tile"], "1 / 100")
    assert 300 <= n_bins < 310
    assert binned_df.distinct().count() == members_df.distinct().count()
    bin_sizes = to_multiset(binned_df, "turn")
    assert max(bin_sizes.values()) < 250 and {bin_id for (bin_id,) in bin_sizes} <= set(
        range(n_bins)
    )


def test_empty_input_returns_empty_result(docs):
    assert minhash.near_duplicate_groups(docs([])).isEmpty()


def test_drop_near_duplicates_keeps_one_row_per_group(docs):
    text = generate_text(80, "kept")
    expected_rows = [
        (1, text),
        (4, None),
        (5, None),
        (None, text),
        (6, generate_text(80, "other")),
    ]
    docs_df = docs(
        [
            *expected_rows,
            (1, text),
            (2, text.replace("a", "A")),
            (3, replace_words(text, 79)),
        ]
    )
    deduplicated_df = minhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == dict.fromkeys(
        expected_rows, 1
    )


def test_min_matches_is_derived_from_miss_rate():
    assert MinHashConfig(similarity=1).min_matches == 128
    assert MinHashConfig(similarity=0.5, coordinates=4, miss_rate=0.1).min_matches == 1
    with pytest.raises(ValueError):
        MinHashConfig(coordinates=4)
