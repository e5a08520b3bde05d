import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barlab.llm import decontamination, sieve, simhash
from barlab.llm.decontamination import find_best_window
from barlab.llm.simhash import SimHashes
from barlab.llm.words import WordTokens
from tests.llm.texts import to_multiset, replace_words, generate_text
from tests.test_scale import get_executed_plan

BENCHMARK_ITEMS = {
    size: generate_text(size, f"item {size}")
    for size in (3, 8, 13, 20, 37, 59, 100, 400)
}


@pytest.fixture(scope="module")
def benchmark(frame):
    edge_case_rows = [
        (1, None),
        (2, " ?! "),
        (20, BENCHMARK_ITEMS[20]),
        (None, generate_text(30, "nameless")),
    ]
    return frame(
        "item_id long, text string", [*BENCHMARK_ITEMS.items(), *edge_case_rows]
    )


def weighted_similarity(item, window, width):
    shingle_counts = [
        Counter(
            b" ".join(words[start : start + width])
            for start in range(len(words) - width + 1)
        )
        for words in (item, window)
    ]
    shared_weight, *total_weights = (
        sum(map(len, counts.elements()))
        for counts in (shingle_counts[0] & shingle_counts[1], *shingle_counts)
    )
    return 2 * shared_weight / sum(total_weights)


def make_contaminated_text(passage, seed):
    return f"{generate_text(50, seed)} {passage} {generate_text(50, -seed)}"


def test_flags_and_drops_only_contaminated_documents(docs, benchmark):
    first_half = BENCHMARK_ITEMS[37].split()[:18]
    second_half = BENCHMARK_ITEMS[37].split()[18:]
    contaminated = {
        (size, make_contaminated_text(item, size)): [size]
        for size, item in BENCHMARK_ITEMS.items()
    }
    contaminated |= {
        (501, BENCHMARK_ITEMS[13]): [13],
        (
            502,
            make_contaminated_text(
                "“" + BENCHMARK_ITEMS[20].upper().replace(" ", ",\n") + "”", 502
            ),
        ): [20],
        (503, make_contaminated_text(replace_words(BENCHMARK_ITEMS[100], 50), 503)): [
            100
        ],
        (
            504,
            f"{BENCHMARK_ITEMS[8]} {generate_text(60_000, 'long')} {BENCHMARK_ITEMS[59]}",
        ): [8, 59],
        (505, generate_text(30, "nameless")): [],
        (None, BENCHMARK_ITEMS[37]): [37],
    }
    clean = [
        (601, None),
        (602, ""),
        (603, " ".join(first_half)),
        (604, " ".join(second_half)),
    ]
    clean += [
        (605, " ".join(sorted(BENCHMARK_ITEMS[59].split()))),
        (None, "fine"),
        (501, "fine too"),
    ]
    clean += [(n, generate_text(200, n)) for n in range(700, 800)]
    docs_df = docs([*contaminated, *clean, (501, BENCHMARK_ITEMS[13])]).orderBy(
        "doc_id"
    )

    flags_df = decontamination.flag_contaminated(docs_df, benchmark)
    actual = [
        (row.doc_id, row.item_ids) for row in flags_df.collect() if row.contaminated
    ]
    expected = [
        (doc_id, item_ids) for (doc_id, _), item_ids in contaminated.items()
    ] + [(501, [13])]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert flags_df.count() == docs_df.count()
    clean_df = decontamination.drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df, "doc_id", "text") == dict.fromkeys(clean, 1)


def test_recall_on_edited_and_truncated_items_against_brute_force(docs, frame):
    items = {
        size: generate_text(size, f"quoted {size}").encode().split()
        for size in range(15, 90)
    }
    rng = random.Random(0)
    doc_rows = []
    expected = set()
    for n in range(1_200):
        size = 15 + n % len(items)
        item, position, n_trimmed = (
            items[size],
            rng.randrange(size),
            rng.randint(1, size // 4),
        )
        edited = [
            *item[:position],
            *[b"other"] * rng.randint(0, 2),
            *item[position + 1 :],
        ]
        passage = rng.choice([item[n_trimmed:], item[:-n_trimmed], edited])
        words = [
            *generate_text(25, n).encode().split(),
            *passage,
            *generate_text(25, -n).encode().split(),
        ]
        doc_rows.append((n, b" ".join(words).decode()))
        windows = (
            words[start : start + size] for start in range(len(words) - size + 1)
        )
        if any(weighted_similarity(item, window, 5) >= 0.8 for window in windows):
            expected.add((n, size))

    item_rows = [(size, b" ".join(item).decode()) for size, item in items.items()]
    matches_df = decontamination.find_matches(
        docs(doc_rows), frame("item_id long, text string", item_rows)
    )
    actual = set(to_multiset(matches_df, "doc_id", "item_id"))
    assert actual <= expected
    assert len(actual) >= 0.99 * len(expected) > 600


def test_finds_long_items_despite_substitutions_deletions_and_insertions(docs, frame):
    items = {
        size: generate_text(size, f"long {size}").encode().split()
        for size in range(100, 1_001, 50)
    }
    rng = random.Random(1)
    doc_rows = []
    expected = set()
    for n in range(400):
        size = rng.choice(list(items))
        passage = list(items[size])
        edit_length = rng.randint(1, size // 5)
        start = rng.randrange(size - edit_length)
        inserted_words = generate_text(edit_length, f"foreign {n}").encode().split()
        if n % 4:
            passage[start : start + edit_length * (n % 4 > 1)] = inserted_words * (
                n % 4 < 3
            )
        for position in rng.sample(range(size), edit_length // 5 * (n % 4 == 0)):
            passage[position] = b"other"
        words = [
            *generate_text(200, n).encode().split(),
            *passage,
            *generate_text(200, -n).encode().split(),
        ]
        doc_rows.append((n, b" ".join(words).decode()))
        if (
            find_best_window(items[size], words, range(len(words) - size + 1), 5)[0]
            >= 0.8
        ):
            expected.add((n, size))

    item_rows = [(size, b" ".join(item).decode()) for size, item in items.items()]
    matches_df = decontamination.find_matches(
        docs(doc_rows), frame("item_id long, text string", item_rows)
    )
    actual = set(to_multiset(matches_df, "doc_id", "item_id"))
    assert actual <= expected
    assert len(actual) >= 0.98 * len(expected) > 300


def test_scans_documents_once_for_large_benchmark(spark, docs, frame):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rows_read = spark.sparkContext.accumulator(0)
    items = [(n, generate_text(710, n)) for n in range(600)]
    assert sum(len(text) for _, text in items) > 3_000_000
    docs_df = docs(
        (n, make_contaminated_text(items[n][1], 1_000 + n)) for n in range(0, 600, 20)
    )
    instrumented_df = docs_df.select("doc_id", "text").mapInArrow(
        count_rows, "doc_id long, text string"
    )
    matches_df = decontamination.find_matches(
        instrumented_df, frame("item_id long, text string", items)
    )
    assert to_multiset(matches_df, "doc_id", "item_id") == {
        (n, n): 1 for n in range(0, 600, 20)
    }
    assert rows_read.value == 30


def test_saturated_prefilters_do_not_change_matches(docs, benchmark, monkeypatch):
    passages = [
        replace_words(item, position)
        for size, item in BENCHMARK_ITEMS.items()
        for position in range(0, size, 7)
    ]
    docs_df = docs(
        (n, make_contaminated_text(passage, n))
        for n, passage in enumerate([*passages, *BENCHMARK_ITEMS.values()])
    )
    baseline = to_multiset(decontamination.find_matches(docs_df, benchmark))
    monkeypatch.setattr(sieve, "MAX_BITS", 128)
    assert to_multiset(decontamination.find_matches(docs_df, benchmark)) == baseline
    assert len(baseline) > 80


def test_match_reports_span_of_first_occurrence(docs, benchmark):
    docs_df = docs(
        [(1, make_contaminated_text(f"{BENCHMARK_ITEMS[20]} {BENCHMARK_ITEMS[20]}", 1))]
    )
    matches_df = decontamination.find_matches(docs_df, benchmark)
    assert to_multiset(matches_df, "item_id", "similarity", "start", "end") == {
        (20, 1.0, 50, 70): 1
    }


def test_empty_tables(docs, benchmark):
    assert decontamination.flag_contaminated(docs([]), benchmark).count() == 0
    assert (
        decontamination.drop_contaminated(docs([(1, "a")]), benchmark.limit(0)).count()
        == 1
    )


@pytest.mark.parametrize("size", [1, 14, 80, 86, 500, 22_000])
def test_sliding_simhash_matches_per_window_computation(size):
    words = WordTokens(
        pa.array(
            [
                f"{generate_text(300, 'votes')} a of it {'same ' * size}{generate_text(300, 'more')}"
            ]
        )
    )
    bits = np.unpackbits(words.hashes().view(np.uint8)).reshape(-1, 64).astype(int)
    weighted_bits = (2 * bits - 1) * np.where(words.sizes > 3, 3, 1)[:, None]
    window_sums = np.lib.stride_tricks.sliding_window_view(
        weighted_bits, size, axis=0
    ).sum(axis=2)
    fingerprints = SimHashes(words.hashes(), words.sizes).of_size(size)
    assert (fingerprints == np.packbits(window_sums > 0).view(np.uint64)).all()


@pytest.mark.parametrize("radius", [0, 3, 8])
def test_hamming_index_finds_exactly_the_fingerprints_within_radius(spark, radius):
    rng = np.random.default_rng(radius)
    stored = rng.integers(0, 2**64, 100, np.uint64)
    bit_flips = rng.random((5_000, 64)).argsort(axis=1) < rng.integers(
        0, radius + 3, (5_000, 1)
    )
    queries = np.tile(stored, 50) ^ np.packbits(bit_flips).view(np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ stored) <= radius)
    items_table = pa.table(
        {"item": range(100), "stored": stored.view(np.int64), "family": [9] * 100}
    )
    keys = np.concatenate([simhash.block_keys(queries, 9, block) for block in range(3)])
    query_columns = {"query": np.arange(5_000), "fingerprint": queries.view(np.int64)}
    probes = {name: np.tile(values, 3) for name, values in query_columns.items()} | {
        "key": keys.view(np.int64)
    }
    index = simhash.hamming_index(spark.createDataFrame(items_table), radius)
    matches_df = simhash.search(
        spark.createDataFrame(pa.table(probes)), index, radius, "query"
    )
    assert set(to_multiset(matches_df, "query", "item")) == set(zip(*expected))
    assert "SortMergeJoin [key" in get_executed_plan(matches_df)


def test_shingles_are_weighted_by_length_and_count():
    # The only shared shingle is one "aa b" (4 bytes). The total weight is 4 + 4 + 4 for the
    # item and 4 + 6 + 6 for the window.
    assert find_best_window(b"aa b aa b".split(), b"aa b cccc b".split(), [0], 2) == (
        8 / 28,
        0,
        4,
    )


def test_find_best_window_returns_earliest_best_match():
    rng = random.Random(2)
    for _ in range(300):
        item, words = (
            rng.choices([b"a", b"bb", b"ccc"], k=rng.randint(3, n)) for n in (9, 30)
        )
        starts = sorted(rng.sample(range(1 - len(item), len(words)), 4))
        spans = [
            (max(start, 0), min(start + len(item), len(words))) for start in starts
        ]
        candidates = [
            (weighted_similarity(item, words[start:end], 3), start, end)
            for start, end in spans
        ]
        assert find_best_window(item, words, starts[::-1], 3) == max(
            candidates, key=lambda x: x[0]
        )
