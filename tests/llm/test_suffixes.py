import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barlab.llm import exchange, joins, suffixes
from barlab.llm.suffix_order import DIFFERENCE_COVER, PERIOD, SuffixOrder
from tests.llm.texts import to_multiset, replace_words, generate_text

REPETITIVE_BYTES = st.lists(
    st.tuples(
        st.sampled_from([b"a", b"ab", b"\x00", b"\xff", b"abcde" * 7]),
        st.integers(1, 70),
    )
).map(lambda parts: b"".join(part * count for part, count in parts)[:3_000])


def reference_deduplicate_substrings(rows, width):
    def sliding_windows(data):
        return [data[start : start + width] for start in range(len(data) - width + 1)]

    rows, first_doc_by_window = [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ], {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for window in sliding_windows(data):
            first_doc_by_window.setdefault(window, doc_id)
    for doc_id, data in rows:
        removed_mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data)):
            if doc_id is not None and first_doc_by_window[window] < doc_id:
                removed_mask[start : start + width] = b"\x01" * width
        spans = tuple(run.span() for run in re.finditer(b"\x01+", removed_mask))
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        yield doc_id, len(data), sum(removed_mask), spans, deduped_bytes


def assert_matches_reference(docs, rows, width, **options):
    deduped_rows = suffixes.remove_repeated_bytes(
        docs(rows), width, **options
    ).collect()
    actual = Counter(
        (*row[:3], tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in deduped_rows
    )
    assert actual == Counter(reference_deduplicate_substrings(rows, width))


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, max_examples=150)
@given(
    REPETITIVE_BYTES | st.binary(max_size=200),
    st.sampled_from([7, 100, 10_000]),
    st.integers(1, 3),
)
def test_concatenated_buckets_form_suffix_array(data, bucket_size, step):
    positions = np.arange(0, len(data), step)
    buckets = SuffixOrder(np.frombuffer(data, np.uint8)).buckets(positions, bucket_size)
    assert [pos for bucket in buckets for pos in bucket] == sorted(
        positions, key=lambda pos: data[pos:]
    )


def test_bucket_size_is_bounded_when_all_suffixes_share_a_prefix():
    buckets = list(
        SuffixOrder(np.zeros(50_000, np.uint8)).buckets(np.arange(50_000), 1_000)
    )
    assert max(map(len, buckets)) < 1_100
    assert (np.concatenate(buckets) == np.arange(50_000)[::-1]).all()


def test_sorts_only_two_copies_of_duplicate_excerpt_but_reports_ranges_for_all(
    monkeypatch,
):
    input_sizes = []

    def suffix_order_spy(data):
        input_sizes.append(len(data))
        return SuffixOrder(data)

    monkeypatch.setattr(suffixes, "SuffixOrder", suffix_order_spy)
    rows = [
        (0, "xxabcdxx"),
        (1, "abcd-efgh"),
        *((n, "abcd-efgh") for n in range(1, 500)),
    ]
    doc_ids, texts = zip(*rows)
    actual = suffixes._find_repeated_ranges(
        pa.array(texts, pa.binary()), np.array(doc_ids), 4
    )
    expected_spans = (row[3] for row in reference_deduplicate_substrings(rows, 4))
    assert list(zip(*actual)) == [
        (i, *span) for i, row_spans in enumerate(expected_spans) for span in row_spans
    ]
    assert input_sizes == [8 + 2 * 9]


def test_removes_byte_ranges_seen_in_earlier_documents(docs):
    passage = generate_text(60, "passage")
    long_text = generate_text(20_000, "long")
    rows = [
        (n, f"{generate_text(20, n)} {passage}\n{generate_text(5, -n)}")
        for n in range(100, 400)
    ]
    rows += [
        (-1, None),
        (0, ""),
        (1, long_text),
        (2, replace_words(long_text, 100, 105, 15_000)),
        (1, long_text),
    ]
    rows += [
        (3, "q" * 49),
        (4, "q" * 49),
        (5, "é" * 25),
        (6, "é" * 40),
        (7, generate_text(30, 7) * 2),
    ]
    rows += [
        (500, passage.upper()),
        (None, passage),
        (502, passage),
        (502, generate_text(70, "same id")),
    ]
    rows += [(503, "\x00" * 60), (504, f"ä{'x' * 48}ä"), (505, f"Ĥ{'x' * 48}ö")]
    rows += [(2**62, "\x00" * 50)]
    assert_matches_reference(docs, rows, 50, block_bytes=30_000, shard_bytes=50_000)


@pytest.mark.parametrize("width, crowd", [(1, 10**6), (9, 20)])
def test_overlapping_duplicates_across_small_blocks_shards_and_buckets(
    docs, monkeypatch, width, crowd
):
    for name, value in {
        "_CROWDED_WINDOWS": crowd,
        "_BUCKET_SUFFIXES": 40,
        "_CHUNK": 64,
    }.items():
        monkeypatch.setattr(suffixes, name, value)
    monkeypatch.setattr(suffixes, "_SEGMENT_BYTES", 32)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(exchange, "FAN_OUT", 3)
    monkeypatch.setattr(exchange, "KEYS_PER_NODE", 600)
    rng = random.Random(width)
    texts = ["".join(rng.choices("aab é", k=rng.randrange(150))) for _ in range(80)]
    rows = list(enumerate([*texts, "a" * 30, "a" * 900, "ab" * 400, "ba" * 9]))
    assert_matches_reference(docs, rows, width, block_bytes=300, shard_bytes=500)


def test_deduplicates_10mb_documents(docs):
    large_text = "".join(f"{n:x} " for n in range(1_600_000))
    rows = [
        (1, large_text),
        (2, f"<{large_text[:5_000_000]}|{large_text[5_000_000:]}>"),
    ]
    deduped_df = suffixes.remove_repeated_bytes(docs(rows))
    summary_df = deduped_df.selectExpr(
        "doc_id", "n_removed", "size(removed)", "string(left(kept, 3))"
    )
    assert to_multiset(summary_df) == {
        (1, 0, 0, "0 1"): 1,
        (2, len(large_text), 2, "<|>"): 1,
    }


def test_empty_input_returns_empty_result(docs):
    assert_matches_reference(docs, [], 50)
