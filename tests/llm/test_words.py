import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from barlab.llm.arrays import bucket_slices, pack, unpack
from barlab.llm.words import WordTokens, rebatch_by_size
from tests.llm.texts import words_of

TEXTS = st.lists(
    st.none() | st.text("ab \t\n\x0b\x00\x1c\u00a0é😀", max_size=40), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_words_and_hashes_match_regex_tokenization(texts):
    words = WordTokens(pa.array(["skipped", *texts], pa.string()).slice(1))
    expected = [word for text in texts for word in words_of(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_window_hashes_match_iff_windows_are_equal(texts, width):
    hashes, _ = WordTokens(pa.array(texts, pa.string())).windows(width, keep_short=True)
    expected = [
        tuple(words[start : start + width])
        for words in filter(None, map(words_of, texts))
        for start in range(max(len(words) - width + 1, 1))
    ]
    assert len(hashes) == len(expected)
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_pack_unpack_round_trip(values):
    assert unpack(pack(np.array(values, np.int64))).tolist() == values


def test_buckets_cover_full_hash_range():
    hashes = np.array([0, 5, 2**63, 2**64 - 1], np.uint64)
    assert list(bucket_slices(hashes, 4)) == [
        (0, slice(0, 2)),
        (2, slice(2, 3)),
        (3, slice(3, 4)),
    ]


def test_rebatching_does_not_split_rows():
    texts = ["abc", None, "x" * 50, "", "defg", "hi"]
    batches = [
        batch["text"].to_pylist()
        for batch in rebatch_by_size([pa.record_batch({"text": texts})], 8)
    ]
    assert batches == [texts[:3], texts[3:5], texts[5:]]
    single_row_batches = (
        pa.record_batch({"text": pa.array([text], pa.string())}) for text in texts
    )
    assert [
        batch["text"].to_pylist() for batch in rebatch_by_size(single_row_batches, 8)
    ] == batches
