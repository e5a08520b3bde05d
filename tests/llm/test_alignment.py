import json
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import cache
from itertools import accumulate
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barlab.llm import alignment, byte_tokenizers, exchange
from barlab.llm.byte_tokenizers import ByteTokenizer, WordTokenCache, TokenizerFile
from barlab.llm.queries import ALIGNED_TOKENIZER_FILES, TOKENIZER_FILE, tokenizer_path
from tests.llm.texts import to_multiset, generate_text

TEXTS = [
    None,
    "",
    " ",
    "  two  spaces,\ttabs \n\n and the end ",
    "It's the tokenizer's 2024 tokenization... <|endoftext|> <s></s> <0x41> <unk>",
    "ΟΔΟΣ İstanbul e\u0301 a\u00a0  b\u2028 \x85  c\x1c  \x00 日本語 😀😀 ﬁ \ufffd",
    "a space mark \u2581 comes back as a space",
    "the one and the other " * 300,
    "a" * 5_001,
]
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u3000",
    "\u2581",
    *"a the ing 's ' é 日 1 . <s>".split(),
]
METRIC_COLUMNS = [
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups",
]


@cache
def libraries():
    path_a, path_b = map(tokenizer_path, ALIGNED_TOKENIZER_FILES)
    hf_tokenizer = Tokenizer.from_file(path_a)
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer, sentencepiece.SentencePieceProcessor(model_file=path_b)


def reference_links(ends_a, ends_b):
    return [
        (i, j)
        for i, (start, end) in enumerate(zip([0, *ends_a], ends_a))
        for j in range(bisect_right(ends_b, start), bisect_left(ends_b, end) + 1)
    ]


def reference_alignment(text):
    """Tokenize the full text with both reference libraries and return IDs, links and groups."""
    hf_tokenizer, sp_tokenizer = libraries()
    if not text or "\u2581" in text:
        return [], [], [], []
    encoded = hf_tokenizer.encode(f" {text}", add_special_tokens=False)
    ids_b = sp_tokenizer.encode(text)
    pieces = (
        piece.replace("\u2581", " ").encode()
        for piece in sp_tokenizer.id_to_piece(ids_b)
    )
    ids_a = encoded.ids
    ends_a = list(accumulate(map(len, encoded.tokens)))
    ends_b = list(
        accumulate(
            1 if sp_tokenizer.is_byte(token_id) else len(piece)
            for token_id, piece in zip(ids_b, pieces)
        )
    )
    boundaries = sorted(set(ends_a) & set(ends_b))
    groups = [([], []) for _ in boundaries]
    for side, (ids, ends) in enumerate([(ids_a, ends_a), (ids_b, ends_b)]):
        for token_id, end in zip(ids, ends):
            groups[bisect_left(boundaries, end)][side].append(str(token_id))
    return (
        ids_a,
        ids_b,
        reference_links(ends_a, ends_b),
        ["|".join(map(",".join, g)) for g in groups],
    )


def reference_metrics(rows):
    aligned = [reference_alignment(text) for _, text in rows]
    pairs_by_doc = [
        [(ids_a[i], ids_b[j]) for i, j in links] for ids_a, ids_b, links, _ in aligned
    ]
    counts = Counter(pair for doc_pairs in pairs_by_doc for pair in set(doc_pairs))
    max_counts = Counter()
    for (token_id, _), count in counts.items():
        max_counts[token_id] = max(max_counts[token_id], count)
    for (doc_id, _), (ids_a, ids_b, _, groups), doc_pairs in zip(
        rows, aligned, pairs_by_doc
    ):
        n_best = sum(counts[pair] == max_counts[pair[0]] for pair in doc_pairs)
        count_sum = sum(counts[pair] for pair in doc_pairs)
        yield doc_id, len(ids_a), len(ids_b), len(groups), len(
            doc_pairs
        ), n_best, count_sum, ";".join(groups)


@pytest.fixture(scope="module")
def files():
    return [
        TokenizerFile.read(tokenizer_path(name)) for name in ALIGNED_TOKENIZER_FILES
    ]


@pytest.fixture(scope="module")
def aligner(files):
    return alignment._Aligner(*files)


@pytest.mark.parametrize("share_apart", [0, 0.02, 0.4, 1])
def test_skip_diagonals_finds_all_overlaps_when_misalignments_cancel_out(share_apart):
    rng = np.random.default_rng(3)
    offsets = np.arange(1, 5_001)
    side_masks = np.where(rng.random(5_000) < share_apart, rng.integers(1, 3, 5_000), 3)
    side_masks[499::500] = 3
    ends = offsets[side_masks & 1 > 0], offsets[side_masks & 2 > 0]
    boundaries = (
        np.searchsorted(side_ends, np.arange(0, 5_001, 500), "right")
        for side_ends in ends
    )
    links_a, links_b, is_group_start = alignment.skip_diagonals(*ends, *boundaries)
    assert list(zip(links_a, links_b)) == reference_links(
        *(side_ends.tolist() for side_ends in ends)
    )
    assert (
        ends[0][links_a[np.roll(is_group_start, -1)]] == offsets[side_masks == 3]
    ).all()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_alignment_matches_reference_for_arbitrary_text(aligner, texts):
    (columns,) = aligner.align(
        pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    )
    for text, row in zip(texts, pa.table(columns).to_pylist()):
        ids_a, ids_b, links, groups = reference_alignment(text)
        assert (row["ids_a"], row["ids_b"], row["groups"]) == (
            ids_a,
            ids_b,
            ";".join(groups),
        )
        assert list(zip(row["links_a"], row["links_b"])) == links


def test_words_are_encoded_once_per_task_and_aligned_once_per_batch(files):
    aligner = alignment._Aligner(*files)
    text = "tokenizers disagree " * 50 + "sometimes"
    list(
        aligner.align(pa.record_batch({"doc_id": [1], "text": ["disagree tokenizers"]}))
    )
    with (
        patch.object(
            aligner._sides[0], "encode", wraps=aligner._sides[0].encode
        ) as encode_spy,
        patch.object(
            alignment, "skip_diagonals", wraps=alignment.skip_diagonals
        ) as skip_spy,
    ):
        (columns,) = aligner.align(pa.record_batch({"doc_id": [2], "text": [text]}))
    assert [call.args[0].to_pylist() for call in encode_spy.call_args_list] == [
        [b" sometimes"]
    ]
    aligned_bytes = sum(call.args[0][-1] for call in skip_spy.call_args_list)
    assert aligned_bytes == len(" tokenizers disagree sometimes")
    assert columns["groups"].to_pylist() == [";".join(reference_alignment(text)[3])]


@pytest.mark.parametrize("most_bytes", [100, 2_000])
def test_word_cache_respects_byte_limit_and_eviction_preserves_tokens(
    files, most_bytes
):
    word_cache = WordTokenCache(list(map(ByteTokenizer, files)), most_bytes)
    for batch_index in range(12):
        words = [
            "the",
            *(f"word{n % 90}" for n in range(20 * batch_index, 20 * batch_index + 30)),
        ]
        encoded = word_cache.encode(
            pa.array([f" {word}" for word in words], pa.large_binary())
        )
        expected = [reference_alignment(word)[:2] for word in words]
        assert list(zip(*(ids.to_pylist() for ids in encoded))) == expected
        assert word_cache._known.nbytes <= most_bytes


def test_fast_encoder_matches_reference_on_all_supported_characters(files):
    assert files[0].merges_by_id
    encode = ByteTokenizer(files[0])._encode
    hf_tokenizer = libraries()[0]
    for c in filter(
        byte_tokenizers._COMMON_TEXT_PATTERN.fullmatch, map(chr, range(0x10000))
    ):
        text = f" a{c}'s  {c}{c}1.{c}\n\n{c}"
        assert encode(text) == hf_tokenizer.encode(text, add_special_tokens=False).ids


def test_preserves_merge_order_when_it_differs_from_token_id_order(files, tmp_path):
    spec = json.loads(files[0].content)
    path = tmp_path / "reordered.json"
    spec["model"]["merges"].reverse()
    path.write_text(json.dumps(spec))
    text = " international misunderstandings"
    expected = Tokenizer.from_file(str(path)).encode(text).ids
    assert expected != libraries()[0].encode(text).ids
    assert ByteTokenizer(TokenizerFile.read(path))._encode(text) == expected


def test_link_counts_match_reference_with_edge_case_rows(docs, files, monkeypatch):
    monkeypatch.setattr(exchange, "FAN_OUT", 3)
    monkeypatch.setattr(exchange, "KEYS_PER_NODE", 1_000)
    monkeypatch.setattr(alignment, "_ALIGNED_WORDS", 100)
    texts = [*TEXTS, *(generate_text(40, n) for n in range(40))]
    rows = [*enumerate(texts), (4, TEXTS[4]), (None, "no id")]
    counts_df = alignment.with_link_counts(
        alignment.align(docs(rows), *files), block_links=1_000
    )
    assert to_multiset(counts_df, *METRIC_COLUMNS) == Counter(reference_metrics(rows))


def test_aligns_ten_megabyte_document(docs, files):
    sentence = "Notwithstanding international misunderstandings, tokenizers disagree."
    n_copies = 10_000_000 // len(sentence)
    (_, *counts, _), text = next(reference_metrics([(1, sentence)])), " ".join(
        [sentence] * n_copies
    )
    counts_df = alignment.with_link_counts(
        alignment.align(docs([(1, text)]), *files).drop("groups")
    )
    assert counts_df.select(METRIC_COLUMNS[1:-1]).collect() == [
        tuple(n * n_copies for n in counts)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_tokens(docs, files, rows):
    counts_df = alignment.with_link_counts(alignment.align(docs(rows), *files))
    assert to_multiset(counts_df, *METRIC_COLUMNS) == Counter(reference_metrics(rows))


def test_rejects_tokenizer_that_normalizes_text():
    with pytest.raises(ValueError, match="leaves the text as it is"):
        TokenizerFile.read(tokenizer_path(TOKENIZER_FILE))
