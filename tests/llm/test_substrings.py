import random
from collections import Counter

import pytest

from barlab.llm import excerpts, joins, substrings
from tests.llm.texts import to_multiset, replace_words, generate_text, words_of


def reference_deduplicate_substrings(rows, width):
    def sliding_windows(words):
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    first_doc_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for window in sliding_windows(words_of(text)):
            first_doc_by_window.setdefault(window, doc_id)
    for doc_id, text in rows:
        words, removed_positions = words_of(text), set()
        for start, window in enumerate(sliding_windows(words)):
            if doc_id is not None and first_doc_by_window[window] < doc_id:
                removed_positions.update(range(start, start + width))
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduped_text


def assert_matches_reference(docs, rows, width, **options):
    deduped_df = substrings.remove_repeated_passages(docs(rows), width, **options)
    assert to_multiset(deduped_df.drop("removed")) == Counter(
        reference_deduplicate_substrings(rows, width)
    )
    return deduped_df


def test_removes_passages_seen_in_earlier_documents(docs):
    passage = generate_text(60, "passage")
    long_text = generate_text(50_000, "long")
    rows = [
        (n, f"{generate_text(20, n)} {passage}\n{generate_text(5, -n)}")
        for n in range(100, 400)
    ]
    rows += [
        (-1, None),
        (0, ""),
        (1, long_text),
        (2, replace_words(long_text, 100, 105, 30_000)),
        (1, long_text),
    ]
    rows += [
        (3, generate_text(12, "short")),
        (4, generate_text(12, "short")),
        (5, generate_text(13, 5)),
        (6, generate_text(13, 5)),
    ]
    rows += [
        (7, f"{generate_text(30, 7)} {generate_text(30, 7)}"),
        (500, passage.upper()),
        (None, passage),
    ]
    rows += [(501, f"x{passage}x"), (502, passage), (502, generate_text(70, "same id"))]
    rows += [(503, "\x00 é\u00a0")]
    removed_spans = dict(
        assert_matches_reference(docs, rows, 13).select("doc_id", "removed").collect()
    )
    assert removed_spans[2] == [(0, 100), (106, 30_000), (30_001, 50_000)]
    assert removed_spans[7] == removed_spans[100] == []


@pytest.mark.parametrize("width", [1, 5])
def test_overlapping_duplicates_across_small_shards_and_automata(
    docs, monkeypatch, width
):
    monkeypatch.setattr(substrings, "_AUTOMATON_WORDS", 50)
    monkeypatch.setattr(substrings, "_SEGMENT_WORDS", 16)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(width)
    texts = [rng.choices(["a", "b", "ab", "é"], k=rng.randrange(40)) for _ in range(60)]
    rows = list(
        enumerate(
            [*map(" ".join, texts), "a " * 30, "a " * 50, "a b " * 20, "b a " * 9]
        )
    )
    assert_matches_reference(docs, rows, width, block_bytes=80, shard_bytes=500)


def test_deduplicates_20mb_documents_and_passages_with_1mb_word(docs):
    n_words = 3_000_000
    large_passage = (
        f"{generate_text(6, 'before')} {'w' * 1_000_000} {generate_text(6, 'after')}"
    )
    large_text = " ".join(f"w{n:x}" for n in range(n_words))
    rows = [
        (1, large_text),
        (2, large_text),
        (3, f"a {large_passage} b"),
        (4, f"c {large_passage} d"),
    ]
    rows += [(5, large_passage.replace("ww", "w"))]
    deduped_df = substrings.remove_repeated_passages(docs(rows))
    summary_df = deduped_df.selectExpr(
        "doc_id", "n_words", "n_removed", "length(text)", "removed"
    )
    assert sorted(summary_df.collect()) == [
        (1, n_words, 0, len(large_text), []),
        (2, n_words, n_words, 0, [(0, n_words)]),
        (3, 15, 0, len(large_passage) + 4, []),
        (4, 15, 13, 3, [(1, 14)]),
        (5, 13, 0, len(large_passage) - 500_000, []),
    ]


def test_shuffled_text_size_does_not_grow_with_matching_document_count(
    docs, monkeypatch
):
    original_deal, shuffled_bytes = excerpts.deal, []

    def deal_spy(df, *args):
        shuffled_bytes.append(df.selectExpr("sum(length(text))").first()[0])
        return original_deal(df, *args)

    monkeypatch.setattr(excerpts, "deal", deal_spy)
    rng = random.Random(0)
    words_by_doc = [generate_text(300, n).split() for n in range(200)]
    rows = [
        (
            n,
            " ".join(
                [*words, *(word for source in sources for word in source[n : n + 13])]
            ),
        )
        for n, words in enumerate(words_by_doc)
        for sources in [rng.sample(words_by_doc, 20)]
    ]
    assert_matches_reference(docs, rows, 13)
    assert shuffled_bytes[0] < sum(len(text.encode()) for _, text in rows) * 1.2


def test_empty_input_returns_empty_result(docs):
    assert_matches_reference(docs, [], 13)
