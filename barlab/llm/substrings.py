"""Cross-document passage deduplication using sharded Aho-Corasick automata.

1. Every word window in every document is fingerprinted. Windows whose fingerprint also occurs in
   another document are sent, as excerpts, to the shard of the earliest document containing it.
2. Each shard verifies the repeated passages in its excerpts and compiles them into automata.
3. The shard's excerpts are streamed through those automata to locate every occurrence.

Each excerpt is therefore scanned only by the automata that can match it. Fingerprints are used only
for routing: a word is removed only after an exact automaton match. Words are dictionary-encoded and
excerpts stop at segment boundaries, so pattern depth is bounded regardless of text or word
length.
"""

from __future__ import annotations

import math
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barlab.llm.arrays import lengths_to_offsets, expand_ranges, run_starts
from barlab.llm.exchange import Columns
from barlab.llm.excerpts import (
    SPANS_TYPE,
    WindowRuns,
    TextBlock,
    compare_in_shards,
    find_key_owners,
    build_text_blocks,
)
from barlab.llm.scratch import ScratchSpace
from barlab.llm.tasks import Output
from barlab.llm.words import WordTokens, join_words, merge_ranges

_SEGMENT_WORDS = 1024
_BYTES_PER_WORD = 6
# An automaton uses about 200 bytes per passage word.
_AUTOMATON_WORDS = 1 << 17
# Word ids are split into digits of this many bits because each state scans its children linearly.
_DIGIT_BITS = 6


def remove_repeated_passages(
    docs: DataFrame,
    width: int = 13,
    block_bytes: int = 4 << 20,
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove every ``width``-word window that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input, and repeats within a document are kept. Returns one row per input
    row: ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the remaining words, joined by single
    spaces) and ``removed`` (zero-based word ranges ``start``, ``end``, with an exclusive end).

    A null text has no words, and long texts are searched in full, in chunks. Rows with the same id
    are not deduplicated against each other. A row with a null id is neither earlier nor later than
    any other, and keeps all its words. Other columns are ignored, and empty input produces empty
    output. ``block_bytes`` and ``shard_bytes`` control task size and do not affect results.
    """
    if width < 1:
        raise ValueError("width must be 1 at least")
    scratch = ScratchSpace(docs.sparkSession, "repeated-passages")
    blocks = build_text_blocks(docs, WordTokens, width, block_bytes, scratch)
    searchable_blocks = blocks.where("size > 0")
    load_block = partial(TextBlock, kind=WordTokens, segment_units=_SEGMENT_WORDS)

    def build_claims(row: dict) -> Columns:
        block = load_block(row)
        return block.claims(_fingerprint_windows(block.units, width))

    def extract_excerpts(row: dict, key_owners: pa.RecordBatch) -> Output:
        block = load_block(row)
        return block.copy_excerpts(
            block.homes(_fingerprint_windows(block.units, width), key_owners), width
        )

    key_owners = find_key_owners(
        searchable_blocks, build_claims, blocks.size / _BYTES_PER_WORD, scratch
    )
    locate_duplicates = partial(_locate, width=width)
    spans = compare_in_shards(
        searchable_blocks,
        extract_excerpts,
        locate_duplicates,
        shard_bytes,
        scratch,
        key_owners,
    )
    schema = (
        f"doc_id long, n_words long, n_removed long, text string, removed {SPANS_TYPE}"
    )
    return blocks.where("piece = 0").map(_remove_spans, schema, spans)


def _fingerprint_windows(words: WordTokens, width: int) -> WindowRuns:
    fingerprints, counts = words.windows(width)
    starts = expand_ranges(words.bounds[:-1], counts)
    return WindowRuns(fingerprints, starts, np.ones_like(starts))


def _find_repeated_passages(
    words: WordTokens, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word range of the first occurrence of each passage shared by multiple texts.

    A passage extends while all its occurrences continue identically and no new occurrence begins.
    Each repeated window thus belongs to exactly one passage and only occurs as part of it.
    """
    fingerprints, counts = words.windows(width)
    positions = expand_ranges(words.bounds[:-1], counts)
    text_indices = np.repeat(np.arange(len(counts)), counts)
    _, window_ids, frequencies = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    first_indices = np.full(len(frequencies), len(window_ids))
    np.minimum.at(first_indices, window_ids, np.arange(len(window_ids)))
    next_ids = np.where(
        np.diff(text_indices, append=-1) == 0, np.roll(window_ids, -1), -1
    )

    def has_multiple_values(values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(
                window_ids[values != values[first_indices[window_ids]]],
                minlength=len(first_indices),
            )
            > 0
        )

    successors = next_ids[first_indices]
    can_extend = (
        ~has_multiple_values(next_ids)
        & (successors >= 0)
        & (frequencies[successors] == frequencies)
    )
    repeated = np.sort(first_indices[has_multiple_values(text_indices)])
    is_last = ~can_extend[window_ids[repeated]]
    return (
        positions[repeated[np.roll(is_last, 1)]],
        positions[repeated[is_last]] + width,
    )


def _spelled(words: WordTokens) -> tuple[str, int]:
    """Encode the words as a string of fixed-width ids, and return it with the digits per word.

    Each digit position uses its own character range, so matches can only start at word boundaries.
    """
    word_ids = words.strings().dictionary_encode().indices.to_numpy()
    digit_positions = np.arange(
        math.ceil(int(word_ids.max(initial=1)).bit_length() / _DIGIT_BITS)
    )
    digits = (word_ids[:, None] >> digit_positions * _DIGIT_BITS) % 2**_DIGIT_BITS
    characters = (digits + (digit_positions + 1) * 2**_DIGIT_BITS).astype("<u2")
    return characters.tobytes().decode("utf-16-le"), len(digit_positions)


def _locate(excerpts: pa.Array, doc_ids: np.ndarray, width: int) -> Columns:
    """Return the word ranges in a shard that duplicate a passage from an earlier document."""
    words = WordTokens(excerpts)
    (starts, ends), (encoded, n_digits) = _find_repeated_passages(
        words, width
    ), _spelled(words)

    matches = []
    passage_offsets = lengths_to_offsets(ends - starts)[:-1]
    for batch in np.split(
        np.arange(len(starts)), run_starts(passage_offsets // _AUTOMATON_WORDS)
    )[1:]:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage_id in batch.tolist():
            automaton.add_word(
                encoded[starts[passage_id] * n_digits : ends[passage_id] * n_digits],
                passage_id,
            )
        automaton.make_automaton()
        matches += automaton.iter(encoded)

    last_digit_indices, passage_ids = np.array(matches, np.int64).reshape(-1, 2).T
    match_ends = last_digit_indices // n_digits + 1
    match_starts = match_ends - (ends - starts)[passage_ids]
    text_indices = words.text_of(match_starts)
    is_duplicate = (match_ends <= words.bounds[text_indices + 1]) & (
        doc_ids[text_indices] > doc_ids[words.text_of(starts)][passage_ids]
    )
    text_indices, starts, ends = merge_ranges(
        words, match_starts[is_duplicate], match_ends[is_duplicate]
    )
    return (
        text_indices,
        starts - words.bounds[text_indices],
        ends - words.bounds[text_indices],
    )


def _remove_spans(row: dict, spans: pa.RecordBatch) -> Output:
    block = TextBlock(row, WordTokens)
    words, (keep_mask, n_removed, removed) = block.units, block.removal(spans)
    return {
        "doc_id": block.doc_ids,
        "n_words": words.counts,
        "n_removed": n_removed,
        "text": join_words(
            words.strings().filter(keep_mask),
            lengths_to_offsets(words.counts - n_removed),
        ),
        "removed": removed,
    }
