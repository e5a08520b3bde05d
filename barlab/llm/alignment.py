"""Align two tokenizations of the same texts by skipping diagonal (one-to-one) runs.

Each token is located by its end byte offset. Offsets shared by both tokenizers split a text into
groups, and two tokens are linked if their byte ranges overlap. Most tokens match one to one, so the
two offset arrays are equal up to an index shift. An exponential search finds the length of each
such run, which is then skipped in one step. The mismatched group that follows is merged token by
token to find the new shift.

Both tokenizers end a token at every word boundary, so each batch's distinct words are aligned once
and the results are concatenated per text.

Alignment needs no shuffle. Counting links shuffles each distinct id pair once per block of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barlab.llm.arrays import (
    lengths_to_offsets,
    pack,
    expand_ranges,
    run_starts,
    unpack,
)
from barlab.llm.blocks import Blocks
from barlab.llm.byte_tokenizers import (
    ByteTokenizer,
    WordTokenCache,
    SpacePrefixedWords,
    TokenizerFile,
)
from barlab.llm.exchange import MESSAGE_SCHEMA, Columns, Exchange, resolve_replies
from barlab.llm.scratch import ScratchSpace
from barlab.llm.tasks import Output, map_batches
from barlab.llm.words import join_words, rebatch_by_size

TOKEN_COLUMNS = ("ids_a", "ids_b", "links_a", "links_b")

_WORD_DEDUP_BYTES = 4 << 20
# Words are aligned in chunks of this size, split into segments that are processed in lockstep.
_ALIGNED_WORDS = 100_000
_SEGMENT_WORDS = 32
_BLOCK_LINKS = 1 << 20
# The separator before a token in ``groups``: at the start of a word, of a group, of a group's B
# side, or anywhere else.
_SEPARATORS = ("", ";", "|", ",")
# The multiplier is odd, so it hashes ids to 32 bits without collisions.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class Alignment(NamedTuple):
    """Ordered links as indices into two end-offset arrays, and a mask of links starting a group."""

    links_a: np.ndarray
    links_b: np.ndarray
    opens: np.ndarray


def align(docs: DataFrame, first: TokenizerFile, second: TokenizerFile) -> DataFrame:
    """Encode each row's space-prefixed ``text`` with tokenizers A and B, and align the tokens.

    The result has ``doc_id``, the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, the tokens
    ``ids_a`` and ``ids_b``, each link's indices into them as ``links_a`` and ``links_b``, and
    ``groups`` as a string such as ``a1,a2|b1;a3|b2,b3``.

    A text has no tokens if it is null or empty, or fails to round-trip through either tokenizer.
    Texts are never truncated. Document ids may be null or duplicated, other columns are ignored,
    and empty input gives an empty result.
    """
    files_broadcast = docs.sparkSession.sparkContext.broadcast(
        [vars(first), vars(second)]
    )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Output]:
        aligner = None
        for batch in rebatch_by_size(batches, _WORD_DEDUP_BYTES):
            aligner = aligner or _Aligner(
                *(TokenizerFile(**fields) for fields in files_broadcast.value)
            )
            yield from aligner.align(batch)

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "try_validate_utf8(text) AS text"
    )
    count_fields = "doc_id long, n_a long, n_b long, n_groups long, n_links long"
    array_fields = ", ".join(f"{name} array<int>" for name in TOKEN_COLUMNS)
    return map_batches(
        texts, align_partition, f"{count_fields}, {array_fields}, groups string"
    )


def with_link_counts(aligned: DataFrame, block_links: int = _BLOCK_LINKS) -> DataFrame:
    """Replace the ``TOKEN_COLUMNS`` from ``align`` with per-row link frequency statistics.

    An id pair's count is the number of rows that link it. ``count_sum`` sums those counts over the
    row's links, and ``n_best`` is the number of its links that have the highest count for their
    A id, including ties. Both are 0 for rows without links. All other columns are materialized and
    passed through.
    """
    spark = aligned.sparkSession
    passthrough = aligned.drop(*TOKEN_COLUMNS, "n_best", "count_sum")
    scratch = ScratchSpace(spark, "token-links")
    schema = "rows binary, size long, pairs binary, lengths binary, gaps binary"
    blocks = Blocks.store(
        map_batches(
            aligned.select(*passthrough.columns, *TOKEN_COLUMNS),
            lambda batches: map(
                _encode_link_block, rebatch_by_size(batches, block_links, "links_a")
            ),
            schema,
        ),
        scratch,
    )
    exchange = Exchange.sized(spark, blocks.size)

    def send_pair_counts(block: dict) -> Output:
        pairs, _, pair_indices, is_first_in_row = _decode_link_block(block)
        return exchange.post(
            block["block"], pairs, np.bincount(pair_indices[is_first_in_row])
        )

    replies = exchange.reply(
        blocks.drop("rows").map(send_pair_counts, MESSAGE_SCHEMA),
        scratch,
        _flag_most_frequent,
    )
    schema = "".join(f"`{name}` {dtype}, " for name, dtype in passthrough.dtypes)
    return blocks.map(_score_links, f"{schema}n_best long, count_sum long", replies)


def skip_diagonals(
    ends_a: np.ndarray, ends_b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray
) -> Alignment:
    """Align two ascending arrays of token end offsets, given some shared token boundaries.

    ``cuts_a`` and ``cuts_b`` split the arrays into non-empty segments and must end with the array
    lengths. Each segment has a cursor ``i`` in A and a ``shift`` to the matching index in B. All
    segments advance in lockstep.
    """
    i = cuts_a[:-1].copy()
    shift = (cuts_b - cuts_a)[:-1]
    stops = cuts_a[1:]
    # Store link (i, j) at index i + j, which strictly increases from one link to the next.
    link_table = np.full(len(ends_a) + len(ends_b), -1, np.int32)
    is_group_start = np.zeros(len(link_table), bool)
    while len(i):
        run_lengths = np.zeros_like(i)
        active = np.arange(len(i))
        window_size = 1
        while len(active):
            probe_a = (i + run_lengths)[active, None] + np.arange(window_size)
            probe_b = probe_a + shift[active, None]
            matches = ends_a.take(probe_a, mode="clip") == ends_b.take(
                probe_b, mode="clip"
            )
            matches &= probe_a < stops[active, None]
            all_match = matches.all(axis=1)
            run_lengths[active] += np.where(
                all_match, window_size, matches.argmin(axis=1)
            )
            active = active[all_match]
            window_size = 2 * window_size
        skipped = expand_ranges(i, run_lengths)
        positions = 2 * skipped + np.repeat(shift, run_lengths)
        link_table[positions], is_group_start[positions] = skipped, True

        has_more = i + run_lengths < stops
        i = (i + run_lengths)[has_more]
        shift = shift[has_more]
        stops = stops[has_more]
        is_group_start[2 * i + shift] = True
        merging = np.arange(len(i))
        idx_a = i.copy()
        idx_b = i + shift
        while len(merging):
            link_table[idx_a + idx_b] = idx_a
            delta = ends_a[idx_a] - ends_b[idx_b]
            i[merging], shift[merging] = idx_a + 1, idx_b - idx_a
            unaligned = np.flatnonzero(delta)
            idx_a = idx_a + (delta < 0)
            idx_b = idx_b + (delta > 0)
            merging = merging[unaligned]
            idx_a = idx_a[unaligned]
            idx_b = idx_b[unaligned]
    positions = np.flatnonzero(link_table >= 0)
    return Alignment(
        link_table[positions],
        positions - link_table[positions],
        is_group_start[positions],
    )


class _Aligner:
    """Per-task aligner for a pair of tokenizers."""

    def __init__(self, *files: TokenizerFile) -> None:
        self._sides = list(map(ByteTokenizer, files))
        self._known = WordTokenCache(self._sides)
        self._n_ids = max(len(tokenizer.tokens) for tokenizer in self._sides)
        id_strings = pa.array(np.arange(self._n_ids)).cast(pa.large_string())
        prefixed_ids = (
            pc.binary_replace_slice(id_strings, 0, 0, sep) for sep in _SEPARATORS
        )
        self._spelled = pa.concat_arrays(list(prefixed_ids))

    def align(self, batch: pa.RecordBatch) -> Iterator[Output]:
        words = SpacePrefixedWords(batch["text"])
        encodings = self._known.encode(words.distinct)
        is_valid = np.logical_and(
            *(ids.value_lengths().to_numpy() > 0 for ids in encodings)
        )
        n_invalid = np.diff(lengths_to_offsets(~is_valid[words.numbers])[words.bounds])
        n_words = np.diff(words.bounds) * (n_invalid == 0)
        valid_indices = np.flatnonzero(is_valid)
        row_by_word = lengths_to_offsets(is_valid)
        word_chunks = np.array_split(
            valid_indices, len(valid_indices) // _ALIGNED_WORDS + 1
        )
        aligned = pa.concat_batches(
            [
                self._align_words([ids.take(chunk) for ids in encodings])
                for chunk in word_chunks
            ]
        )
        chunk_starts = run_starts(lengths_to_offsets(n_words)[:-1] // _ALIGNED_WORDS)
        for doc_indices in np.split(np.arange(len(batch)), chunk_starts[1:]):
            word_indices = words.numbers[
                expand_ranges(words.bounds[doc_indices], n_words[doc_indices])
            ]
            columns = _concat_alignments(
                aligned,
                row_by_word[word_indices],
                lengths_to_offsets(n_words[doc_indices]),
            )
            yield {"doc_id": batch["doc_id"].take(doc_indices), **columns}

    def _align_words(self, encodings: list[pa.ListArray]) -> pa.RecordBatch:
        """Return one alignment row per word. Every word must have tokens from both tokenizers."""
        ids = [encoding.flatten().to_numpy().astype(np.int32) for encoding in encodings]
        token_offsets = [
            lengths_to_offsets(encoding.value_lengths().to_numpy())
            for encoding in encodings
        ]
        ends = [
            np.cumsum(tokenizer.sizes[side_ids])
            for tokenizer, side_ids in zip(self._sides, ids)
        ]
        segment_offsets = np.append(
            np.arange(0, len(encodings[0]), _SEGMENT_WORDS), len(encodings[0])
        )
        *links, is_group_start = skip_diagonals(
            *ends, *(offsets[segment_offsets] for offsets in token_offsets)
        )
        link_offsets = np.searchsorted(links[0], token_offsets[0])
        columns = {
            "n_groups": np.diff(lengths_to_offsets(is_group_start)[link_offsets]),
            "n_links": np.diff(link_offsets),
            "groups": self._groups(
                ids,
                [side_links[is_group_start] for side_links in links],
                sum(token_offsets),
            ),
        }
        for side, side_ids, side_links, side_offsets in zip(
            "ab", ids, links, token_offsets
        ):
            positions = side_links - np.repeat(
                side_offsets[:-1].astype(np.int32), columns["n_links"]
            )
            columns[f"ids_{side}"] = pa.ListArray.from_arrays(side_offsets, side_ids)
            columns[f"links_{side}"] = pa.ListArray.from_arrays(link_offsets, positions)
        return pa.record_batch(columns)

    def _groups(
        self, ids: Columns, group_starts: Columns, offsets: np.ndarray
    ) -> pa.Array:
        """Format each word's groups as a string, using a lookup table of separator-prefixed ids."""
        sizes = [
            np.diff(starts, append=len(side_ids))
            for starts, side_ids in zip(group_starts, ids)
        ]
        interleaved_sizes = np.column_stack(sizes).ravel()
        is_side_b = np.repeat(
            np.arange(len(interleaved_sizes)) % 2 == 1, interleaved_sizes
        )
        separators = np.full(offsets[-1] + 1, _SEPARATORS.index(","), np.int32)
        separators[lengths_to_offsets(interleaved_sizes)[0::2]] = _SEPARATORS.index(";")
        separators[lengths_to_offsets(interleaved_sizes)[1::2]] = _SEPARATORS.index("|")
        separators[offsets] = _SEPARATORS.index("")
        lookup_indices = separators[:-1] * self._n_ids
        lookup_indices[~is_side_b] += ids[0]
        lookup_indices[is_side_b] += ids[1]
        return join_words(self._spelled.take(lookup_indices), offsets, "")


def _concat_alignments(
    words: pa.RecordBatch, indices: np.ndarray, offsets: np.ndarray
) -> dict:
    """Concatenate word alignments. Text ``i`` uses rows ``indices[offsets[i]:offsets[i + 1]]``."""

    def locate_elements(column: str) -> Columns:
        list_offsets = words[column].offsets.to_numpy()
        starts = list_offsets.take(indices)
        ends = list_offsets.take(indices + 1)
        return expand_ranges(starts, ends - starts), ends - starts

    link_indices, n_links = locate_elements("links_a")
    link_offsets = lengths_to_offsets(n_links)[offsets]
    columns = {
        "n_groups": np.diff(
            lengths_to_offsets(words["n_groups"].to_numpy().take(indices))[offsets]
        ),
        "n_links": np.diff(link_offsets),
        "groups": join_words(words["groups"].take(indices), offsets, ";"),
    }
    for side in "ab":
        token_indices, n_tokens = locate_elements(f"ids_{side}")
        ids, starts = words[f"ids_{side}"].values.to_numpy().take(
            token_indices
        ), lengths_to_offsets(n_tokens)
        relative_starts = (
            starts[:-1] - np.repeat(starts[offsets[:-1]], np.diff(offsets))
        ).astype(np.int32)
        positions = words[f"links_{side}"].values.to_numpy().take(
            link_indices
        ) + np.repeat(relative_starts, n_links)
        columns[f"n_{side}"] = np.diff(starts[offsets])
        columns[f"ids_{side}"] = pa.ListArray.from_arrays(starts[offsets], ids)
        columns[f"links_{side}"] = pa.ListArray.from_arrays(link_offsets, positions)
    return columns


def _encode_link_block(rows: pa.RecordBatch) -> Output:
    """Serialize rows as a block, dictionary-encoding links as indices into its distinct ``pairs``.

    The row and pair indices are combined into one sorted sequence, which is delta-encoded as
    ``gaps``.
    """
    lengths = rows["links_a"].value_lengths().to_numpy()

    def get_linked_ids(side: str) -> np.ndarray:
        ids = rows[f"ids_{side}"]
        positions = rows[f"links_{side}"].flatten().to_numpy()
        starts = lengths_to_offsets(ids.value_lengths().to_numpy())[:-1]
        return (
            ids.flatten()
            .to_numpy()[np.repeat(starts, lengths) + positions]
            .astype(np.uint32)
        )

    # Put the hashed A id in the high 32 bits so that all its pairs shuffle to the same task.
    encoded = pc.dictionary_encode(
        (get_linked_ids("a") * _HASH_MULTIPLIER).astype(np.uint64) << 32
        | get_linked_ids("b")
    )
    pairs = encoded.dictionary.to_numpy()
    sorted_keys = np.sort(
        np.repeat(np.arange(len(rows)) * len(pairs), lengths) + encoded.indices
    )
    passthrough = rows.drop_columns(TOKEN_COLUMNS)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, passthrough.schema) as writer:
        writer.write_batch(passthrough)
    packed = map(pack, (pairs, lengths, np.diff(sorted_keys, prepend=-1)))
    return [(sink.getvalue().to_pybytes(), len(pairs), *packed)]


def _decode_link_block(block: dict) -> Columns:
    """Return a block's pairs, row offsets, per-link pair indices and first-in-row pair mask."""
    pairs = unpack(block["pairs"], np.uint64)
    lengths = unpack(block["lengths"])
    gaps = unpack(block["gaps"])
    pair_indices = (
        np.cumsum(gaps) - 1 - np.repeat(np.arange(len(lengths)) * len(pairs), lengths)
    )
    return pairs, lengths_to_offsets(lengths), pair_indices, gaps > 0


def _flag_most_frequent(pairs: np.ndarray, counts: np.ndarray) -> Columns:
    starts = run_starts(pairs >> 32)
    max_counts = np.repeat(
        np.maximum.reduceat(counts, starts), np.diff(starts, append=len(pairs))
    )
    return counts, counts == max_counts


def _score_links(block: dict, replies: pa.RecordBatch) -> Output:
    pairs, offsets, pair_indices, _ = _decode_link_block(block)
    count_sum, n_best = (
        np.diff(lengths_to_offsets(c[pair_indices])[offsets])
        for c in resolve_replies(pairs, replies, 2)
    )
    rows = pa.ipc.open_stream(block["rows"]).read_next_batch()
    return dict(
        zip(rows.column_names, rows.columns), n_best=n_best, count_sum=count_sum
    )
