"""Exact substring deduplication across documents, using sharded suffix arrays.

Equal strings are adjacent in a suffix array (Lee et al., 2022). Building a single array over a
large corpus would shuffle many times the corpus size, so the suffixes are first partitioned into
shards such that suffixes starting with the same window always land in the same shard:

1. A window's seed is its minimizer: the substring of about two thirds its width with the smallest
   hash. Equal windows have equal seeds, so a window whose seed occurs in only one document cannot
   be a duplicate.
2. All other windows are sent as excerpts to the segment that owns their seed. If a seed is a hot
   key that could overload a task, its windows are routed by a full-window fingerprint instead.
3. Each shard builds the suffix array of its excerpts blockwise, using a difference cover. In each
   run of suffixes with the same prefix, those outside the earliest document are removed.

Hashes are used only for routing. A byte is removed only on an exact match in the suffix array.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barlab.llm.arrays import mix64, lengths_to_offsets, expand_ranges, run_starts
from barlab.llm.exchange import Columns
from barlab.llm.excerpts import (
    SPANS_TYPE,
    SharedRuns,
    WindowRuns,
    TextBlock,
    compare_in_shards,
    find_key_owners,
    build_text_blocks,
)
from barlab.llm.scratch import ScratchSpace
from barlab.llm.suffix_order import SuffixOrder
from barlab.llm.tasks import Output
from barlab.llm.words import ByteTokens, merge_ranges

# A segment owns the seeds of _SEGMENT_BYTES bytes, each with at most _CROWDED_WINDOWS windows:
# about 0.5 MB in total.
_SEGMENT_BYTES = 4096
_CROWDED_WINDOWS = 1024
_BUCKET_SUFFIXES = 1 << 16
# Number of windows hashed per chunk, small enough to fit in the CPU cache.
_CHUNK = 1 << 15


def remove_repeated_bytes(
    docs: DataFrame,
    width: int = 50,
    block_bytes: int = 2 << 20,
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove every window of ``width`` bytes that also occurs under a smaller ``doc_id``.

    Texts are treated as UTF-8, windows never span documents, and all matching is done against the
    original input. Duplicates within a document are kept. Returns one row per row of ``docs``:
    ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (maximal ``start``, ``end`` ranges;
    zero-based, end-exclusive) and ``kept``, the remaining bytes. ``kept`` is binary because a range
    can end inside a multi-byte character.

    Null text is treated as empty, and long texts are searched in full, in chunks. Rows with the
    same id are not deduplicated against each other. A row with a null id is neither earlier nor
    later than any other and keeps all its bytes. Other columns are ignored, and empty input gives
    empty output. ``block_bytes`` and ``shard_bytes`` control task size and do not affect results.
    """
    if width < 1:
        raise ValueError("width must be 1 at least")
    scratch = ScratchSpace(docs.sparkSession, "repeated-bytes")
    blocks = build_text_blocks(docs, ByteTokens, width, block_bytes, scratch)
    non_empty_blocks = blocks.where("size > 0")
    load_block = partial(TextBlock, kind=ByteTokens, segment_units=_SEGMENT_BYTES)

    def emit_seed_keys(row: dict) -> Columns:
        block = load_block(row)
        return block.claims(_compute_seed_runs(block.units, width))

    def emit_fingerprint_keys(row: dict, seed_owners: pa.RecordBatch) -> Columns:
        block = load_block(row)
        return block.claims(_route_windows(block, seed_owners, width)[1])

    def build_excerpts(
        row: dict, seed_owners: pa.RecordBatch, fingerprint_owners: pa.RecordBatch
    ) -> Output:
        block = load_block(row)
        seed_runs, fingerprint_runs = _route_windows(block, seed_owners, width)
        copies = block.copy_excerpts(
            block.homes(fingerprint_runs, fingerprint_owners), width
        )
        return block.peer_excerpts(seed_runs, width) + copies

    n_seeds = 2 * blocks.size / (width - _seed_bytes(width) + 2)
    by_seed = find_key_owners(non_empty_blocks, emit_seed_keys, n_seeds, scratch)
    by_fingerprint = find_key_owners(
        non_empty_blocks, emit_fingerprint_keys, n_seeds, scratch, by_seed
    )
    find_duplicates = partial(_find_repeated_ranges, width=width)
    spans = compare_in_shards(
        non_empty_blocks,
        build_excerpts,
        find_duplicates,
        shard_bytes,
        scratch,
        by_seed,
        by_fingerprint,
    )
    schema = (
        f"doc_id long, n_bytes long, n_removed long, removed {SPANS_TYPE}, kept binary"
    )
    return blocks.where("piece = 0").map(_remove_spans, schema, spans)


def _seed_bytes(width: int) -> int:
    return 2 * width // 3 // 8 * 8 or (width + 1) // 2


def _compute_seed_runs(text: ByteTokens, width: int) -> WindowRuns:
    """Group all windows into consecutive runs that share a seed."""
    n_candidates = width - _seed_bytes(width) + 1
    runs = []
    for offset in range(0, len(text) + 1, _CHUNK):
        stop = max(offset, min(offset + _CHUNK, len(text) - width + 1))
        min_hashes = text.hashes(_seed_bytes(width), offset, stop + n_candidates - 1)
        span = 1
        while (step := min(span, n_candidates - span)) > 0:
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        starts = run_starts(min_hashes[: stop - offset])
        runs.append((mix64(min_hashes[starts]), offset + starts))
    keys, starts = map(np.concatenate, zip(*runs))

    # Split runs at text boundaries, so that no run extends past its text's last window.
    splits = np.sort(np.append(starts, text.bounds[:-1][text.counts >= width]))
    stops = text.bounds[text.text_of(splits) + 1] - width + 1
    counts = np.minimum(np.diff(splits, append=len(text)), stops - splits)
    splits = splits[counts > 0]
    counts = counts[counts > 0]
    return WindowRuns(
        keys[np.searchsorted(starts, splits, "right") - 1], splits, counts
    )


def _route_windows(
    block: TextBlock, seed_owners: pa.RecordBatch, width: int
) -> tuple[SharedRuns, WindowRuns]:
    """Split shared windows into those routed by seed and, for hot seeds, by fingerprint."""
    shared_runs = block.homes(_compute_seed_runs(block.units, width), seed_owners)
    hot_runs = shared_runs.where(shared_runs.totals > _CROWDED_WINDOWS)
    starts = expand_ranges(hot_runs.starts, hot_runs.counts)
    fingerprint_runs = WindowRuns(
        block.units.hashes_at(width, starts), starts, np.ones_like(starts)
    )
    return shared_runs.where(shared_runs.totals <= _CROWDED_WINDOWS), fingerprint_runs


def _find_repeated_ranges(texts: pa.Array, doc_ids: np.ndarray, width: int) -> Columns:
    """Find the ranges of windows in a shard that also occur in an earlier document.

    Identical excerpts share one result within the first document that contains them, and another
    across all later documents. Only one representative of each group is therefore added to the
    suffix array, however often a passage is duplicated.
    """
    text_codes = texts.dictionary_encode().indices.to_numpy()
    is_later = (
        doc_ids > doc_ids[np.unique(text_codes, return_index=True)[1]][text_codes]
    )
    _, representatives, group_ids = np.unique(
        2 * text_codes + is_later, return_index=True, return_inverse=True
    )
    text_indices, starts, ends = _find_duplicate_windows(
        texts.take(representatives), doc_ids[representatives], width
    )
    lower, upper = (
        np.searchsorted(text_indices, group_ids, side) for side in ("left", "right")
    )
    range_indices = expand_ranges(lower, upper - lower)
    return (
        np.repeat(np.arange(len(texts)), upper - lower),
        starts[range_indices],
        ends[range_indices],
    )


def _find_duplicate_windows(
    texts: pa.Array, doc_ids: np.ndarray, width: int
) -> Columns:
    """Return the text index, start and end of each range of windows seen in an earlier document."""
    text = ByteTokens(texts)
    counts = np.maximum(text.counts - width + 1, 0)
    positions = expand_ranges(text.bounds[:-1], counts)

    # Assign equal windows the same id. Their run in the suffix array can span bucket boundaries.
    window_ids = np.zeros(len(text), np.int32)
    previous = positions[:1]
    for bucket in SuffixOrder(text.data).buckets(positions, _BUCKET_SUFFIXES):
        changes = text.changes(np.concatenate([previous, bucket]), width)
        window_ids[bucket], previous = (
            window_ids[previous] + np.cumsum(changes),
            bucket[-1:],
        )
    window_ids = window_ids[positions].astype(np.intp)
    window_doc_ids = np.repeat(doc_ids, counts)
    min_doc_ids = np.full(len(positions) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, window_ids, window_doc_ids)

    duplicate_starts = positions[window_doc_ids > min_doc_ids[window_ids]]
    text_indices, starts, ends = merge_ranges(
        text, duplicate_starts, duplicate_starts + width
    )
    return (
        text_indices,
        starts - text.bounds[text_indices],
        ends - text.bounds[text_indices],
    )


def _remove_spans(row: dict, spans: pa.RecordBatch) -> Output:
    block = TextBlock(row, ByteTokens)
    keep_mask, n_removed, removed = block.removal(spans)
    n_bytes = block.units.counts
    kept = np.split(
        block.units.data[keep_mask], lengths_to_offsets(n_bytes - n_removed)
    )[1:-1]
    return {
        "doc_id": block.doc_ids,
        "n_bytes": n_bytes,
        "n_removed": n_removed,
        "removed": removed,
        "kept": [doc_bytes.tobytes() for doc_bytes in kept],
    }
