"""Detect near-duplicate documents with an inverted-index join on MinHash signatures.

Each distinct text is indexed under every (coordinate, value) of its signature. Two texts collide in
a coordinate with probability equal to their Jaccard similarity, so pairs with at least
``min_matches`` collisions are candidates. Candidates are verified on their full shingle sets.

- **Prefix filtering.** With each text's posting lists sorted by length, two texts with enough
  collisions share a list before the last ``min_matches - 1`` lists of either. Only those prefixes
  are used to form candidate groups, so long lists caused by boilerplate add no cost.
- **List skipping.** Within a candidate group, a text's short lists are merged, and its long lists
  are only probed for the candidates found. Candidates already in the same component are skipped.
  Candidate pairs are never shuffled: a task returns only the edges that merge components.

A candidate group too large for one task is hash-partitioned into blocks in two different ways,
which connects a dense cluster of any size at linear cost. All members outside its largest component
are then compared against every block, so that no edge is missed.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barlab.llm.arrays import mix64, odd_constants, lengths_to_offsets, expand_ranges
from barlab.llm.blocks import Blocks
from barlab.llm.components import connected_components, with_component
from barlab.llm.exchange import MESSAGE_SCHEMA, Columns, Exchange, resolve_replies
from barlab.llm.joins import (
    broadcast_if_few,
    with_duplicate_groups,
    replicate_to_tiles,
    salted_join,
    with_cost_bins,
    deduplicate_keys,
)
from barlab.llm.scratch import ScratchSpace
from barlab.llm.tasks import Output, deal, map_batches, map_groups
from barlab.llm.words import WordTokens, shingle_set, rebatch_by_size
from barlab.operators.frames import aggregate, with_expr_columns

_TILE_KEYS = ["anchor", "low_block", "high_block"]
_BLOCK_BYTES = 8 << 20
# Sized so that shingle hashes stay in the CPU cache across all coordinates.
_SKETCH_BYTES = 256 << 10
_SKETCH_HASHES = 64 << 10


@dataclass(frozen=True)
class MinHashConfig:
    """Matching thresholds and task sizing for near-duplicate detection.

    ``miss_rate`` bounds the false-negative probability for a pair exactly at the ``similarity``
    threshold; it falls steeply for more similar pairs. ``tile_rows`` and ``tile_bytes`` size the
    blocks of texts that a task compares, and do not affect results.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 128
    miss_rate: float = 1e-6
    tile_rows: int = 1024
    tile_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "shingles need a word at least, and similarity must be in (0, 1]"
            )
        if self.min_matches < 1:
            raise ValueError("too few coordinates for this similarity and miss rate")

    @property
    def min_matches(self) -> int:
        """The highest collision threshold that satisfies ``miss_rate``, from the binomial CDF."""
        n, p = self.coordinates, self.similarity
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(miss_prob <= self.miss_rate for miss_prob in accumulate(pmf))


def near_duplicate_groups(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Group documents whose shingle sets meet the Jaccard threshold, directly or transitively.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than a shingle counts
    as one shingle. A null or blank text has no shingles and matches nothing. The result has one row
    per ``doc_id``, with ``n_shingles``, ``component_id`` (the group's smallest id), ``kept``
    (whether the document has that id) and ``n_rows``.

    Rows that share an id are treated as one document and counted in ``n_rows``; if their texts
    differ, the one with the smallest digest is used. Rows with a null id are dropped. Texts are
    never truncated. Other columns are ignored, and empty input gives empty output.
    """
    scratch = ScratchSpace(docs.sparkSession, "near-duplicates")
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )
    texts = texts.where("doc_id IS NOT NULL")
    schema = """doc_id array<long>, digest array<binary>, n_shingles array<long>,
        n_bytes array<long>, postings binary, size long"""
    sketch = partial(_sketch_block, settings=settings)
    blocks = map_batches(
        texts,
        lambda batches: map(sketch, rebatch_by_size(batches, _BLOCK_BYTES)),
        schema,
    )
    blocks = Blocks.store(blocks, scratch)
    documents = aggregate(
        blocks.rows.selectExpr(
            "inline(arrays_zip(doc_id, digest, n_shingles, n_bytes))"
        ),
        ["doc_id"],
        digest="min(digest)",
        n_shingles="coalesce(min_by(n_shingles, digest), 0)",
        size="max(n_bytes)",
        n_rows="count(*)",
    )
    documents = scratch.store(with_duplicate_groups(documents, "doc_id"))
    canonical_docs = documents.where("doc_id = original").select("doc_id", "size")
    heads = scratch.store(
        _prefix_heads(blocks, settings, scratch).join(canonical_docs, "doc_id")
    )
    members = scratch.store(_assign_anchors(heads))
    scratch.keep_only(documents, members)

    components = _cluster_verified_pairs(members, texts, settings, scratch)
    scratch.keep_only(documents)
    return with_component(documents, components, "original", "doc_id").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(component, doc_id) = doc_id AS kept",
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, with all its columns.

    Repeated rows are deduplicated. Rows with a null id or without words are all kept. See
    ``near_duplicate_groups`` for the handling of long texts and empty input.
    """
    groups = near_duplicate_groups(docs, settings).where("NOT kept OR n_rows > 1")
    groups = ScratchSpace(docs.sparkSession, "surplus-documents").store(
        groups.select("doc_id", "kept")
    )
    canonical_docs = docs.join(
        broadcast_if_few(groups.where("NOT kept").select("doc_id")), "doc_id", "anti"
    )
    return deduplicate_keys(canonical_docs, groups.where("kept").select("doc_id")).to(
        docs.schema
    )


def _digest(lowercased: bytes) -> bytes:
    return hashlib.blake2b(lowercased, digest_size=16).digest()


def _compute_posting_keys(
    shingles: np.ndarray, counts: np.ndarray, n_coordinates: int
) -> np.ndarray:
    """Return one key per signature (coordinate, value) for each text that has shingles."""
    starts = lengths_to_offsets(counts)[:-1][counts > 0]
    multipliers = odd_constants(n_coordinates, seed=2)
    step = max(1, _SKETCH_HASHES // max(len(shingles), 1))
    signatures = [
        np.minimum.reduceat(
            multipliers[offset : offset + step, None] * shingles, starts, axis=1
        )
        for offset in range(0, n_coordinates, step)
    ]
    return mix64(np.vstack(signatures).T + multipliers)


def _sketch_block(block: pa.RecordBatch, settings: MinHashConfig) -> Output:
    """Sketch a block of texts into one row of per-text metadata arrays and packed posting keys."""
    digests, n_shingles, postings = [], [], []
    for batch in rebatch_by_size([block], _SKETCH_BYTES):
        lowercased = pc.ascii_lower(batch["text"])
        shingles, counts = WordTokens(lowercased).windows(
            settings.shingle_words, keep_short=True
        )
        postings.append(_compute_posting_keys(shingles, counts, settings.coordinates))
        shingles_per_text = np.split(shingles, lengths_to_offsets(counts)[1:-1])
        for text, hashes in zip(
            lowercased.cast(pa.large_binary()).to_pylist(), shingles_per_text
        ):
            digests.append(_digest(text) if len(hashes) else None)
            n_shingles.append(
                len(hashes) and 1 + np.count_nonzero(np.diff(np.sort(hashes)))
            )
    ids = block["doc_id"].to_pylist()
    sizes = pc.binary_length(block["text"]).to_pylist()
    postings = np.vstack(postings)
    return [(ids, digests, n_shingles, sizes, postings.tobytes(), postings.size)]


def _get_block_postings(
    block: dict, settings: MinHashConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and posting keys of a block's texts that have shingles."""
    ids = np.array(block["doc_id"])[np.array(block["n_shingles"]) > 0]
    return ids, np.frombuffer(block["postings"], np.uint64).reshape(
        -1, settings.coordinates
    )


def _prefix_heads(
    blocks: Blocks, settings: MinHashConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``head`` (smallest id) of every shared posting list in each document's prefix.

    Each block sends its member count per list to the exchange and receives the list's global length
    and head. Even a heavily skewed list therefore takes only one entry per block.
    """
    n_prefix = settings.coordinates - settings.min_matches + 1

    def merge_list_stats(
        starts: np.ndarray, lengths: np.ndarray, heads: np.ndarray
    ) -> Columns:
        return np.add.reduceat(lengths, starts), np.minimum.reduceat(heads, starts)

    def zero_singleton_heads(
        keys: np.ndarray, lengths: np.ndarray, heads: np.ndarray
    ) -> Columns:
        return lengths, heads * (lengths > 1)

    exchange = Exchange.sized(blocks.rows.sparkSession, blocks.size, merge_list_stats)

    def send_postings(block: dict) -> Output:
        ids, postings = _get_block_postings(block, settings)
        members = np.repeat(ids, settings.coordinates)
        return exchange.post(
            block["block"], postings.ravel(), np.ones_like(members), members
        )

    def select_prefix_heads(block: dict, replies: pa.RecordBatch) -> Output:
        ids, postings = _get_block_postings(block, settings)
        list_stats = resolve_replies(postings.ravel(), replies, 2)
        lengths, heads = (column.reshape(postings.shape) for column in list_stats)
        prefix = np.argsort(lengths, axis=1, kind="stable")[:, :n_prefix]
        rows, positions = np.nonzero(np.take_along_axis(lengths, prefix, axis=1) > 1)
        return sorted(
            set(zip(ids[rows].tolist(), heads[rows, prefix[rows, positions]].tolist()))
        )

    blocks = blocks.drop("digest", "n_bytes")
    replies = exchange.reply(
        blocks.map(send_postings, MESSAGE_SCHEMA), scratch, zero_singleton_heads
    )
    return blocks.map(select_prefix_heads, "doc_id long, head long", replies)


def _assign_anchors(heads: DataFrame) -> DataFrame:
    """Return ``anchor``, ``doc_id`` and ``size``, giving all members of a posting list one anchor.

    The anchor is the candidate group's key: the smallest head of the list's head document. This
    merges the many lists of a duplicate cluster, so each of its texts is shuffled about once.
    """
    anchors = aggregate(heads, ["doc_id"], anchor="min(head)").toDF("head", "anchor")
    anchored = salted_join(heads, anchors, ["head"], "doc_id")
    return anchored.selectExpr(
        "coalesce(anchor, head) AS anchor", "doc_id", "size"
    ).distinct()


def _cluster_verified_pairs(
    members: DataFrame, texts: DataFrame, settings: MinHashConfig, scratch: ScratchSpace
) -> DataFrame:
    """Verify candidate pairs and return the connected components of the resulting edges."""

    def block_count_expr(n: str, size: str) -> str:
        return f"ceil(greatest(({n}) / {settings.tile_rows}, ({size}) / {settings.tile_bytes}))"

    def find_edges(tiles: DataFrame) -> DataFrame:
        tiles = scratch.store(
            tiles.select(*_TILE_KEYS, "block", "component", "doc_id", "size")
        )
        cost = f"1 / {settings.tile_rows} + size / {settings.tile_bytes}"
        tiles, n_bins = with_cost_bins(tiles, _TILE_KEYS, cost)
        tile_texts = deal(
            texts.join(broadcast_if_few(tiles.drop("size")), "doc_id"), "turn", n_bins
        )
        join_tile = partial(_join_tile, settings=settings)
        # Materialize so that the next step does not start a second Python worker in the same task.
        return scratch.store(
            map_groups(tile_texts, ["turn", *_TILE_KEYS], join_tile, "a long, b long")
        )

    n_blocks = block_count_expr("count(*)", "sum(size)")
    group_sizes = aggregate(members, ["anchor"], n="count(*)", n_blocks=n_blocks)
    candidates = scratch.store(
        salted_join(members, group_sizes.where("n > 1"), ["anchor"], "doc_id", "inner")
    )
    partitioned = with_expr_columns(
        candidates, deal="explode(sequence(0, int(n_blocks > 1)))", component="doc_id"
    )
    partitioned = with_expr_columns(
        partitioned, block="deal * n_blocks + pmod(xxhash64(doc_id, deal), n_blocks)"
    )
    diagonal_tiles = with_expr_columns(
        partitioned, low_block="block", high_block="block"
    )
    components = connected_components(find_edges(diagonal_tiles))

    large_groups = candidates.where("n_blocks > 1").select(members.columns)
    if large_groups.isEmpty():
        return components
    large_groups = large_groups.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    )
    large_groups = scratch.store(
        with_expr_columns(large_groups, component="coalesce(component, doc_id)")
    )
    block_counts = aggregate(
        aggregate(
            large_groups, ["anchor", "component"], n="count(*)", size="sum(size)"
        ),
        ["anchor"],
        core="max(struct(n, size, component))",
        n="sum(n)",
        size="sum(size)",
    ).selectExpr(
        "anchor",
        "core.component AS largest",
        f"{block_count_expr('core.n', 'core.size')} AS n_inner",
        f"{block_count_expr('n - core.n', 'size - core.size')} AS n_outer",
    )
    block_assignments = with_expr_columns(
        salted_join(
            large_groups,
            block_counts.where("n_outer > 0"),
            ["anchor"],
            "doc_id",
            "inner",
        ),
        block="""if(component = largest, n_outer + pmod(xxhash64(doc_id), n_inner),
            pmod(xxhash64(doc_id), n_outer))""",
    )
    tiles = replicate_to_tiles(
        block_assignments, "n_outer + if(component = largest, 0, n_inner)"
    )
    return connected_components(components.union(find_edges(tiles)))


def _join_tile(tile: pa.RecordBatch, settings: MinHashConfig) -> Output:
    """Return edges connecting all similar texts in a tile's two blocks, which may be the same."""
    low_block, high_block = (
        tile[name][0].as_py() for name in ("low_block", "high_block")
    )
    lowercased = pc.ascii_lower(tile["text"]).cast(pa.large_binary())
    texts, row_by_id = lowercased.to_pylist(), {}
    for row, doc_id in enumerate(tile["doc_id"].to_pylist()):
        has_min_digest = doc_id not in row_by_id or _digest(texts[row]) < _digest(
            texts[row_by_id[doc_id]]
        )
        if has_min_digest and texts[row].strip():
            row_by_id[doc_id] = row
    ids = list(row_by_id)
    rows = list(row_by_id.values())
    blocks, components = (
        tile[name].to_numpy()[rows] for name in ("block", "component")
    )
    shingles, counts = WordTokens(lowercased.take(rows)).windows(
        settings.shingle_words, keep_short=True
    )
    keys, list_ids = np.unique(
        _compute_posting_keys(shingles, counts, settings.coordinates),
        return_inverse=True,
    )

    is_pending = blocks == high_block
    indexed_lists = list_ids[is_pending].ravel()
    members = np.flatnonzero(is_pending)[
        np.argsort(indexed_lists) // settings.coordinates
    ]
    lengths = np.bincount(indexed_lists, minlength=len(keys))
    starts = lengths_to_offsets(lengths)
    min_matches = settings.min_matches
    is_similar = _make_jaccard_verifier([texts[row] for row in rows], settings)
    edges = []
    for query in np.flatnonzero(blocks == low_block).tolist():
        is_pending[query], query_lists = False, list_ids[query]
        prefix, suffix = np.split(
            np.argsort(lengths[query_lists]), [len(query_lists) - min_matches + 1]
        )
        merged = members[
            expand_ranges(starts[query_lists[prefix]], lengths[query_lists[prefix]])
        ]
        prefix_matches = np.bincount(merged, minlength=len(ids))
        candidates = np.flatnonzero(
            (prefix_matches > 0) & is_pending & (components != components[query])
        )
        suffix_matches = (list_ids[candidates][:, suffix] == query_lists[suffix]).sum(
            axis=1
        )
        for candidate in candidates[
            prefix_matches[candidates] + suffix_matches >= min_matches
        ].tolist():
            if components[candidate] != components[query] and is_similar(
                query, candidate
            ):
                components[components == components[candidate]] = components[query]
                edges.append((ids[query], ids[candidate]))
    return edges


def _make_jaccard_verifier(
    texts: Sequence[bytes], settings: MinHashConfig
) -> Callable[[int, int], bool]:
    """Return a predicate testing two texts, by index, against the Jaccard threshold.

    The check is exact and uses unhashed shingles. Each set is cached as its symmetric difference
    from that of a median-length pivot text, which is small for near duplicates. The symmetric
    difference of two such deltas equals that of the original sets.
    """
    numerator, denominator = Fraction(str(settings.similarity)).as_integer_ratio()
    pivot = shingle_set(
        sorted(texts, key=len)[len(texts) // 2].split(), settings.shingle_words
    )

    @cache
    def get_size_and_delta(index: int) -> tuple[int, set[bytes]]:
        shingles = shingle_set(texts[index].split(), settings.shingle_words)
        return len(shingles), shingles ^ pivot

    def is_similar(left: int, right: int) -> bool:
        (left_size, left_delta), (right_size, right_delta) = get_size_and_delta(
            left
        ), get_size_and_delta(right)
        diff_size = (
            len(left_delta) + len(right_delta) - 2 * len(left_delta & right_delta)
        )
        return (left_size + right_size - diff_size) * denominator >= (
            left_size + right_size + diff_size
        ) * numerator

    return is_similar
