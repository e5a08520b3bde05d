"""Benchmark contamination detection using SimHash fingerprints of sliding windows.

Item-sized windows starting at every word of every document are fingerprinted and looked up in a
Hamming index of the benchmark items' windows. Candidates are then verified by comparing the exact
weighted shingles of the item and the aligned text. Case and punctuation are ignored throughout.

Window sizes grow geometrically by 25%, with no practical upper limit. Each item is indexed by
windows along its length, using the largest size that fits in its shortest partial copy that still
counts as a match. A verbatim copy therefore has Hamming distance 0, even if its beginning or end is
truncated. A half-size window at each end catches copies with a deletion in the middle.

The documents are scanned once regardless of benchmark size, and the index is a partitioned Spark
table. Two size-bounded Bloom filters prune nearly all fingerprints before the shuffle: one holds
the index keys, and the other holds the items' shingles, to rule out windows that cannot pass
verification. Neither causes false negatives. Only the words around the remaining fingerprints are
shuffled, rather than whole documents.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from barlab.llm import simhash
from barlab.llm.arrays import lengths_to_offsets, expand_ranges, run_starts
from barlab.llm.joins import broadcast_if_few, salted_join
from barlab.llm.scratch import ScratchSpace
from barlab.llm.sieve import BloomFilter
from barlab.llm.simhash import SimHashes
from barlab.llm.tasks import Output, map_batches
from barlab.llm.words import WordTokens, fold, join_words, rebatch_by_size
from barlab.operators.frames import aggregate, with_expr_columns

# Enough sizes for the longest text that Spark can hold.
WINDOW_SIZES = sorted({math.ceil(80 * 1.25**step) for step in range(-20, 75)})

_WINDOWS_PER_LENGTH = 4
# Shorter half-size windows would match by chance too often.
_MIN_HALF_WORDS = 10
_CHUNK_BYTES = 128 << 10
_CHUNK_WORDS = 1 << 15
# Identifies a row even when ids are null or duplicated.
_ROW_KEY = "xxhash64(bigint(doc_id), string(text))"
_EXCERPTS_SCHEMA = """doc_id long, row_key long, first long, text binary, start array<long>,
    key array<long>, fingerprint array<long>"""


@dataclass(frozen=True)
class MatchConfig:
    """Shingle size, similarity threshold and Hamming radius for contamination matching.

    Each occurrence of a shingle is weighted by its length in bytes. Similarity is the weighted Dice
    coefficient of the item's and the window's shingles. A larger ``radius`` finds more edited
    copies but takes longer.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.similarity <= 1 or self.radius < 0:
            raise ValueError("shingle size, similarity or radius is out of range")


class _WindowFamily(NamedTuple):
    """Windows with the same ``size`` and shingle ``width``.

    ``reach`` is the maximum number of words by which an item extends beyond such a window.
    """

    number: int
    size: int
    width: int
    reach: int


def find_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best match of each benchmark item in each document.

    ``docs`` has ``doc_id`` and ``text``, and ``benchmark`` has ``item_id`` and ``text``. Other
    columns are ignored. The output columns are ``doc_id``, ``row_key`` (a hash of id and text),
    ``item_id``, ``similarity``, and the word offsets ``start`` and ``end``. Ties go to the earliest
    match.

    Documents and items are never truncated. Null texts, texts without words and empty tables
    produce no matches. There is no minimum item length, but an item shorter than a shingle must
    occur verbatim. Ids may be null or duplicated; duplicate rows produce one match.
    """
    scratch = ScratchSpace(docs.sparkSession, "benchmark-matches")
    items = scratch.store(_index_items(benchmark, matching))
    windows = items.selectExpr("item", "n_words", "inline(windows)")
    families = aggregate(
        windows, ["family", "size", "width"], reach="max(n_words - size)"
    )
    fingerprints = windows.select("item", "offset", "stored", "family")
    index = simhash.hamming_index(fingerprints, matching.radius)

    def hash_shingles(batch: pa.RecordBatch) -> np.ndarray:
        return WordTokens(batch["words"]).windows(
            matching.shingle_words, keep_short=True
        )[0]

    n_words = items.selectExpr("coalesce(sum(n_words), 0)").first()[0]
    scan = partial(
        _scan,
        families=[_WindowFamily(*row) for row in families.collect()],
        keys=BloomFilter.of(index.select("key"), index.count()),
        shingles=BloomFilter.of(items.select("words"), n_words, hash_shingles),
        similarity=matching.similarity,
    )
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"{_ROW_KEY} AS row_key",
        "make_valid_utf8(text) AS text",
    )
    excerpts = map_batches(texts, scan, _EXCERPTS_SCHEMA)
    excerpts = scratch.store(
        with_expr_columns(excerpts, excerpt="monotonically_increasing_id()")
    )

    probes = excerpts.selectExpr(
        "excerpt", "inline(arrays_zip(start, key, fingerprint))"
    )
    index_hits = simhash.search(probes, index, matching.radius, "excerpt")
    candidates = aggregate(
        index_hits, ["excerpt", "item"], starts="collect_set(start - offset)"
    )
    candidate_pairs = salted_join(
        scratch.store(candidates),
        items.select("item", "item_id", "words"),
        ["item"],
        "excerpt",
    ).join(excerpts.drop("start", "key", "fingerprint"), "excerpt")
    match_keys = ["doc_id", "row_key", "item_id"]
    schema = """doc_id long, row_key long, item_id long, item long, similarity double, start long,
        end long"""
    verified = map_batches(
        candidate_pairs, partial(_verify_candidates, matching=matching), schema
    )
    best_match_expr = (
        "max_by(struct(similarity, start, end), struct(similarity, -start, -end))"
    )
    matches = aggregate(verified, [*match_keys, "item"], best=best_match_expr)
    matches = scratch.store(matches.select(*match_keys, "best.*"))
    scratch.keep_only(matches)
    return matches


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and best ``similarity`` per input row.

    Clean rows have no items and similarity 0. See ``find_matches`` for edge cases such as nulls,
    duplicates and empty tables.
    """
    hits = aggregate(
        find_matches(docs, benchmark, matching),
        ["row_key"],
        item_ids="sort_array(collect_set(item_id))",
        similarity="max(similarity)",
    )
    keys = with_expr_columns(
        docs, row_key=_ROW_KEY, row="monotonically_increasing_id()"
    )
    keys = ScratchSpace(docs.sparkSession, "row-keys").store(
        keys.select("doc_id", "row_key", "row")
    )
    return salted_join(keys, hits, ["row_key"], "row").selectExpr(
        "doc_id",
        "similarity IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(similarity, 0) AS similarity",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the uncontaminated rows of ``docs`` unchanged. See ``find_matches`` for edge cases."""
    return drop_matched(docs, find_matches(docs, benchmark, matching))


def drop_matched(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that do not appear in ``matches``."""
    hits = matches.select("doc_id", "row_key")
    hits = broadcast_if_few(hits.distinct(), hits.count())
    row_key = xxhash64(docs["doc_id"].cast("long"), docs["text"].cast("string"))
    join_condition = docs["doc_id"].eqNullSafe(hits["doc_id"]) & (
        row_key == hits["row_key"]
    )
    return docs.join(hits, join_condition, "anti")


def count_documents_by_item(matches: DataFrame) -> DataFrame:
    """Return the distinct ``n_documents`` and longest match (``n_words``) for each ``item_id``.

    Use this to spot trivial items such as "Yes.", which can remove much of a corpus.
    """
    aggregations = {
        "n_documents": "count(DISTINCT row_key)",
        "n_words": "max(end - start)",
    }
    return aggregate(matches, ["item_id"], **aggregations)


def find_best_window(
    item: Sequence[bytes], words: Sequence[bytes], starts: Sequence[int], width: int
) -> tuple[float, int, int]:
    """Return the similarity, start and end of the best item-length window among ``starts``.

    Similarity is the weighted Dice coefficient: twice the weight of the shared shingles divided by
    the total shingle weight of item and window. Windows are clipped to the bounds of ``words``, and
    the weights are updated incrementally as the window slides.
    """
    width = min(width, len(item))
    item_shingles, text_shingles = (
        list(map(b" ".join, zip(*(tokens[shift:] for shift in range(width)))))
        for tokens in (item, words)
    )
    missing = Counter(item_shingles)
    total = sum(map(len, item_shingles))
    overlap = 0
    left, right, best = 0, 0, (-1.0, 0, 0)
    for offset in sorted(starts):
        start = max(offset, 0)
        end = min(offset + len(item), len(words))
        for shingle in text_shingles[right : (right := max(end - width + 1, start))]:
            missing[shingle] -= 1
            total = total + len(shingle)
            overlap = overlap + len(shingle) * (missing[shingle] >= 0)
        for shingle in text_shingles[left : (left := start)]:
            missing[shingle] += 1
            total = total - len(shingle)
            overlap = overlap - len(shingle) * (missing[shingle] > 0)
        if 2 * overlap / total > best[0]:
            best = 2 * overlap / total, start, end
    return best


def _item_windows(n_words: int, similarity: float) -> dict[int, list[int]]:
    """Return the window offsets, keyed by window size, used to index an item of ``n_words``."""

    def floor_window_size(length: int) -> int:
        return WINDOW_SIZES[bisect_right(WINDOW_SIZES, length) - 1]

    min_match_words = math.ceil(n_words * similarity)
    size = floor_window_size(min_match_words)
    half_size = floor_window_size(max(min_match_words // 2, 1))
    offsets = [
        *range(0, n_words - size, math.ceil(size / _WINDOWS_PER_LENGTH)),
        n_words - size,
    ]
    return {size: offsets} | (
        {half_size: [0, n_words - half_size]} if half_size >= _MIN_HALF_WORDS else {}
    )


def _index_items(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Deduplicate and fingerprint the benchmark items, dropping those without words.

    Each item gets a surrogate key ``item``, its normalized ``words`` and its ``windows``.
    """

    def fingerprint_windows(hashes: np.ndarray, sizes: np.ndarray) -> Iterator[tuple]:
        simhashes = SimHashes(hashes, sizes)
        width = min(len(sizes), matching.shingle_words)
        for size, offsets in _item_windows(len(sizes), matching.similarity).items():
            family = size * matching.shingle_words + width
            for offset, fingerprint in zip(
                offsets, simhashes.of_size(size).view(np.int64)[offsets]
            ):
                yield family, size, width, offset, fingerprint

    def prepare_items(batches: Iterator[pa.RecordBatch]) -> Iterator[Output]:
        for batch in rebatch_by_size(batches, _CHUNK_BYTES):
            words = WordTokens(fold(batch["text"]))
            texts = join_words(words.strings(), words.bounds).to_pylist()
            item_arrays = (
                np.split(values, words.bounds[1:-1])
                for values in (words.hashes(), words.sizes)
            )
            yield [
                (item_id, text, len(sizes), list(fingerprint_windows(hashes, sizes)))
                for item_id, text, hashes, sizes in zip(
                    batch["item_id"].to_pylist(), texts, *item_arrays
                )
                if text
            ]

    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "make_valid_utf8(text) AS text"
    )
    schema = """item_id long, words binary, n_words long,
        windows array<struct<family: long, size: long, width: long, offset: long, stored: long>>"""
    prepared = map_batches(items.distinct(), prepare_items, schema)
    return with_expr_columns(prepared, item="monotonically_increasing_id()")


def _scan(
    batches: Iterator[pa.RecordBatch],
    families: Sequence[_WindowFamily],
    keys: BloomFilter,
    shingles: BloomFilter,
    similarity: float,
) -> Iterator[Output]:
    """Fingerprint every window and yield excerpts around those that pass both Bloom filters."""
    max_window_size = max((family.size for family in families), default=0)
    step = max(_CHUNK_WORDS, max_window_size)
    for batch in rebatch_by_size(batches, _CHUNK_BYTES):
        words = WordTokens(fold(batch["text"]))
        hashes = words.hashes()
        get_weights = cache(partial(_shingle_weights, words, shingles))
        for offset in range(0, len(words), step):
            chunk = slice(offset, offset + step + max_window_size)
            simhashes = SimHashes(hashes[chunk], words.sizes[chunk])
            for family in families:
                probes = _build_probes(
                    simhashes.of_size(family.size)[:step], offset, family, keys
                )
                is_candidate = _is_candidate_window(
                    words, *get_weights(family.width), probes[0], family, similarity
                )
                if is_candidate.any():
                    yield _excerpts(batch, words, probes[:, is_candidate], family)


def _build_probes(
    fingerprints: np.ndarray, offset: int, family: _WindowFamily, keys: BloomFilter
) -> np.ndarray:
    """Return a 3 x n array of start, key and fingerprint for blocks that may be in the index."""
    probes = []
    for block in range(simhash.N_BLOCKS):
        block_keys = simhash.block_keys(fingerprints, family.number, block)
        hits = keys.passing(block_keys)
        probes.append(
            [
                offset + hits,
                block_keys[hits].view(np.int64),
                fingerprints[hits].view(np.int64),
            ]
        )
    return np.hstack(probes)


def _shingle_weights(
    words: WordTokens, shingles: BloomFilter, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word prefix sums of shingle weight, for Bloom filter hits and for misses."""
    hashes, counts = words.windows(width)
    starts = expand_ranges(words.bounds[:-1], counts)
    byte_offsets = lengths_to_offsets(words.sizes + 1)
    hit_weights, miss_weights = np.zeros((2, len(words)), np.int64)
    miss_weights[starts] = byte_offsets[starts + width] - byte_offsets[starts] - 1
    hits = starts[shingles.passing(hashes)]
    hit_weights[hits], miss_weights[hits] = miss_weights[hits], 0
    return lengths_to_offsets(hit_weights), lengths_to_offsets(miss_weights)


def _is_candidate_window(
    words: WordTokens,
    hit_cumsum: np.ndarray,
    miss_cumsum: np.ndarray,
    starts: np.ndarray,
    family: _WindowFamily,
    similarity: float,
) -> np.ndarray:
    """Return a mask of windows that lie within one text and could reach the similarity threshold.

    The upper bound on similarity assumes that the item consists of exactly the Bloom filter hits
    within ``family.reach`` of the window, and lacks only the misses inside the window.
    """
    context_starts = starts - family.reach
    context_ends = starts + family.size + family.reach
    overlap = hit_cumsum.take(context_ends, mode="clip") - hit_cumsum.take(
        context_starts, mode="clip"
    )
    missing = (
        miss_cumsum[starts + max(family.size - family.width + 1, 0)]
        - miss_cumsum[starts]
    )
    is_candidate = (overlap > 0) & (
        2 * overlap + 1 >= similarity * (2 * overlap + missing)
    )
    candidate_starts = starts[is_candidate]
    is_candidate[is_candidate] = (
        candidate_starts + family.size
        <= words.bounds[words.text_of(candidate_starts) + 1]
    )
    return is_candidate


def _excerpts(
    batch: pa.RecordBatch, words: WordTokens, probes: np.ndarray, family: _WindowFamily
) -> Output:
    """Group each text's probes into spans of a few window lengths and return one row per group.

    Each excerpt includes up to ``family.reach`` words of context on either side.
    """
    starts, keys, fingerprints = probes[:, np.argsort(probes[0])]
    text_ids = words.text_of(starts)
    group_starts = run_starts(starts // (_WINDOWS_PER_LENGTH * family.size) + text_ids)
    bounds, text_ids = np.append(group_starts, len(starts)), text_ids[group_starts]
    excerpt_starts = np.maximum(
        starts[group_starts] - family.reach, words.bounds[text_ids]
    )
    excerpt_ends = np.minimum(
        starts[bounds[1:] - 1] + family.size + family.reach, words.bounds[text_ids + 1]
    )
    relative_starts = starts - np.repeat(excerpt_starts, np.diff(bounds))
    list_columns = {"start": relative_starts, "key": keys, "fingerprint": fingerprints}
    return {
        **{name: batch[name].take(text_ids) for name in ("doc_id", "row_key")},
        "first": excerpt_starts - words.bounds[text_ids],
        "text": list(words.excerpts(excerpt_starts, excerpt_ends)),
        **{
            name: pa.ListArray.from_arrays(bounds, values)
            for name, values in list_columns.items()
        },
    }


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], matching: MatchConfig
) -> Iterator[Output]:
    for batch in rebatch_by_size(batches, _CHUNK_BYTES):
        matches = []
        for pair in batch.to_pylist():
            item = pair["words"].split()
            words = pair["text"].split()
            offset = pair["first"]
            similarity, start, end = find_best_window(
                item, words, pair["starts"], matching.shingle_words
            )
            if similarity >= matching.similarity:
                key_values = (
                    pair[name] for name in ("doc_id", "row_key", "item_id", "item")
                )
                matches.append((*key_values, similarity, offset + start, offset + end))
        yield matches
