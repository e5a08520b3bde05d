"""Toxicity classification by compression distance to two zstandard dictionaries.

One dictionary is trained on toxic text and one on ordinary text. Each document is split into
overlapping byte windows, and every window is compressed with both. A window's saving is how many
bytes smaller it is with the toxic dictionary. Logistic regression converts the window counts at
several saving thresholds into a probability. Case, punctuation and whitespace are ignored, and
scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, make_valid_utf8, xxhash64

from barlab.llm.arrays import mix64, expand_ranges
from barlab.llm.dictionaries import (
    GRAM_BYTES,
    N_FOLDS,
    DictionaryConfig,
    Dictionaries,
    train_dictionaries,
)
from barlab.llm.scratch import ScratchSpace
from barlab.llm.tasks import Output, map_batches, map_texts
from barlab.llm.words import ByteTokens, WordTokens, fold, join_words, rebatch_by_size
from barlab.operators.frames import aggregate

REJECT_THRESHOLD = 0.7

# Windows overlap by half. They are too short for zstandard to entropy-code, so only matches affect
# their compressed length.
WINDOW_BYTES = 48
# Minimum savings, in bytes, at which windows are counted. Calibration learns each count's weight.
THRESHOLDS = (1, 2, 3, 5, 8, 13)
# Windows are zero-padded to this length. Padding makes a window compressible even with no other
# match, and keeps it out of the last bytes of the input, where zstandard does not look for matches.
PADDED_BYTES = 72

_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "window_log": 22,
    "hash_log": 19,
    "chain_log": 18,
    "search_log": 6,
    "min_match": GRAM_BYTES[0],
    "write_content_size": False,
    "write_dict_id": False,
}
_CHUNK_BYTES = 512 << 10
_WINDOWS_PER_BATCH = 1 << 15
# Near-duplicates in the sample are detected with a bottom-k MinHash over shingles of this length.
_SKETCH_GRAM_BYTES = 24
_SKETCH_SIZE = 15
_RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityTrainingConfig(DictionaryConfig):
    """Training settings. Labelled rows are sampled by hash if there are more than ``max_rows``."""

    max_rows: int = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: Dictionaries
    weights: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic, using all its windows without truncation.

        Null or empty text gets the same score as any text in which no window has a saving.
        """

        def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            compressor_pair = compressors(self.dictionaries)
            for batch in rebatch_by_size(batches, _CHUNK_BYTES):
                yield _logistic(
                    _extract_features(_normalize_texts(batch["text"]), *compressor_pair)
                    @ self.weights
                )

        return map_texts(
            make_valid_utf8(text.cast("string")), score_partition, "double"
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on the full ``text`` of the ``docs`` whose id has ``toxic`` 0 or 1 in ``labels``.

    Calibration uses out-of-fold savings: each text is compressed with dictionaries trained without
    it or its near-duplicates, which together are weighted as one text. Null ids and labels are
    skipped, and null text is treated as empty. Duplicate ``doc_id`` rows resolve to the maximum
    text, and conflicting labels resolve to toxic. If either table is empty, every score is 0.5.
    Other columns are ignored.
    """
    scratch = ScratchSpace(docs.sparkSession, "toxicity")
    sketched_docs = scratch.store(_sample_labelled_docs(docs, labels, config.max_rows))
    sample = scratch.store(_with_weights(sketched_docs))
    *fold_dictionaries, full_dictionaries = train_dictionaries(sample, config)
    weights = _calibrate(sample, fold_dictionaries)
    scratch.discard(sketched_docs, sample)
    return ToxicityModel(full_dictionaries, tuple(weights.tolist()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``. Only ``text`` is read."""
    return docs.where(model.score(col("text")) < threshold)


def compressors(dictionaries: Dictionaries) -> list[zstandard.ZstdCompressor]:
    """Build the compressors for the toxic and ordinary dictionaries, in that order.

    Each dictionary is padded with bytes that never occur in text, so that all back-references into
    either one cost the same to encode.
    """
    contents = dictionaries.toxic, dictionaries.ordinary
    padding = b"\xff" * (1 << (max(map(len, contents)) + PADDED_BYTES).bit_length())
    parameters = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMS)
    compressor_pair = []
    for content in contents:
        dictionary = zstandard.ZstdCompressionDict(
            content + padding, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        compressor_pair.append(
            zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=parameters
            )
        )
    return compressor_pair


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Normalize texts with ``fold`` and put a single space around each word."""
    words = WordTokens(fold(texts))
    joined = join_words(words.strings(), words.bounds)
    empty, space = (pa.scalar(value, joined.type) for value in ("", " "))
    return pc.binary_join_element_wise(empty, joined, empty, space)


def _extract_features(
    texts: pa.Array, *compressor_pair: zstandard.ZstdCompressor
) -> np.ndarray:
    """Return an intercept and per-threshold log window counts and densities per normalized text."""
    text = ByteTokens(texts)
    stride = WINDOW_BYTES // 2
    n_windows = np.maximum((text.counts - 1) // stride, 1)
    text_indices = np.repeat(np.arange(len(texts)), n_windows)
    starts = text.bounds[text_indices] + stride * expand_ranges(
        np.zeros_like(n_windows), n_windows
    )
    lengths = np.minimum(text.bounds[text_indices + 1] - starts, WINDOW_BYTES)
    windows = sliding_window_view(np.pad(text.data, (0, PADDED_BYTES)), PADDED_BYTES)
    savings = np.zeros(len(starts), np.int64)
    for offset in range(0, len(starts), _WINDOWS_PER_BATCH):
        batch_slice = slice(offset, offset + _WINDOWS_PER_BATCH)
        padded = windows[starts[batch_slice]] * (
            np.arange(PADDED_BYTES) < lengths[batch_slice, None]
        )
        toxic_sizes, ordinary_sizes = (
            _compressed_lengths(padded, compressor) for compressor in compressor_pair
        )
        savings[batch_slice] = ordinary_sizes - toxic_sizes
    counts = np.array(
        [
            np.bincount(text_indices[savings >= t], minlength=len(texts))
            for t in THRESHOLDS
        ]
    )
    densities = 25 * counts / (n_windows + 25)
    return np.vstack([np.ones(len(texts)), np.log1p(counts), np.log1p(densities)]).T


def _compressed_lengths(
    windows: np.ndarray, compressor: zstandard.ZstdCompressor
) -> np.ndarray:
    """Compress each row of ``windows`` independently and return the compressed lengths."""
    segments = np.full((len(windows), 2), PADDED_BYTES, np.uint64)
    segments[:, 0] *= np.arange(len(windows), dtype=np.uint64)
    buffer = zstandard.BufferWithSegments(windows.tobytes(), segments.tobytes())
    return np.fromiter(map(len, compressor.multi_compress_to_buffer(buffer)), np.int64)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return one row per sampled id, with its normalized ``text`` and a MinHash ``sketch`` of it.

    The sample is bounded, so it uses at most one partition per core regardless of corpus size.
    """

    def normalize_and_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[Output]:
        for batch in rebatch_by_size(batches, _CHUNK_BYTES):
            texts, sketches = _normalize_texts(batch["text"]), []
            text = ByteTokens(texts)
            for start, size in zip(text.bounds.tolist(), text.counts.tolist()):
                length = min(size, _SKETCH_GRAM_BYTES)
                hashes = np.sort(text.hashes(length, start, start + size - length + 1))
                sketches.append(
                    hashes[np.diff(hashes, prepend=~hashes[0]) != 0][:_SKETCH_SIZE]
                )
            sketches = [sketch.view(np.int64) for sketch in sketches]
            yield dict(
                zip(batch.column_names, batch.columns), text=texts, sketch=sketches
            )

    valid_labels = labels.where("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
    sampled_labels = aggregate(valid_labels, ["doc_id"], toxic="max(int(toxic))")
    sampled_labels = sampled_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = aggregate(
        labelled_docs,
        ["doc_id", "toxic"],
        text="ifnull(make_valid_utf8(max(text)), '')",
    )
    deduplicated = deduplicated.selectExpr("bigint(doc_id) AS doc_id", "toxic", "text")
    deduplicated = deduplicated.coalesce(
        docs.sparkSession.sparkContext.defaultParallelism
    )
    return map_batches(
        deduplicated,
        normalize_and_sketch,
        "doc_id long, toxic int, text string, sketch array<long>",
    )


def _with_weights(sketched_docs: DataFrame) -> DataFrame:
    """Assign each text in a cluster of n near-duplicates a ``weight`` of 1/n and the same ``fold``.

    Otherwise, harmless words in a heavily duplicated toxic text would be learned as a pattern. The
    driver collects only a fixed-size sketch for each row of the bounded sample.
    """
    table = sketched_docs.select("doc_id", "sketch").toArrow()
    hashes = pc.list_flatten(table["sketch"]).to_numpy()
    sizes = pc.list_value_length(table["sketch"]).to_numpy()
    _, hash_ids, doc_freqs = np.unique(hashes, return_inverse=True, return_counts=True)
    order = np.lexsort(
        [hashes, doc_freqs[hash_ids], np.repeat(np.arange(len(table)), sizes)]
    )
    median_idx, most_common_idx = (
        order[np.cumsum(sizes) - 1 - offset] for offset in (sizes // 2, 0)
    )
    n_copies = doc_freqs[hash_ids[median_idx]]
    cluster_keys = np.where(n_copies > 1, hashes[most_common_idx], hashes[median_idx])
    folds = (mix64(cluster_keys.view(np.uint64)) % N_FOLDS).astype(np.int32)
    weights = pa.table(
        {"doc_id": table["doc_id"], "weight": 1 / n_copies, "fold": folds}
    )
    weights = sketched_docs.sparkSession.createDataFrame(weights)
    return sketched_docs.join(broadcast(weights), "doc_id").drop("doc_id", "sketch")


def _calibrate(
    sample: DataFrame, fold_dictionaries: Sequence[Dictionaries]
) -> np.ndarray:
    """Fit a ridge logistic regression to the sample's out-of-fold features with Newton's method."""

    def extract_fold_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Output]:
        fold_compressors = list(map(compressors, fold_dictionaries))
        for batch in rebatch_by_size(batches, _CHUNK_BYTES):
            for fold_id, compressor_pair in enumerate(fold_compressors):
                fold_batch = batch.filter(pc.equal(batch["fold"], fold_id))
                features = _extract_features(
                    fold_batch["text"], *compressor_pair
                ).tolist()
                yield {
                    "toxic": fold_batch["toxic"],
                    "weight": fold_batch["weight"],
                    "features": features,
                }

    schema = "toxic int, weight double, features array<double>"
    feature_table = map_batches(sample, extract_fold_features, schema).toArrow()
    labels = feature_table["toxic"].to_numpy()
    sample_weights = feature_table["weight"].to_numpy()
    weights = np.zeros(1 + 2 * len(THRESHOLDS))
    features = (
        pc.list_flatten(feature_table["features"]).to_numpy().reshape(-1, len(weights))
    )
    for _ in range(50):
        probs = _logistic(features @ weights)
        weighted_features = features.T * sample_weights
        hessian = (
            weighted_features * probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, weighted_features @ (probs - labels) + _RIDGE_PENALTY * weights
        )
        weights -= step / max(1, np.abs(step).max())
    return weights


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
