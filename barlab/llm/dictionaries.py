"""Training of two compression dictionaries, one on toxic text and one on ordinary text.

Like zstandard's own trainer, this fills a dictionary with passages that cover high-scoring n-grams
(Liao et al., 2016). That trainer scores by frequency, but toxic documents consist mostly of
ordinary words, so both dictionaries would be nearly identical. Passages are instead selected
contrastively:

- The toxic dictionary holds spans of toxic text covered by discriminative n-grams, those far more
  frequent in toxic than in ordinary text. A span may be a stem, a word or a sentence of
  individually harmless words.
- The ordinary dictionary holds hard negatives: spans of ordinary text that the toxic dictionary
  would also compress. A window that only shares syllables or words with a toxic passage therefore
  compresses equally well with both.

All processing is byte-level, so text without spaces needs no special handling. N-grams are counted
at every position of every training text, and only the dictionary size limits what is learned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from barlab.llm.arrays import mix64, expand_ranges, run_starts
from barlab.llm.exchange import MESSAGE_SCHEMA, Columns, Exchange
from barlab.llm.scratch import ScratchSpace
from barlab.llm.sieve import BloomFilter
from barlab.llm.tasks import Output, map_batches
from barlab.llm.words import ByteTokens, rebatch_by_size, merge_ranges
from barlab.operators.frames import aggregate, with_expr_columns

# Lengths of the n-grams to count. Longer passages are built by merging their occurrences.
GRAM_BYTES = (6, 8, 12, 20)
N_FOLDS = 4

# Training folds per model (dictionary pair). Each holds out one fold, except the last, which uses
# all of them.
_TRAIN_FOLD_MASK = ~np.eye(N_FOLDS + 1, N_FOLDS, dtype=bool)
# An n-gram key modulo this value encodes the label and fold that it is counted under.
_N_LABEL_FOLD_CELLS = 2 * N_FOLDS
# Weights are summed as fixed-point integers; this value represents a weight of 1.
_FIXED_POINT_SCALE = 1 << 16
# The evidence from repeats of an n-gram within one text saturates at that of this many texts.
_MAX_EVIDENCE = 3
_CHUNK_BYTES = 512 << 10


@dataclass(frozen=True)
class DictionaryConfig:
    """Dictionary size in bytes and thresholds for selecting discriminative n-grams.

    An n-gram's rate in toxic text must exceed ``min_lift`` times its rate in ordinary text. The
    difference must also be significant enough that at most ``chance_passages`` false positives are
    expected.
    """

    dictionary_bytes: int = 110 << 10
    min_lift: float = 20.0
    chance_passages: float = 10.0


@dataclass(frozen=True)
class Dictionaries:
    """The content of the two dictionaries, as newline-terminated passages."""

    toxic: bytes
    ordinary: bytes


def train_dictionaries(
    sample: DataFrame, config: DictionaryConfig
) -> list[Dictionaries]:
    """Train one dictionary pair per held-out fold, followed by one on the full ``sample``.

    ``sample`` is a materialized table of ``text``, ``toxic`` (0 or 1), ``fold`` and ``weight`` (at
    most 1).
    """
    discriminative_ngrams = _find_discriminative_ngrams(sample, config)
    toxic = _select_frequent_passages(
        sample.where("toxic = 1"), _find_toxic_spans, discriminative_ngrams, 1, config
    )
    hard_negative_args = [
        (
            _hash_ngrams(ByteTokens(pa.array(passages, pa.binary())), GRAM_BYTES[0])[0],
            grams,
        )
        for passages, (grams, _) in zip(toxic, discriminative_ngrams)
    ]
    ordinary = _select_frequent_passages(
        sample.where("toxic = 0"),
        _find_hard_negative_spans,
        hard_negative_args,
        0,
        config,
    )
    return [
        Dictionaries(
            *(b"".join(passage + b"\n" for passage in passages) for passages in pair)
        )
        for pair in zip(toxic, ordinary)
    ]


def _hash_ngrams(text: ByteTokens, length: int) -> Columns:
    """Return the hash key and start offset of each n-gram of the given length."""
    starts = expand_ranges(text.bounds[:-1], np.maximum(text.counts - length + 1, 0))
    return (
        text.hashes(length)[starts] // _N_LABEL_FOLD_CELLS * _N_LABEL_FOLD_CELLS,
        starts,
    )


def _find_occurrences(text: ByteTokens, length: int, grams: np.ndarray) -> Columns:
    """Return the start offset and index into ``grams`` of each matching n-gram of this length."""
    keys, starts = _hash_ngrams(text, length)
    gram_indices = pc.index_in(keys, pa.array(grams))
    return starts[gram_indices.is_valid()], gram_indices.drop_null().to_numpy()


def _emit_ngram_counts(
    texts: DataFrame, exchange: Exchange, bloom_filter: BloomFilter | None = None
) -> DataFrame:
    """Emit evidence and occurrence counts per n-gram, optionally pruned by a Bloom filter."""

    def count_ngrams(batch: pa.RecordBatch, text: ByteTokens, length: int) -> Columns:
        keys, starts = _hash_ngrams(text, length)
        selected = bloom_filter.passing(keys) if bloom_filter else slice(None)
        keys, text_ids = keys[selected], text.text_of(starts[selected])
        order = np.argsort(group_keys := keys + mix64(text_ids.view(np.uint64)))
        runs = run_starts(group_keys[order])
        keys, text_ids, n = (
            keys[order[runs]],
            text_ids[order[runs]],
            np.diff(runs, append=len(order)),
        )
        toxic, fold, weight = (
            batch[name].to_numpy()[text_ids] for name in ("toxic", "fold", "weight")
        )
        evidence = _MAX_EVIDENCE * n / (n + _MAX_EVIDENCE - 1)
        counts = (
            np.rint(_FIXED_POINT_SCALE * weight * count).astype(np.int64)
            for count in (evidence, n)
        )
        return keys + (toxic * N_FOLDS + fold).astype(np.uint64), *counts

    def emit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Output]:
        for batch_idx, batch in enumerate(rebatch_by_size(batches, _CHUNK_BYTES)):
            text, sender_id = (
                ByteTokens(batch["text"]),
                TaskContext.get().partitionId() << 32 | batch_idx,
            )
            counts = (count_ngrams(batch, text, length) for length in GRAM_BYTES)
            yield exchange.post(sender_id, *map(np.concatenate, zip(*counts)))

    return map_batches(texts, emit_counts, MESSAGE_SCHEMA)


def _aggregate_by_model(keys: np.ndarray, *columns: np.ndarray) -> Columns:
    """Return the distinct n-grams in sorted ``keys`` and column sums by label, model and n-gram."""
    grams, gram_indices = np.unique(
        keys // _N_LABEL_FOLD_CELLS * _N_LABEL_FOLD_CELLS, return_inverse=True
    )
    cells = np.zeros((len(columns), _N_LABEL_FOLD_CELLS, len(grams)), np.float32)
    cells[:, keys % _N_LABEL_FOLD_CELLS, gram_indices] = columns
    return grams, *(
        _TRAIN_FOLD_MASK
        @ cells.reshape(len(columns), 2, N_FOLDS, len(grams))
        / _FIXED_POINT_SCALE
    )


def _find_discriminative_ngrams(
    sample: DataFrame, config: DictionaryConfig
) -> list[Columns]:
    """Return each model's discriminative n-gram keys and their evidence in toxic text.

    Toxic text is counted first, so that only n-grams frequent enough to reach significance need to
    be counted in the much larger ordinary corpus.
    """
    spark, sizes, n_keys = sample.sparkSession, np.zeros((2, N_FOLDS)), 0
    with_lengths = with_expr_columns(sample, n="octet_length(text)")
    for row in aggregate(
        with_lengths, ["toxic", "fold"], n="sum(n)", size="sum(weight * n)"
    ).collect():
        sizes[row.toxic, row.fold] = row.size
        n_keys += row.n * (len(GRAM_BYTES) if row.toxic else 1)
    sizes = (sizes @ _TRAIN_FOLD_MASK.T + 1)[..., None]
    priors = sizes / sizes.sum(axis=0)
    thresholds = np.log1p(sizes[1] / config.chance_passages)

    def filter_frequent(
        keys: np.ndarray, evidence: np.ndarray, counts: np.ndarray
    ) -> Output:
        starts = run_starts(keys // _N_LABEL_FOLD_CELLS)
        is_frequent = (
            np.add.reduceat(evidence, starts) / _FIXED_POINT_SCALE
            >= (thresholds / -np.log(priors[1])).min()
        )
        return {
            "gram": (
                keys[starts[is_frequent]] // _N_LABEL_FOLD_CELLS * _N_LABEL_FOLD_CELLS
            ).view(np.int64)
        }

    def filter_discriminative(*columns: np.ndarray) -> Output:
        grams, evidence, counts = _aggregate_by_model(*columns)
        # Negative log of the Chernoff bound on the probability of this much evidence for one label.
        observed = np.maximum(evidence, 1e-9) / np.maximum(evidence.sum(axis=0), 1e-9)
        significance = (evidence * np.log(observed / priors)).sum(axis=0)
        has_high_lift = counts[1] / sizes[1] > config.min_lift * counts[0] / sizes[0]
        models, gram_indices = np.nonzero(has_high_lift & (significance > thresholds))
        weights = evidence[1, models, gram_indices]
        return {
            "model": models,
            "entry": grams[gram_indices].view(np.int64),
            "weight": weights,
        }

    scratch = ScratchSpace(spark, "grams")
    exchange = Exchange.sized(spark, n_keys)
    messages = _emit_ngram_counts(sample.where("toxic = 1"), exchange)
    candidates = scratch.store(exchange.reduce(messages, filter_frequent, "gram long"))
    bloom_filter = BloomFilter.of(candidates, candidates.count())
    scratch.discard(candidates)
    messages = _emit_ngram_counts(sample, exchange, bloom_filter)
    discriminative_ngrams = exchange.reduce(
        messages, filter_discriminative, "model long, entry long, weight float"
    )
    # A full dictionary holds one n-gram of each length per byte.
    top_entries = _select_top_entries(
        discriminative_ngrams, f"1 / {len(GRAM_BYTES)}", config
    )
    return [
        (table["entry"].to_numpy().view(np.uint64), table["weight"].to_numpy())
        for table in top_entries
    ]


def _find_toxic_spans(
    text: ByteTokens, grams: np.ndarray, evidence: np.ndarray
) -> Columns:
    """Return the spans covered by discriminative n-grams, trimmed to their high-evidence bytes.

    Bytes with at most half the span's peak evidence are dropped as incidental context.
    """
    scores = np.zeros(len(text), np.float32)
    for length in GRAM_BYTES:
        starts, gram_indices = _find_occurrences(text, length, grams)
        for shift in range(length):
            scores[starts + shift] = np.maximum(
                scores[starts + shift], evidence[gram_indices]
            )
    covered = np.flatnonzero(scores)
    _, starts, ends = merge_ranges(text, covered, covered + 1)
    peak_scores = np.repeat(np.maximum.reduceat(scores, starts), ends - starts)
    core_offsets = covered[scores[covered] > peak_scores / 2]
    return merge_ranges(text, core_offsets, core_offsets + 1)


def _find_hard_negative_spans(
    text: ByteTokens, toxic_grams: np.ndarray, telling_grams: np.ndarray
) -> Columns:
    """Return the spans covered by toxic-passage n-grams that contain no discriminative n-gram."""
    starts, _ = _find_occurrences(text, GRAM_BYTES[0], toxic_grams)
    spans = merge_ranges(text, starts, starts + GRAM_BYTES[0])
    span_tokens = ByteTokens(pa.array(text.excerpts(*spans[1:]), pa.binary()))
    excluded_indices = [
        span_tokens.text_of(_find_occurrences(span_tokens, n, telling_grams)[0])
        for n in GRAM_BYTES
    ]
    return [np.delete(column, np.concatenate(excluded_indices)) for column in spans]


def _select_frequent_passages(
    texts: DataFrame,
    find_spans: Callable[..., Columns],
    args_by_model: Sequence[Columns],
    frequency_threshold: int,
    config: DictionaryConfig,
) -> list[list[bytes]]:
    """Return each model's most frequent passages among those extracted by ``find_spans``.

    A passage's weighted document frequency must exceed ``frequency_threshold``.
    """
    broadcast_args = texts.sparkSession.sparkContext.broadcast(args_by_model)

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Output]:
        for batch in rebatch_by_size(batches, _CHUNK_BYTES):
            for model, (fold_mask, args) in enumerate(
                zip(_TRAIN_FOLD_MASK, broadcast_args.value)
            ):
                train_batch = batch.filter(fold_mask[batch["fold"].to_numpy()])
                text, weights = (
                    ByteTokens(train_batch["text"]),
                    train_batch["weight"].to_pylist(),
                )
                text_ids, starts, ends = find_spans(text, *args)
                occurrences = set(zip(text.excerpts(starts, ends), text_ids.tolist()))
                yield [
                    (model, passage, round(_FIXED_POINT_SCALE * weights[text_id]))
                    for passage, text_id in occurrences
                ]

    passages = map_batches(
        texts, extract_passages, "model long, entry binary, weight long"
    )
    frequencies = aggregate(passages, ["model", "entry"], weight="sum(weight)")
    top_entries = _select_top_entries(
        frequencies.where(f"weight > {frequency_threshold * _FIXED_POINT_SCALE}"),
        "length(entry) + 1",
        config,
    )
    return [table["entry"].to_pylist() for table in top_entries]


def _select_top_entries(
    entries: DataFrame, size_expr: str, config: DictionaryConfig
) -> list[pa.Table]:
    """Return each model's highest-weighted entries that fit within the dictionary size."""
    cumulative_size = (
        f"sum({size_expr}) OVER (PARTITION BY model ORDER BY weight DESC, entry)"
    )
    ranked = with_expr_columns(
        entries.where(f"{size_expr} <= {config.dictionary_bytes}"), used=cumulative_size
    )
    table = ranked.where(f"used <= {config.dictionary_bytes}").toArrow().sort_by("used")
    return [
        table.filter(pc.field("model") == model)
        for model in range(len(_TRAIN_FOLD_MASK))
    ]
