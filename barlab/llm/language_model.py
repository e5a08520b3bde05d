"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

With f the maximum-likelihood estimate at a given order, and P uniform at order 0,

    P(word | context) = weight * f(word | context) + (1 - weight) * P(word | shorter context)

The weight depends on the order and on the context's frequency bucket. A tenth of the training texts
is held out (role "deleted"), and expectation-maximisation finds the weights that maximise their
likelihood given the counts of the rest (role "retained"). Scoring then uses the counts of all
training texts, without pruning.

The model grows with the corpus, so it is never collected or broadcast. Texts are split into blocks.
Each block sends its distinct n-grams and their counts to an exchange, which returns corpus totals.
An n-gram is shuffled once per block regardless of its frequency, keyed by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, when, xxhash64

from barlab.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, pack, unpack
from barlab.llm.blocks import Blocks
from barlab.llm.exchange import MESSAGE_SCHEMA, Columns, Exchange, resolve_replies
from barlab.llm.joins import broadcast_if_few
from barlab.llm.scratch import ScratchSpace
from barlab.llm.tasks import Output, map_batches
from barlab.llm.words import WordTokens, rebatch_by_size
from barlab.operators.frames import aggregate, with_expr_columns

# A context's bucket is the bit length of its count; bucket 0 holds unseen contexts.
N_BUCKETS = 64

_BOUNDARY = np.uint64(1)
_HOLDOUT_ONE_IN = 10
_BINS_PER_OCTAVE = 16
_EM_STEPS = 5_000


@dataclass(frozen=True)
class CorpusTotals:
    """Text, token and distinct token (type) counts for a training corpus."""

    texts: int
    tokens: int
    types: int


@dataclass(frozen=True)
class CountedCorpus:
    """Blocks of tokenized texts, with corpus-wide counts of each block's n-grams per order."""

    order: int
    blocks: Blocks
    counts: Sequence[DataFrame]
    training: CorpusTotals
    retained: CorpusTotals


def score_texts(
    docs: DataFrame, train_filter: Column | None = None, order: int = 3
) -> DataFrame:
    """Train on the rows of ``docs`` matching ``train_filter`` (default: all) and score every row.

    ``docs`` requires ``doc_id`` and ``text``; other columns are only used by ``train_filter``,
    where null is treated as false. Tokens are the ASCII-lowercased words plus an end-of-text
    marker, so a null or empty text has one token. Every row is counted and scored in full,
    regardless of length, id or duplicates. Without training text all scores are 0, and empty input
    gives empty output. See ``score`` for the output columns.
    """
    corpus = count_ngrams(docs, train_filter, order)
    return score(corpus, fit_weights(corpus))


def count_ngrams(
    docs: DataFrame,
    train_filter: Column | None = None,
    order: int = 3,
    block_bytes: int = 8 << 20,
) -> CountedCorpus:
    """Tokenize ``docs`` and look up every n-gram's training count, one order at a time."""
    if order < 1:
        raise ValueError("order must be 1 at least")
    scratch = ScratchSpace(docs.sparkSession, "language-model")
    text = coalesce("text", lit(""))
    # Hash on content so duplicates share a split and the weights do not reward memorising them.
    is_held_out = pmod(xxhash64(text), lit(_HOLDOUT_ONE_IN)) == 0
    role = when(is_held_out, "deleted").otherwise("retained")
    role = (
        role if train_filter is None else when(train_filter, role).otherwise("unseen")
    )
    texts = docs.select(
        col("doc_id").cast("long"), text.alias("text"), role.alias("role")
    )
    schema = """role string, n_texts long, size long, doc_ids array<long>, lengths binary,
        vocabulary binary, tokens binary"""
    blocks = map_batches(texts, partial(_tokenize, block_bytes=block_bytes), schema)
    blocks = Blocks.store(blocks, scratch)

    exchange = Exchange.sized(docs.sparkSession, blocks.size)
    role_totals = aggregate(
        blocks.rows, ["role"], texts="sum(n_texts)", tokens="sum(size)"
    ).collect()
    n_types, n_retained_types = _count_distinct_tokens(blocks, exchange)

    def sum_totals(roles: Sequence[str], n_types: int) -> CorpusTotals:
        rows = [row for row in role_totals if row.role in roles]
        return CorpusTotals(
            sum(r.texts for r in rows), sum(r.tokens for r in rows), n_types
        )

    return CountedCorpus(
        order,
        blocks,
        [
            _count_ngrams_of_order(blocks, n, exchange, scratch)
            for n in range(1, order + 1)
        ],
        training=sum_totals(["retained", "deleted"], n_types),
        retained=sum_totals(["retained"], n_retained_types),
    )


def fit_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit the interpolation weights per order and context bucket, lowest order first.

    A held-out token affects its bucket's weight only through the ratio of the two estimates being
    interpolated. Spark therefore aggregates held-out tokens into narrow bins of that ratio. The
    number of bins is bounded, and expectation-maximisation runs on them to convergence.
    """
    scratch = ScratchSpace(corpus.blocks.rows.sparkSession, "held-out-counts")
    tokens = stored = scratch.store(_held_out_counts(corpus))
    tokens = with_expr_columns(tokens, lower=f"1D / {corpus.retained.types + 1}")
    weights = []
    for n in range(1, corpus.order + 1):
        tokens = with_expr_columns(
            tokens,
            bucket=f"if(context_{n} = 0, 0, length(bin(context_{n})))",
            estimate=f"count_{n} / greatest(context_{n}, 1)",
        )
        binned = with_expr_columns(
            tokens.where("bucket > 0"),
            bin=f"floor({_BINS_PER_OCTAVE} * log2(estimate / lower))",
        )
        bins = aggregate(
            binned, ["bucket", "bin"], ratio="avg(estimate / lower)", mass="count(*)"
        )
        weights.append(
            _run_em(*(column.to_numpy() for column in bins.drop("bin").toArrow()))
        )
        weight_expr = (
            f"array({', '.join(f'{w!r}D' for w in weights[-1].tolist())})[bucket]"
        )
        tokens = with_expr_columns(
            tokens, lower=f"lower + {weight_expr} * (estimate - lower)"
        )
    scratch.discard(stored)
    return np.array(weights)


def score(corpus: CountedCorpus, weights: np.ndarray) -> DataFrame:
    """Return one row per text, with its ``doc_id`` and the following columns.

    - ``held_out``: whether the text was excluded from training;
    - ``n_tokens``, ``n_known``: its token count, and how many of its tokens were seen in training;
    - ``train_tokens``: the total number of training tokens;
    - ``base_score``: its baseline log10 probability under a unigram model with add-one smoothing;
    - ``score``: its log10 probability under the interpolated model;
    - ``perplexity``: its per-token perplexity under that model.
    """
    training = corpus.training

    def score_block(block: dict, *replies: pa.RecordBatch) -> Output:
        counts = [
            retained + deleted
            for retained, deleted in _iter_ngram_counts(block, replies)
        ]
        lengths = unpack(block["lengths"])
        starts = lengths_to_offsets(lengths)[:-1]
        probs = np.full(len(counts[0]), 1 / (training.types + 1))
        for count, context_count, bucket_weights in zip(
            counts, _iter_context_counts(counts, starts, training), weights
        ):
            probs += bucket_weights[np.frexp(context_count)[1]] * (
                count / np.maximum(context_count, 1) - probs
            )
        baseline_probs = (counts[0] + 1) / (training.tokens + training.types + 1)
        return {
            "doc_id": block["doc_ids"],
            "held_out": np.full(len(lengths), block["role"] == "unseen"),
            "n_tokens": lengths,
            "n_known": np.add.reduceat(counts[0] > 0, starts, dtype=np.int64),
            "train_tokens": np.full(len(lengths), training.tokens),
            "base_score": np.add.reduceat(np.log10(baseline_probs), starts),
            "score": np.add.reduceat(np.log10(probs), starts),
        }

    schema = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
        base_score double, score double"""
    scores = corpus.blocks.map(score_block, schema, *corpus.counts)
    return with_expr_columns(scores, perplexity="pow(10, -score / n_tokens)")


def _tokenize(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[Output]:
    """Yield single-role blocks of texts, with tokens dictionary-encoded per block."""
    for batch in rebatch_by_size(batches, block_bytes):
        for role in pc.unique(batch["role"]).to_pylist():
            texts = batch.filter(pc.equal(batch["role"], role))
            words = WordTokens(pc.ascii_lower(texts["text"]))
            tokens = np.insert(words.hashes(), words.bounds[1:], _BOUNDARY)
            encoded = pc.dictionary_encode(pa.array(tokens))
            arrays = (
                words.counts + 1,
                encoded.dictionary.to_numpy(),
                encoded.indices.to_numpy(),
            )
            yield [
                (
                    role,
                    len(texts),
                    len(tokens),
                    texts["doc_id"].to_pylist(),
                    *map(pack, arrays),
                )
            ]


def _iter_ngram_hashes(block: dict) -> Iterator[np.ndarray]:
    """Yield hashes of the n-grams ending at each token for n = 1, 2, ..., left-padding texts."""
    tokens = unpack(block["vocabulary"], np.uint64)[unpack(block["tokens"])]
    starts = lengths_to_offsets(unpack(block["lengths"]))[:-1]
    ngrams = tokens
    while True:
        yield ngrams
        contexts = np.roll(ngrams, 1)
        contexts[starts] = _BOUNDARY
        ngrams = mix64(contexts * GOLDEN_GAMMA + tokens)


def _count_ngrams_of_order(
    blocks: Blocks, n: int, exchange: Exchange, scratch: ScratchSpace
) -> DataFrame:
    """Return exchange replies with the retained and deleted counts of each block's n-grams."""

    def send_counts(block: dict) -> Output:
        ngrams = next(islice(_iter_ngram_hashes(block), n - 1, None))
        return exchange.post(block["block"], *_split_counts_by_role(block, ngrams))

    return exchange.reply(
        blocks.drop("doc_ids").map(send_counts, MESSAGE_SCHEMA), scratch
    )


def _count_distinct_tokens(blocks: Blocks, exchange: Exchange) -> tuple[int, int]:
    """Return the vocabulary sizes of the full training set and of the retained split."""

    def send_vocabulary(block: dict) -> Output:
        vocabulary = unpack(block["vocabulary"], np.uint64)
        return exchange.post(block["block"], *_split_counts_by_role(block, vocabulary))

    def count_types(
        keys: np.ndarray, retained: np.ndarray, deleted: np.ndarray
    ) -> Output:
        return [(len(keys), np.count_nonzero(retained))]

    training = blocks.where("role != 'unseen'").drop("doc_ids", "lengths", "tokens")
    type_counts = exchange.reduce(
        training.map(send_vocabulary, MESSAGE_SCHEMA),
        count_types,
        "types long, retained long",
    )
    return type_counts.selectExpr(
        "coalesce(sum(types), 0)", "coalesce(sum(retained), 0)"
    ).first()


def _split_counts_by_role(block: dict, ngrams: np.ndarray) -> Columns:
    keys, counts = np.unique(ngrams, return_counts=True)
    return keys, *(counts * (block["role"] == role) for role in ("retained", "deleted"))


def _iter_ngram_counts(
    block: dict, replies: Sequence[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield, per order, each token's n-gram counts in the retained and deleted splits."""
    return (
        resolve_replies(ngrams, reply, 2)
        for reply, ngrams in zip(replies, _iter_ngram_hashes(block))
    )


def _iter_context_counts(
    counts: list[np.ndarray], starts: np.ndarray, totals: CorpusTotals
) -> Iterator[np.ndarray]:
    """Yield, per order, the count of each token's context, i.e. the preceding (n-1)-gram."""
    yield np.full(len(counts[0]), totals.tokens)
    for lower_order_counts in counts[:-1]:
        context_counts = np.roll(lower_order_counts, 1)
        context_counts[starts] = totals.texts
        yield context_counts


def _held_out_counts(corpus: CountedCorpus) -> DataFrame:
    """Return one row per held-out token, with n-gram and context counts from the retained split."""
    retained = corpus.retained
    column_names = [
        f"{prefix}_{n + 1}"
        for prefix in ("count", "context")
        for n in range(corpus.order)
    ]

    def explode_tokens(block: dict, *replies: pa.RecordBatch) -> Output:
        counts = [
            retained_counts for retained_counts, _ in _iter_ngram_counts(block, replies)
        ]
        starts = lengths_to_offsets(unpack(block["lengths"]))[:-1]
        return dict(
            zip(
                column_names, [*counts, *_iter_context_counts(counts, starts, retained)]
            )
        )

    schema = ", ".join(f"{name} long" for name in column_names)
    held_out = corpus.blocks.where("role = 'deleted'")
    block_ids = broadcast_if_few(held_out.rows.select("block"), held_out.n_blocks)
    replies = (df.join(block_ids, "block", "left_semi") for df in corpus.counts)
    return held_out.map(explode_tokens, schema, *replies)


def _run_em(
    bucket: np.ndarray, ratio: np.ndarray, bin_counts: np.ndarray
) -> np.ndarray:
    """Fit each bucket's weight by expectation-maximisation over binned held-out tokens.

    A pseudocount of 0.5 for each estimate keeps every weight strictly between 0 and 1. Weights of
    buckets without held-out tokens are interpolated from neighbouring buckets.
    """
    token_counts = np.bincount(bucket, bin_counts, N_BUCKETS)
    weights = np.full(N_BUCKETS, 0.5)
    for _ in range(_EM_STEPS):
        weighted_ratio = weights[bucket] * ratio
        expected_counts = np.bincount(
            bucket,
            bin_counts * weighted_ratio / (weighted_ratio + 1 - weights[bucket]),
            N_BUCKETS,
        )
        prev_weights = weights
        weights = (expected_counts + 0.5) / (token_counts + 1)
        if np.abs(weights - prev_weights).max() < 1e-9:
            break
    if token_counts.any():
        weights = np.interp(
            np.arange(N_BUCKETS),
            np.flatnonzero(token_counts),
            weights[token_counts > 0],
        )
    weights[0] = 0
    return weights
