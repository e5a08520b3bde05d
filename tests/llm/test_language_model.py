import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit

from barlab.llm import language_model
from tests.llm.texts import to_multiset, generate_text, words_of

START, END = object(), object()


def generate_markov_text(seed):
    """Generate text from a second-order Markov chain with one dominant transition per state."""
    rng, words = random.Random(seed), [0, 1]
    for _ in range(60):
        likely_word = (3 * words[-1] + words[-2]) % 23
        words.append(likely_word if rng.random() < 0.7 else rng.randrange(23))
    return " ".join(f"W{word}" for word in words)


ROWS = [(n, generate_markov_text(n)) for n in range(200)]
ROWS += [
    (200, None),
    (201, ""),
    (202, "É é\u00a0x\x0bw1"),
    (205, "unseen WORDS w1"),
    ROWS[1],
]
ROWS += [(None, "w1 w2 w3"), (206, generate_text(30_000, "long"))]


def is_training_doc(doc_id):
    return doc_id is not None and doc_id % 5 != 0


def extract_trigrams(text):
    tokens = [START, START, *words_of(text, lower=True), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceLanguageModel:
    def __init__(self, texts):
        trigrams = [trigram for text in texts for trigram in extract_trigrams(text)]
        self.counts = Counter(trigram[-n:] for trigram in trigrams for n in (1, 2, 3))
        self.contexts = Counter(
            trigram[-n:-1] for trigram in trigrams for n in (1, 2, 3)
        )
        self.types = len({trigram[-1] for trigram in trigrams})

    def chance(self, trigram, weights):
        probability = 1 / (self.types + 1)
        for n, bucket_weights in enumerate(weights, 1):
            if context_count := self.contexts[trigram[-n:-1]]:
                weight = bucket_weights[context_count.bit_length()]
                probability = (
                    weight * self.counts[trigram[-n:]] / context_count
                    + (1 - weight) * probability
                )
        return probability


@pytest.fixture(scope="module")
def fitted(docs):
    is_training = col("doc_id") % 5 != 0
    corpus = language_model.count_ngrams(docs(ROWS), is_training, block_bytes=4_000)
    return corpus, language_model.fit_weights(corpus)


def test_scores_match_in_memory_reference_model(fitted):
    corpus, weights = fitted
    reference = ReferenceLanguageModel(
        text for doc_id, text in ROWS if is_training_doc(doc_id)
    )
    texts = dict(ROWS)
    scored_rows = language_model.score(corpus, weights).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    for row in scored_rows:
        trigrams, total = extract_trigrams(texts[row.doc_id]), reference.contexts[()]
        counts = [reference.counts[trigram[-1:]] for trigram in trigrams]
        assert row[1:5] == (
            not is_training_doc(row.doc_id),
            len(trigrams),
            sum(map(bool, counts)),
            total,
        )
        base_score = sum(
            math.log10((count + 1) / (total + reference.types + 1)) for count in counts
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-10)
        score = sum(
            math.log10(reference.chance(trigram, weights)) for trigram in trigrams
        )
        assert row.score == pytest.approx(score, rel=1e-10)
        if row.held_out and row.n_tokens == 63:
            assert row.score > row.base_score + 10


def test_weights_maximize_deleted_interpolation_likelihood(fitted):
    corpus, weights = fitted
    roles = to_multiset(corpus.blocks.rows.select("role", explode("doc_ids")))
    texts = dict(ROWS)
    reference = ReferenceLanguageModel(
        texts[doc_id] for role, doc_id in roles.elements() if role == "retained"
    )
    deleted_split = [
        texts[doc_id] for role, doc_id in roles.elements() if role == "deleted"
    ]
    deleted_split = [
        trigram for text in deleted_split for trigram in extract_trigrams(text)
    ]
    for n in (2, 3):
        buckets = Counter(
            reference.contexts[trigram[-n:-1]].bit_length() for trigram in deleted_split
        )
        bucket = max(buckets.keys() - {0}, key=buckets.get)

        def log_likelihood(weight):
            trial_weights = weights[:n].copy()
            trial_weights[-1, bucket] = weight
            return sum(
                math.log(reference.chance(trigram, trial_weights))
                for trigram in deleted_split
            )

        best_weight = max(np.arange(0.01, 1, 0.01), key=log_likelihood)
        assert weights[n - 1, bucket] == pytest.approx(best_weight, abs=0.015)


def test_conditional_probabilities_sum_to_one(fitted):
    reference = ReferenceLanguageModel(
        text for doc_id, text in ROWS if is_training_doc(doc_id)
    )
    vocabulary = [ngram[0] for ngram in reference.counts if len(ngram) == 1] + [
        "never seen"
    ]
    for context in ((START, START), ("w0", "w1"), ("never seen", "w1")):
        total = sum(
            reference.chance((*context, word), fitted[1]) for word in vocabulary
        )
        assert total == pytest.approx(1)


def test_counts_and_scores_ten_megabyte_document_without_truncation(docs):
    words = [
        f"word{n:012d}" for n in random.Random(1).choices(range(500), k=600_000)
    ] + ["last"]
    rows = [(1, " ".join(words)), (2, "last unseen")]
    scored_df = language_model.score_texts(docs(rows), col("doc_id") == 1)
    long_doc, short_doc = sorted(scored_df.collect())
    counts = Counter([*words, END])
    total = counts.total()
    assert long_doc[:5] == (1, False, total, total, total)
    assert short_doc[:5] == (2, True, 3, 2, total)
    base_score = sum(
        n * math.log10((n + 1) / (total + len(counts) + 1)) for n in counts.values()
    )
    assert long_doc.base_score == pytest.approx(base_score, rel=1e-9)
    assert base_score < long_doc.score < 0


def test_handles_empty_training_set_and_empty_input(docs):
    scored_df = language_model.score_texts(docs([(1, "a b")]), lit(False), order=1)
    assert to_multiset(scored_df) == {(1, True, 3, 0, 0, 0.0, 0.0, 1.0): 1}
    assert language_model.score_texts(docs([]), order=1).count() == 0
