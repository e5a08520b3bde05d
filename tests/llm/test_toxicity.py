import math
import random
import re
from functools import cache

import pytest
from pyspark.sql.functions import col

from barlab.llm import toxicity
from barlab.llm.dictionaries import Dictionaries
from tests.llm.texts import to_multiset, generate_text

# Synthetic placeholders for real insults.
INSULTS = "grob snarfle wretchik blort vexmonger skuzz".split()


def insulting(seed, n_words=120, insults=INSULTS):
    rng = random.Random(seed)
    words = generate_text(n_words, seed).split()
    for _ in range(2 + n_words // 60):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def compute_compression_gain(
    dictionaries, window, get_compressors=cache(toxicity.compressors)
):
    padded = window.ljust(toxicity.PADDED_BYTES, b"\0")
    toxic_size, ordinary_size = (
        len(compressor.compress(padded)) for compressor in get_compressors(dictionaries)
    )
    return ordinary_size - toxic_size


def reference_toxicity_score(model, text):
    words = re.findall(r"\w+", (text or "").lower())
    data = f" {' '.join(words)} ".encode()
    starts = range(0, max(len(data) - 24, 1), 24)
    gains = [
        compute_compression_gain(model.dictionaries, data[start : start + 48])
        for start in starts
    ]
    counts = [
        sum(gain >= threshold for gain in gains) for threshold in toxicity.THRESHOLDS
    ]
    features = [
        1,
        *map(math.log1p, [*counts, *(25 * n / (len(gains) + 25) for n in counts)]),
    ]
    return 1 / (
        1 + math.exp(-sum(x * weight for x, weight in zip(features, model.weights)))
    )


@pytest.fixture(scope="module")
def labels(frame):
    return lambda rows: frame("doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(docs, labels):
    sizes = [random.Random(n).choice([20, 120, 600]) for n in range(400)]
    rows = [
        (n, generate_text(size, n) if n % 8 else insulting(n, size))
        for n, size in enumerate(sizes)
    ]
    # Near-duplicates of a toxic document must not cause its benign words to be learned as toxic.
    near_duplicates = [(n, f"{insulting('copied')} own{n}") for n in range(400, 800, 8)]
    label_rows = [(n, int(n % 8 == 0)) for n, _ in rows + near_duplicates]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (8, 0),
        (900, 0),
        (901, 0),
        (999, 1),
        label_rows[3],
    ]
    docs_df = docs(
        [*rows, *near_duplicates, rows[0], (900, None), (901, ""), (None, "no id")]
    )
    return toxicity.fit_toxicity(docs_df, labels(label_rows + edge_case_labels))


def test_classifies_unseen_texts(docs, model):
    toxic = [insulting(n) for n in range(1_000, 1_050)] + [insulting(0, 30_000)]
    toxic += [
        "You GROB, you “Snarfle”!",
        f"{generate_text(3_000, 'late')} {' '.join(INSULTS * 8)}",
    ]
    clean = [generate_text(120, n) for n in range(2_000, 2_200)] + [
        generate_text(30_000, 1),
        generate_text(120, "copied"),
    ]
    clean += [None, "", "?!", "x" * 200_000]
    scores = (
        docs(enumerate(toxic + clean))
        .select("doc_id", model.score(col("text")))
        .collect()
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert sorted(i for i, score in scores if score >= 0.7) == list(range(len(toxic)))


def test_detects_unseen_insult_variants_by_stem(docs, labels):
    def make_text(n):
        variants = [f"plörtz{suffix}{n}" for suffix in ("en", "ig", "ung")]
        return generate_text(120, n) if n % 8 else insulting(n, insults=variants)

    docs_df = docs((n, make_text(n)) for n in range(640))
    model = toxicity.fit_toxicity(
        docs_df, labels((n, int(n % 8 == 0)) for n in range(320))
    )
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert to_multiset(filtered_df, "doc_id") == {(n,): 1 for n in range(640) if n % 8}


def test_insults_appear_only_in_toxic_dictionary(model):
    for insult in INSULTS:
        assert insult.encode() in model.dictionaries.toxic
        assert insult.encode() not in model.dictionaries.ordinary


def compute_holdout_rejection_rates(docs, labels, make_text):
    """Train on 600 documents and return the holdout recall and false positive rate."""
    docs_df = docs((n, make_text(random.Random(n), n % 6 == 0)) for n in range(1_200))
    model = toxicity.fit_toxicity(
        docs_df, labels((n, int(n % 6 == 0)) for n in range(600))
    )
    filtered_df = toxicity.drop_toxic(docs_df.where("doc_id >= 600"), model)
    retained_counts = to_multiset(filtered_df.selectExpr("doc_id % 6 = 0"))
    return 1 - retained_counts[True,] / 100, 1 - retained_counts[False,] / 500


def test_detects_toxic_sentence_made_of_benign_words(docs, labels):
    # A synthetic threat whose individual words are just as frequent in the clean texts.
    sentence = "people like you should never come back here".split()
    vocabulary = sentence * 3 + generate_text(60, "common").split()

    def make_text(rng, is_toxic):
        words = rng.choices(vocabulary, k=80)
        pos = rng.randrange(80)
        return " ".join([*words[:pos], *sentence * is_toxic, *words[pos:]])

    recall, false_positive_rate = compute_holdout_rejection_rates(
        docs, labels, make_text
    )
    assert recall >= 0.95 and false_positive_rate <= 0.01


def test_detects_insult_in_text_without_spaces(docs, labels):
    # Random Chinese characters, with a two-character placeholder for an insult.
    def make_text(rng, is_toxic):
        characters = [chr(0x4E00 + 40 * rng.randrange(500)) for _ in range(200)]
        characters.insert(rng.randrange(200), "咕噜" * is_toxic)
        return "".join(characters)

    recall, false_positive_rate = compute_holdout_rejection_rates(
        docs, labels, make_text
    )
    assert recall >= 0.95 and false_positive_rate <= 0.01


def test_scores_match_per_window_compression_reference(docs, model):
    texts = [
        None,
        "",
        "?!",
        "GROB!",
        "x" * 46,
        "x" * 47,
        *map(insulting, range(30)),
        generate_text(99, 0),
    ]
    scores_df = docs(enumerate(texts)).select("doc_id", model.score(col("text")))
    expected = {
        n: reference_toxicity_score(model, text) for n, text in enumerate(texts)
    }
    assert dict(scores_df.collect()) == pytest.approx(expected)


@pytest.mark.parametrize("n_toxic, n_ordinary", [(5, 5), (5, 14_000), (14_000, 14_000)])
def test_matches_short_words_in_dictionaries_of_any_size(n_toxic, n_ordinary):
    def build_dictionary(n_fillers, target_word):
        return "".join(
            f" {word} \n" for word in [target_word, *map(str, range(n_fillers))]
        ).encode()

    dictionaries = Dictionaries(
        build_dictionary(n_toxic, "grob"), build_dictionary(n_ordinary, "fine")
    )
    for prefix_length in range(43):
        toxic_window, clean_window = (
            f"{'x' * prefix_length} {word} ".encode() for word in ("grob", "fine")
        )
        assert (
            compute_compression_gain(dictionaries, toxic_window)
            > 0
            > compute_compression_gain(dictionaries, clean_window)
        )


def test_sample_is_complete_with_at_most_one_partition_per_core(
    spark, docs, labels, wide_shuffles
):
    rows = [(n, generate_text(5, n)) for n in range(600)]
    sample_df = toxicity._sample_labelled_docs(
        docs(rows * 2), labels((n, n % 2) for n in range(600)), 900
    )
    assert sample_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert to_multiset(sample_df.select("doc_id", "toxic")) == {
        (n, n % 2): 1 for n in range(600)
    }


def test_drops_toxic_rows_and_preserves_other_rows(docs, model):
    docs_df = docs(
        [(1, insulting(1)), (None, insulting(2)), (2, None), (3, "fine"), (3, "fine")]
    )
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df, "doc_id") == {(2,): 1, (3,): 2}


@pytest.mark.parametrize("marks", [[], [(1, 0), (2, 0)]])
def test_drops_no_rows_without_toxic_labels(docs, labels, marks):
    docs_df = docs([(1, insulting(1)), (2, "fine")])
    assert (
        toxicity.drop_toxic(
            docs_df, toxicity.fit_toxicity(docs_df, labels(marks))
        ).count()
        == 2
    )
