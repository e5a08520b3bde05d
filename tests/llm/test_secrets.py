import math
import random
import re
import string
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import lit

from barlab.llm import secrets
from barlab.llm.randomness import ENCODINGS, run_randomness_tests
from barlab.llm.secrets import SecretScanner
from tests.llm.texts import to_multiset, generate_text
from tests.test_scale import get_executed_plan

# All keys, tokens and passwords in this file are fake test data.
KEY = "AKIA" + "Q7ZP3M5XK2WD9RTB"
TOKEN = "u8Jk2LqZ0vXw7RbN4mTe9YcA1sHd6GpF"
TEXTS = [
    None,
    "",
    "😀é PassWord = 'correct-horse-battery' and token: short",
    f'{KEY}, AKIASHORT, "api_key":"0123456789abcdef0123" 0123456789abcde',
    "token=token: hiddenbehindafailure, secret=secret=nested-assignment, ſecret=123456789012",
    "0123456789abcdef\n" * 700,
    f"{generate_text(40_000, 'long')} {TOKEN}",
]
NON_SECRET_NAMES = [
    "BaseHTTPRequestHandler",
    "SMTPAuthenticationError",
    "org/licenses/LICENSE-2",
]


def normal_survival_function(z):
    return math.erfc(z / math.sqrt(2)) / 2


def kind(symbol):
    return symbol.isupper(), symbol.islower()


def same_class(a, b):
    return kind(a) == kind(b)


def turns_syllable(a, b):
    return a.isalpha() and b.islower() and (a.lower() in "aeiou") != (b in "aeiou")


@cache
def step_chances(alphabet, fits):
    triples = [(fits(a, b), fits(b, c)) for a, b, c in product(alphabet, repeat=3)]
    return sum(first for first, _ in triples) / len(triples), sum(
        map(all, triples)
    ) / len(triples)


def reference_randomness_tests(token):
    """Return the token's stratum and Bonferroni-corrected p-value."""

    def chi_square_p_value(counts, expected_probs):
        statistic = sum(
            (counts[key] - n * p) ** 2 / (n * p) for key, p in expected_probs.items()
        )
        dof = max(len(expected_probs) - 1, 1)
        variance = 2 / (9 * dof)
        return normal_survival_function(
            ((statistic / dof) ** (1 / 3) - 1 + variance) / math.sqrt(variance)
        )

    def transition_p_value(fits):
        p_single, p_joint = step_chances(alphabet, fits)
        variance = (n - 1) * p_single * (1 - p_single) + 2 * (n - 2) * (
            p_joint - p_single**2
        )
        deviation = sum(map(fits, token, token[1:])) - 0.5 - (n - 1) * p_single
        return (
            normal_survival_function(deviation / math.sqrt(variance)) if variance else 1
        )

    token = token.rstrip("=").replace("-", "+").replace("_", "/")
    encoding = next(enc for enc in ENCODINGS if re.fullmatch(enc.pattern, token))
    n = len(token)
    size = len(alphabet := encoding.alphabet)
    class_probs = {
        key: count / size for key, count in Counter(map(kind, alphabet)).items()
    }
    products = [
        a * b for a, b in pairwise(alphabet.index(c) - (size - 1) / 2 for c in token)
    ]
    p_values = [
        chi_square_p_value(Counter(token), dict.fromkeys(alphabet, 1 / size)),
        chi_square_p_value(Counter(map(kind, token)), class_probs),
        2
        * normal_survival_function(
            max(abs(sum(math.copysign(1, p) for p in products)) - 1, 0)
            / math.sqrt(n - 1)
        ),
        transition_p_value(same_class),
        transition_p_value(turns_syllable),
        2
        * normal_survival_function(
            abs(sum(products)) * 12 / (size**2 - 1) / math.sqrt(n - 1)
        ),
    ]
    return (encoding.name, int(2 * math.log2(n + 0.5))), min(1, 6 * min(p_values))


def reference_reported_tokens(tokens, fdr=0.01):
    strata, reported = defaultdict(dict), set()
    for token in tokens:
        stratum, p_value = reference_randomness_tests(token)
        strata[stratum][token] = p_value
    for p_values in strata.values():
        rounded = sorted(
            10 ** (math.ceil(16 * math.log10(p + 1e-99)) / 16)
            for p in p_values.values()
        )
        significant_ranks = [
            rank for rank, p in enumerate(rounded, 1) if p <= fdr * rank / len(p_values)
        ]
        reported |= {
            token
            for token, p in p_values.items()
            if p > fdr * max([0, *significant_ranks]) / len(p_values)
        }
    return reported


def reference_secret_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(
            [
                ("assign", f"(?ai){assignment_pattern}", 2, 12),
                ("access", "AKIA[A-Z0-9]+", 0, 18),
                ("hex", "[0-9a-f]+", 0, 16),
            ]
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_pattern_spans_match_reference_without_python_udfs(docs):
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (None, KEY)]
    result = secrets.find_secrets(docs(rows))
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result))
    result = result.collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    for doc_id, spans in result:
        assert [
            span for span in spans if span.kind != "random"
        ] == reference_secret_spans(dict(rows)[doc_id])
    assert dict(result)[6] == [("random", len(TEXTS[6]) - len(TOKEN), len(TEXTS[6]))]


def test_reports_random_tokens_and_ignores_structured_tokens(docs):
    rng = random.Random(9)
    keys = [
        "".join(rng.choices(encoding.alphabet, k=length))
        for encoding in ENCODINGS
        for length in (24, 40, 200)
        for _ in range(15)
    ]
    parts = (
        "get set user account manager factory request handler default service".split()
    )
    names = ["".join(word.title() for word in rng.sample(parts, 5)) for _ in range(100)]
    names += [
        sep.join(rng.sample(parts, 5)) for sep in ("", "_", "-", "/") for _ in range(50)
    ]
    names += [
        string.ascii_letters + string.digits,
        "a1B2" * 10,
        "0" * 30,
        "-" * 40,
        "0f" * 20,
    ]
    spans_df = secrets.find_secrets(docs(enumerate(keys + names)))
    flagged_ids = [
        i
        for i, spans in spans_df.collect()
        if any(span.kind == "random" for span in spans)
    ]
    assert sum(i < len(keys) for i in flagged_ids) > 0.97 * len(keys)
    assert sum(i >= len(keys) for i in flagged_ids) < 0.02 * len(names)


def test_reported_tokens_match_reference_randomness_tests_and_cutoffs(docs):
    rng = random.Random(11)
    tokens = {
        "".join(
            rng.choices(
                encoding.alphabet + encoding.alphabet[:9] * bias, k=rng.randint(20, 70)
            )
        )
        for encoding in ENCODINGS
        for bias in (0, 1, 4)
        for _ in range(30)
    }
    rows = list(enumerate([*tokens, *NON_SECRET_NAMES]))
    flagged_df = secrets.find_secrets(docs(rows)).where(
        "array_contains(spans.kind, 'random')"
    )
    reported = {rows[row.doc_id][1] for row in flagged_df.collect()}
    assert reported == reference_reported_tokens([*tokens, *NON_SECRET_NAMES])
    assert 300 < len(reported) < 650 and not reported & set(NON_SECRET_NAMES)


def test_empty_input_returns_empty_result(docs):
    assert secrets.find_secrets(docs([])).isEmpty()


def test_randomness_tests_match_analytical_p_values(spark):
    token = "0123456789" * 2
    result = spark.range(1).select(run_randomness_tests(lit(token))).first()[0]
    assert (result.encoding, result.length) == ("decimal", 20)
    assert result.symbols == pytest.approx(1, abs=1e-6)
    # 3 of the 19 transitions cross the median, and the centred products sum to 2 * 57.75 - 20.25.
    assert result.runs == pytest.approx(
        2 * normal_survival_function((16 - 3 - 1) / math.sqrt(19)), abs=1e-6
    )
    assert result.serial == pytest.approx(
        2 * normal_survival_function(95.25 / 8.25 / math.sqrt(19)), abs=1e-6
    )
    assert result.p_value == 6 * result.runs


def test_cutoffs_scale_with_structured_token_fraction_per_length_bucket(docs):
    rng = random.Random(10)
    keys = [
        "".join(rng.choices("0123456789abcdef", k=n))
        for n in (32, 64)
        for _ in range(10)
    ]
    structured = [f"{n:x}".rjust(32, "a") for n in range(30)]
    scanner = SecretScanner.calibrate(docs(enumerate(keys + structured * 3)), 0.001)
    assert scanner.cutoffs == {"hex:10": pytest.approx(0.001 * 30 / 40), "hex:12": 0}


def test_redaction_masks_overlapping_spans_once(docs):
    docs_df = docs(
        [(1, TEXTS[2]), (2, TEXTS[3]), (3, None), (4, ""), (5, TOKEN), (6, "clean")]
    )
    redacted_df = secrets.redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert dict(to_multiset(redacted_df, "doc_id", "text").keys()) == {
        1: "😀é [SECRET]' and token: short",
        2: '[SECRET], AKIASHORT, "[SECRET]" 0123456789abcde',
        3: None,
        4: "",
        5: "[SECRET]",
        6: "clean",
    }
