"""Statistical tests of token randomness, implemented with built-in Spark functions.

The token's encoding is inferred from its characters. Six tests then compare the token with uniform,
independent draws from that encoding's alphabet (Knuth, Seminumerical Algorithms, 3.3.2):

- chi-squared uniformity over the symbols;
- chi-squared uniformity over digits, uppercase and lowercase, which has power on short tokens;
- the number of runs above and below the midpoint of the alphabet;
- the number of runs of digits, uppercase and lowercase, which is too low in names and paths;
- the number of runs of vowels and consonants, which is too high in words;
- the serial correlation of adjacent symbols.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    cbrt,
    coalesce,
    exp,
    expr,
    greatest,
    instr,
    least,
    lit,
    regexp_count,
    replace,
    signum,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
    zip_with,
)

from barlab.llm.expressions import let, total


@dataclass(frozen=True)
class Encoding:
    name: str
    alphabet: str
    pattern: str


_BASE62 = ascii_uppercase + ascii_lowercase + digits
_CHAR_CLASSES = ("[A-Z]", "[a-z]", "[0-9+/]")
_VOWEL = "[aeiou]"
_CONSONANT = "[b-df-hj-np-tv-z]"
# Adjacent symbol pairs counted by two of the runs tests. Natural language has an excess of them.
_TRANSITION_PATTERNS = {
    "class_runs": "|".join(char_class * 2 for char_class in _CHAR_CLASSES),
    "vowel_runs": f"(?i:{_VOWEL}){_CONSONANT}|(?i:{_CONSONANT}){_VOWEL}",
}

# The first matching encoding is used. Single-case encodings require a digit, so that a plain word
# is tested against a mixed-case alphabet and fails.
ENCODINGS = (
    Encoding("decimal", digits, "[0-9]+"),
    Encoding("hex", digits + "abcdef", "[0-9a-f]+"),
    Encoding("hex", digits + "ABCDEF", "[0-9A-F]+"),
    Encoding("base32", ascii_uppercase + "234567", "[A-Z]*+[2-7][A-Z2-7]*"),
    Encoding("base36", digits + ascii_uppercase, "[A-Z]*+[0-9][0-9A-Z]*"),
    Encoding("base36", digits + ascii_lowercase, "[a-z]*+[0-9][0-9a-z]*"),
    Encoding("base62", _BASE62, "[A-Za-z0-9]+"),
    Encoding("base64", _BASE62 + "+/", ".+"),
)

# Polynomial approximation of the normal tail from Abramowitz and Stegun, formula 26.2.17.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def run_randomness_tests(token: Column) -> Column:
    """Return a struct of ``encoding``, ``length``, six test p-values and a combined ``p_value``.

    The token must have at least two base64 or URL-safe base64 characters, with optional padding. A
    small p-value is evidence against randomness. The combined p-value uses the Bonferroni
    correction, which is valid under any dependence between the tests.
    """

    def run_tests(token: Column, encoding: Column) -> Column:
        alphabet_size = F.length(encoding["alphabet"]).cast("double")
        midpoint = (alphabet_size + 1) / 2
        centred = transform(
            split(token, ""),
            lambda symbol: instr(encoding["alphabet"], symbol) - midpoint,
        )
        return let(
            centred,
            lambda values: struct(
                encoding["name"].alias("encoding"),
                F.length(token).alias("length"),
                _symbol_uniformity_test(token, encoding["alphabet"]).alias("symbols"),
                _class_uniformity_test(token, encoding["shares"]).alias("classes"),
                _runs_test(values).alias("runs"),
                *(
                    _transition_test(token, pattern, encoding[name]).alias(name)
                    for name, pattern in _TRANSITION_PATTERNS.items()
                ),
                _serial_correlation_test(values, alphabet_size).alias("serial"),
            ),
        )

    def combine_p_values(results: Column) -> Column:
        p_values = [
            results[name]
            for name in ("symbols", "classes", "runs", *_TRANSITION_PATTERNS, "serial")
        ]
        return results.withField(
            "p_value", least(lit(1.0), len(p_values) * least(*p_values))
        )

    normalized = translate(token, "-_=", "+/")
    return let(
        let(
            normalized,
            lambda text: let(
                _infer_encoding(text), lambda encoding: run_tests(text, encoding)
            ),
        ),
        combine_p_values,
    )


def _infer_encoding(token: Column) -> Column:
    """Return the encoding's name, alphabet, class ``shares`` and transition probabilities."""
    inferred = F
    for encoding in ENCODINGS:
        letter_counts = [
            sum(map(predicate, encoding.alphabet))
            for predicate in (str.isupper, str.islower)
        ]
        class_counts = [*letter_counts, len(encoding.alphabet) - sum(letter_counts)]
        shares = ", ".join(
            f"{count / len(encoding.alphabet)}D" for count in class_counts
        )
        transition_fields = (
            f"'{name}', {_transition_probabilities(encoding, pattern)}"
            for name, pattern in _TRANSITION_PATTERNS.items()
        )
        encoding_struct = expr(
            f"""named_struct('name', '{encoding.name}', 'alphabet', '{encoding.alphabet}',
                'shares', array({shares}), {", ".join(transition_fields)})"""
        )
        inferred = inferred.when(token.rlike(f"^{encoding.pattern}$"), encoding_struct)
    return inferred


def _transition_probabilities(encoding: Encoding, pattern: str) -> str:
    """Return SQL for the match probabilities of one random transition and of two in a row."""
    symbols = encoding.alphabet
    matches = np.array(
        [[bool(re.match(pattern, a + b)) for b in symbols] for a in symbols]
    )
    return f"array({matches.mean()}D, {(matches.mean(axis=0) * matches.mean(axis=1)).mean()}D)"


def _symbol_uniformity_test(token: Column, alphabet: Column) -> Column:
    length = F.length(token).cast("double")
    alphabet_size = F.length(alphabet)
    sum_squares = total(
        array_distinct(split(token, "")),
        lambda symbol: F.pow(F.length(token) - F.length(replace(token, symbol)), 2),
    )
    return _chi_squared_tail(
        sum_squares * alphabet_size / length - length, alphabet_size - 1
    )


def _class_uniformity_test(token: Column, shares: Column) -> Column:
    counts = array(
        *(regexp_count(token, lit(char_class)) for char_class in _CHAR_CLASSES)
    )
    length = F.length(token)
    terms = zip_with(
        counts,
        shares,
        lambda n, share: try_divide(F.pow(n - length * share, 2), length * share),
    )
    return let(
        array_compact(terms),
        lambda valid_terms: _chi_squared_tail(
            total(valid_terms), greatest(size(valid_terms) - 1, lit(1))
        ),
    )


def _neighbour_products(values: Column) -> Column:
    return transform(
        F.slice(values, 2, size(values)), lambda value, i: value * values[i]
    )


def _runs_test(values: Column) -> Column:
    """Return the runs test p-value. Alphabet sizes are even, so a new run has probability 0.5."""
    excess = total(_neighbour_products(values), signum)
    return _two_sided_p_value(
        greatest(F.abs(excess) - 1, lit(0.0)) / sqrt(size(values) - 1)
    )


def _transition_test(token: Column, pattern: str, probabilities: Column) -> Column:
    """Test for an excess of matching transitions. Adjacent ones share a symbol, so they covary."""
    n_transitions = F.length(token) - 1
    p_match = probabilities[0]
    p_joint = probabilities[1]
    excess = regexp_count(token, lit(f"(?={pattern}).")) - 0.5 - n_transitions * p_match
    variance = n_transitions * p_match * (1 - p_match) + 2 * (n_transitions - 1) * (
        p_joint - p_match * p_match
    )
    return coalesce(_normal_tail(try_divide(excess, sqrt(variance))), lit(1.0))


def _serial_correlation_test(values: Column, alphabet_size: Column) -> Column:
    variance = (alphabet_size * alphabet_size - 1) / 12
    return _two_sided_p_value(
        total(_neighbour_products(values)) / variance / sqrt(size(values) - 1)
    )


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared upper tail with the Wilson-Hilferty cube-root transform."""
    variance = 2 / (9 * dof)
    return _normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _two_sided_p_value(z: Column) -> Column:
    return 2 * _normal_tail(F.abs(z))


def _normal_tail(z: Column) -> Column:
    def compute_upper_tail(z: Column) -> Column:
        divisor = 1 + _TAIL_SCALE * F.abs(z)
        polynomial = lit(0.0)
        for coefficient in reversed(_TAIL_COEFFICIENTS):
            polynomial = (polynomial + coefficient) / divisor
        tail = polynomial * exp(-z * z / 2) / math.sqrt(2 * math.pi)
        return when(z >= 0, tail).otherwise(1 - tail)

    return let(z, compute_upper_tail)
