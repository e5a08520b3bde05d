"""Secret detection and redaction using only built-in Spark functions.

Three regex patterns detect well-known formats. To detect secrets in other formats, every long token
goes through a set of randomness tests.

Each test rejects some truly random tokens by chance, and a corpus has millions of tokens. The
Benjamini-Hochberg procedure therefore decides which tokens are rejected as non-random, bounding the
false discovery rate (the expected fraction of rejected tokens that are actually random). It runs
per encoding and length bucket, since the tests gain power with length and each bucket has its own
mix of words and keys. Tokens that are not rejected are reported as secrets.

Calibration aggregates the distinct tokens of all texts. Detection is then a row-level expression,
so document text is never shuffled.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    explode_outer,
    floor,
    greatest,
    length,
    lit,
    log10,
    log2,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from barlab.llm.expressions import let, prefix_scan
from barlab.llm.randomness import run_randomness_tests
from barlab.operators.frames import aggregate, with_expr_columns

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# Patterns for credential assignments, cloud access key ids and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = "[0-9a-f]{16,}"

# P-values are rounded up to a log-scale grid to bound the size of the table being ranked.
_LEVELS_PER_DECADE = 16
_MIN_P_VALUE = 1e-20


@dataclass(frozen=True)
class SecretScanner:
    """A scanner with calibrated per-stratum p-value cutoffs for rejecting tokens as non-random."""

    cutoffs: Mapping[str, float]
    false_discovery_rate: float
    min_length: int

    @classmethod
    def calibrate(
        cls, docs: DataFrame, false_discovery_rate: float = 0.01, min_length: int = 20
    ) -> SecretScanner:
        """Fit cutoffs on the distinct tokens in ``text`` with at least ``min_length`` characters.

        Collects one row per encoding and half-octave length bucket: a few hundred at most.
        """
        if min_length < 2 or not 0 < false_discovery_rate < 1:
            raise ValueError(
                "min_length must be 2 at least, and the rate between 0 and 1"
            )
        matches = regexp_extract_all("text", lit(_token_pattern(min_length)), 0)
        tokens = docs.select(explode_outer(matches).alias("token")).dropna().distinct()
        test_results = tokens.select(
            explode(array(run_randomness_tests(col("token")))).alias("tests")
        ).select(
            _stratum(col("tests")).alias("stratum"),
            ceil(
                _LEVELS_PER_DECADE * log10(greatest("tests.p_value", lit(_MIN_P_VALUE)))
            ).alias("level"),
        )
        ranked = with_expr_columns(
            aggregate(test_results, ["stratum", "level"], n="count(*)"),
            p_value=f"pow(10, level / {_LEVELS_PER_DECADE})",
            allowed=f"""{false_discovery_rate}D * sum(n) OVER (PARTITION BY stratum ORDER BY level)
                / sum(n) OVER (PARTITION BY stratum)""",
        )
        cutoffs = aggregate(
            ranked, ["stratum"], cutoff="max(if(p_value <= allowed, allowed, 0))"
        )
        return cls(dict(sorted(cutoffs.collect())), false_discovery_rate, min_length)

    def spans(self, text: Column) -> Column:
        """Return an array of (``kind``, ``start``, ``end``), sorted by start, then ``KINDS`` order.

        Offsets are zero-based code point positions, with an exclusive end. Matches of each kind are
        leftmost and non-overlapping. A null text has no spans.
        """

        def is_long_assignment(match: Column) -> Column:
            return (
                length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
                >= _MIN_ASSIGNED_LENGTH
            )

        def find_spans(text: Column) -> Column:
            return concat(
                _find_match_spans(
                    text, "assign", _ASSIGNMENT_PATTERN, is_long_assignment
                ),
                _find_match_spans(text, "access", _ACCESS_KEY_PATTERN),
                _find_match_spans(text, "hex", _HEX_PATTERN),
                _find_match_spans(
                    text, "random", _token_pattern(self.min_length), self.looks_random
                ),
            )

        all_spans = let(coalesce(text.cast("string"), lit("")), find_spans)
        return transform(
            sort_array(all_spans),
            lambda span: struct(
                *(span[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )

    def looks_random(self, token: Column) -> Column:
        """Check if a token's p-value exceeds its cutoff. Unseen strata use the uncorrected rate."""
        cutoffs = map_from_arrays(
            lit(list(self.cutoffs)).cast("array<string>"),
            lit(list(self.cutoffs.values())).cast("array<double>"),
        )

        def exceeds_cutoff(test_results: Column) -> Column:
            cutoff = try_element_at(cutoffs, _stratum(test_results))
            return test_results["p_value"] > coalesce(
                cutoff, lit(self.false_discovery_rate)
            )

        return let(run_randomness_tests(token), exceeds_cutoff)

    def redacted(self, text: Column, placeholder: str = "[SECRET]") -> Column:
        """Replace each group of overlapping spans with ``placeholder``. Null text stays null."""

        def replace_spans(
            spans: Column, characters: Column, max_ends: Column
        ) -> Column:
            def slice_text(start: Column, end: Column) -> Column:
                return array_join(F.slice(characters, start + 1, end - start), "")

            def build_segment(span: Column, i: Column) -> Column:
                starts_group = span["start"] >= max_ends[i]
                return when(
                    starts_group,
                    concat(slice_text(max_ends[i], span["start"]), lit(placeholder)),
                )

            suffix = slice_text(element_at(max_ends, -1), size(characters))
            return concat(array_join(transform(spans, build_segment), ""), suffix)

        def redact(spans: Column) -> Column:
            max_ends = let(spans["end"], lambda ends: prefix_scan(ends, greatest))
            redacted_text = let(
                split(text, ""),
                lambda chars: let(
                    max_ends, lambda ends: replace_spans(spans, chars, ends)
                ),
            )
            return when(size(spans) > 0, redacted_text).otherwise(text)

        return let(self.spans(text), redact)


def find_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row. The default scanner is calibrated on ``docs``.

    Ids may be null or duplicated, and duplicate texts do not affect calibration. Null and empty
    texts have no spans, and long texts are never truncated. Other columns are ignored, and empty
    input produces empty output.
    """
    scanner = scanner or SecretScanner.calibrate(docs)
    return docs.select("doc_id", scanner.spans(col("text")).alias("spans"))


def redact_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Mask every ``find_secrets`` span in ``text``, preserving all rows and columns of ``docs``."""
    scanner = scanner or SecretScanner.calibrate(docs)
    return docs.withColumn("text", scanner.redacted(col("text")))


def _token_pattern(min_length: int) -> str:
    return f"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}"


def _stratum(test_results: Column) -> Column:
    length_bucket = floor(2 * log2(test_results["length"] + 0.5))
    return concat_ws(":", test_results["encoding"], length_bucket.cast("string"))


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return spans of matches that satisfy ``predicate``, located using match and gap lengths."""

    def build_spans(matches: Column, ends: Column) -> Column:
        def to_span(match: Column, i: Column) -> Column:
            span_struct = struct(
                (ends[i + 1] - length(match)).alias("start"),
                lit(KINDS.index(kind)).alias("rank"),
                lit(kind).alias("kind"),
                ends[i + 1].alias("end"),
            )
            return when(predicate(match), span_struct) if predicate else span_struct

        return F.filter(transform(matches, to_span), lambda span: span.isNotNull())

    def locate_matches(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, pattern, size(matches) + 1))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        ends = let(lengths, lambda lengths: prefix_scan(lengths, operator.add))
        return let(ends, lambda ends: build_spans(matches, ends))

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)
