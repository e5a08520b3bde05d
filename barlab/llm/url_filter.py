"""URL filtering with allow and block rules that propagate to aliases.

URLs connected by redirects or canonical links, in either direction and over any number of hops,
form one alias class. A URL's verdict is determined in this order:

1. Its own longest matching rule applies, if there is one.
2. It is allowed if an alias has an allow rule, since explicit allows take precedence.
3. It is blocked if an alias has a block rule.
4. It is allowed by default.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    translate,
)

from barlab.llm.components import connected_components, with_component
from barlab.llm.joins import salted_join
from barlab.llm.scratch import ScratchSpace
from barlab.llm.tasks import Output, map_batches
from barlab.operators.frames import InvalidInputError, aggregate, with_expr_columns

# Rule tables larger than this use a shuffle join instead of a broadcast join.
MAX_BROADCAST_RULE_BYTES = 16 << 20

# Captures host, path and query.
_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"
# Group 2 captures a tag that may reference another URL. Comments and raw-text elements match first,
# so tags inside them are skipped.
_TAG_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|textarea|noscript)\b.*?(?:</\1|\z)"
    r"|(<(?:link|meta|base)\b[^<>]*>)"
)
_META_REFRESH_PATTERN = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.IGNORECASE
)


def build_rule_table(
    spark: SparkSession, allow: Iterable[str], block: Iterable[str]
) -> DataFrame:
    """Build a rule table from host and path prefix entries such as ``example.org/forum/``."""
    rules = [
        {"host": host, "path": slash + path, "action": action}
        for action, entries in (("allow", allow), ("block", block))
        for host, slash, path in (entry.partition("/") for entry in entries)
    ]
    schema = pa.schema(dict.fromkeys(("host", "path", "action"), pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(rules, schema))


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return a verdict per row of ``pages`` (``page_id``, ``url``, ``html``), including duplicates.

    ``rules`` has ``host``, ``path`` and ``action`` (allow or block). A rule matches its host and
    all subdomains if its path is a prefix of the URL's path. The longest match wins, and ties go to
    allow. Rules without a host are ignored. ``redirects`` (``url``, ``target``) adds redirects seen
    by a crawler to the links extracted from the pages; their endpoints need not be in ``pages``.

    The result has ``page_id``, ``host``, ``path``, ``rule`` (the direct match, or null),
    ``verdict``, ``alias_rule`` (the deciding rule inherited from an alias, or null) and
    ``alias_class``. A URL that is null or lacks ``://`` has an empty host and path and no aliases,
    and is allowed. Ids may be null, and other columns are ignored. URLs and pages are never
    truncated, and empty input gives empty output.
    """
    scratch = ScratchSpace(pages.sparkSession, "url-filter")
    links = extract_page_links(pages).select("url", "target")
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    links = scratch.store(links)

    endpoints = links.selectExpr("explode(array(url, target)) AS url").distinct()
    urls = pages.selectExpr(
        "page_id", "string(url) AS url", "true AS is_page"
    ).unionByName(
        with_expr_columns(endpoints, is_page="false"), allowMissingColumns=True
    )
    urls = scratch.store(
        urls.select(
            monotonically_increasing_id().alias("row"),
            "page_id",
            "is_page",
            _extract_host("url").alias("host"),
            _extract_url_part("url", 2).alias("path"),
            _normalize_url("url").alias("address"),
        )
    )
    components = connected_components(
        links.select(_normalize_url("url"), _normalize_url("target"))
    )
    urls_with_component = with_component(urls, components, "address", "row")
    # Force a sort-merge join: the matches scale with the number of URLs and must not be broadcast.
    urls_with_rules = scratch.store(
        urls_with_component.join(
            _match_direct_rules(urls, rules).hint("merge"), "row", "left"
        )
    )
    scratch.discard(links, urls)

    # "allow" sorts before "block", which gives it precedence.
    component_rules = aggregate(
        urls_with_rules.where("rule IS NOT NULL"),
        ["component"],
        inherited="min(struct(action, rule))",
    )
    return salted_join(
        urls_with_rules.where("is_page"), component_rules, ["component"], "row"
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "coalesce(action, inherited.action, 'allow') AS verdict",
        "if(rule IS NULL, inherited.rule, NULL) AS alias_rule",
        "component AS alias_class",
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract canonical links and meta refreshes as ``url``, absolute ``target`` and ``kind``.

    Only a page's first link of each kind is used. Tags are extracted in Spark, so full pages are
    never sent to Python workers.
    """
    candidate_pages = pages.where(
        col("url").isNotNull() & col("html").rlike("(?i)canonical|refresh")
    )
    tags = array_join(regexp_extract_all("html", lit(_TAG_PATTERN), 2), "")

    def parse_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Output]:
        for batch in batches:
            yield [
                link
                for page in batch.to_pylist()
                for link in _extract_links(page["url"], page["tags"])
            ]

    schema = "url string, target string, kind string"
    return map_batches(
        candidate_pages.select("url", tags.alias("tags")), parse_links, schema
    )


class _ReferenceParser(HTMLParser):
    """HTML parser that collects the first base, canonical and refresh reference."""

    def __init__(self) -> None:
        super().__init__()
        self.found: dict[str, str] = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        values = {name: (value or "").strip() for name, value in reversed(attrs)}
        if tag == "meta" and values.get("http-equiv", "").lower() == "refresh":
            if refresh := _META_REFRESH_PATTERN.match(values.get("content", "")):
                self.found.setdefault("refresh", refresh[1].strip())
        elif tag == "link" and "canonical" in values.get("rel", "").lower().split():
            self.found.setdefault("canonical", values.get("href", ""))
        elif tag == "base" and "href" in values:
            self.found.setdefault("base", values["href"])


def _extract_links(url: str, tags: str) -> Iterator[tuple[str, str, str]]:
    parser = _ReferenceParser()
    parser.feed(tags)
    base = parser.found.pop("base", "")
    for kind, reference in parser.found.items():
        try:
            target = urljoin(urljoin(url, base), reference)
        except ValueError:
            continue  # Skip malformed references.
        if reference:
            yield url, target, kind


def _ascii_lower(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _extract_url_part(url_col: str, group: int) -> Column:
    return regexp_extract(coalesce(url_col, lit("")), _URL_PATTERN, group)


def _extract_host(url_col: str) -> Column:
    return _ascii_lower(_extract_url_part(url_col, 1))


def _normalize_url(url_col: str) -> Column:
    """Normalize a URL to its graph vertex id by dropping the scheme, default port and fragment."""
    host = regexp_replace(_extract_host(url_col), r":(80|443)\z", "")
    path = coalesce(nullif(_extract_url_part(url_col, 2), lit("")), lit("/"))
    return concat(nullif(host, lit("")), path, _extract_url_part(url_col, 3))


def _match_direct_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``row`` with the best ``rule`` and its ``action`` for each URL that matches a rule."""
    rules = rules.where("host != ''").select(
        _ascii_lower(col("host")).alias("domain"),
        expr("coalesce(path, '') AS prefix"),
        "action",
    )
    n_bytes, depth, n_invalid = rules.selectExpr(
        "coalesce(sum(octet_length(domain) + octet_length(prefix) + 32), 0)",
        "coalesce(max(size(split(domain, '[.]'))), 1)",
        "count_if((action IN ('allow', 'block')) IS NOT TRUE)",
    ).first()
    if n_invalid:
        raise InvalidInputError("the action of a rule must be allow or block")

    def join_lookup(df: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
        if n_bytes <= MAX_BROADCAST_RULE_BYTES:
            return df.join(broadcast(lookup), list(keys))
        return salted_join(df, lookup, keys, "row", "inner")

    actions = aggregate(rules, ["domain", "prefix"], action="min(action)")
    matches = join_lookup(
        _possible_rules(urls, rules, depth, join_lookup), actions, "domain", "prefix"
    )
    matched_rules = with_expr_columns(matches, rule="domain || prefix")
    best_matches = aggregate(
        matched_rules, ["row"], best="min(struct(-length(rule), action, rule))"
    )
    return best_matches.select("row", "best.rule", "best.action")


def _possible_rules(
    urls: DataFrame, rules: DataFrame, depth: int, join: Callable[..., DataFrame]
) -> DataFrame:
    """Generate the candidate ``domain`` and ``prefix`` join keys for the URL in each ``row``.

    A path yields one prefix per distinct prefix length in its domain's rules. The cost per URL
    therefore scales with the URL's length, even if its host has millions of rules.
    """
    suffixes_expr = (
        f"transform(sequence(1, {depth}), n -> substring_index(host, '.', -n))"
    )
    domains = urls.selectExpr(
        "row", "path", f"explode(array_distinct({suffixes_expr})) AS domain"
    )
    prefix_lengths = aggregate(rules, ["domain"], lengths="collect_set(length(prefix))")
    prefixes_expr = "explode(transform(filter(lengths, n -> n <= length(path)), n -> left(path, n)))"
    return join(domains, prefix_lengths, "domain").selectExpr(
        "row", "domain", f"{prefixes_expr} AS prefix"
    )
