import random
import re

import pytest

from barlab.llm import url_filter
from barlab.llm.queries import ALLOWED_URLS, BLOCKED_URLS
from barlab.operators.frames import InvalidInputError
from tests.llm.texts import to_multiset, find_connected_components

REDIRECTS_SCHEMA = "url string, target string"


def reference_match_rule(url, allowlist, blocklist):
    """Return the URL's host, path, longest matching rule and that rule's action."""
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (-len(rule), action, rule)
        for action, rules in (("allow", allowlist), ("block", blocklist))
        for rule in rules
        for domain, slash, path_prefix in [rule.partition("/")]
        if f".{host}".endswith(f".{domain}") and path.startswith(slash + path_prefix)
    ]
    _, action, rule = min(matching_rules, default=(0, None, None))
    return host, path, rule, action


def make_canonical_link_html(target):
    return f'<html><head><LINK href="{target}" rel="Canonical"></head></html>'


@pytest.mark.parametrize("broadcast_bytes", [10_000, 0])
def test_longest_matching_rule_takes_precedence(
    spark, pages, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_RULE_BYTES", broadcast_bytes)
    cases = {
        "https://A.Example.ORG/es/x?y": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://x.com/DE/": ("x.com", "/DE/", None, "allow"),
        "x://É.com/de/a://b\nc": ("É.com", "/de/a://b\nc", "com/de/", "block"),
        f"http://{'a.' * 50_000}com/de/": (
            "a." * 50_000 + "com",
            "/de/",
            "com/de/",
            "block",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url, None) for page_id, url in enumerate(cases)]
    rows += [rows[0], (None, "", "")]
    rules_df = url_filter.build_rule_table(spark, ALLOWED_URLS, BLOCKED_URLS)
    classified_df = url_filter.classify_urls(pages(rows), rules_df)
    actual = to_multiset(classified_df, "page_id", "host", "path", "rule", "verdict")
    assert actual == {(i, *cases[url]): 1 + (i == 0) for i, url, _ in rows}


def test_block_rules_propagate_to_aliases_unless_allow_rule_applies(
    spark, pages, frame
):
    rules_df = url_filter.build_rule_table(
        spark, ["good.test/", "tie.test/"], ["bad.test/", "tie.test/"]
    )
    rows = [
        (
            1,
            "http://mirror.test/a",
            make_canonical_link_html("https://bad.test/a#part"),
        ),
        (
            2,
            "http://mirror.test/x/b",
            "<meta http-equiv=refresh content=\"0; URL='../a'\">",
        ),
        (3, "http://short.test", ""),
        (4, "http://good.test/c", make_canonical_link_html("//bad.test/c")),
        (5, "http://bad.test/c", ""),
        (6, "http://other.test/c", make_canonical_link_html("http://bad.test:80/c")),
        (
            7,
            "http://other.test/d",
            f"<!-- {make_canonical_link_html('http://bad.test/')} -->",
        ),
        (
            8,
            "http://other.test/e",
            f"<script>'{make_canonical_link_html('http://bad.test/')}'</script>",
        ),
        (
            9,
            "http://other.test/f",
            f"<base href='http://bad.test/'>{make_canonical_link_html('f?a=1&amp;b=2')}",
        ),
        (10, "http://other.test/g", make_canonical_link_html("http://[broken")),
        (11, "http://tie.test/", ""),
    ]
    redirects = [
        ("http://short.test/", "http://hop.test/"),
        ("http://hop.test/", rows[1][1]),
    ]
    redirects += [(None, "")]
    classified_df = url_filter.classify_urls(
        pages(rows), rules_df, frame(REDIRECTS_SCHEMA, redirects)
    )
    assert {
        row.page_id: (row.verdict, row.alias_rule) for row in classified_df.collect()
    } == {
        **dict.fromkeys((1, 2, 3, 9), ("block", "bad.test/")),
        **dict.fromkeys((4, 7, 8, 10, 11), ("allow", None)),
        5: ("block", None),
        6: ("allow", "good.test/"),
    }


def test_random_rules_and_aliases_match_reference(spark, pages, frame):
    rng = random.Random(2)
    hosts = ["a.test", "x.a.test", "xa.test", "b.test", "c.test", "d.test"]

    def generate_host_path(path_length):
        return f"{rng.choice(hosts)}/{''.join(rng.choices('ab/', k=path_length))}"

    allowlist, blocklist = (
        [generate_host_path(rng.randint(2, 3)) for _ in range(n)] for n in (4, 10)
    )
    urls = sorted({f"http://{generate_host_path(4)}" for _ in range(300)})
    canonical_urls = dict(rng.sample(urls, 2) for _ in range(60))
    redirects = [tuple(rng.sample(urls, 2)) for _ in range(60)]
    rows = [
        (n, url, make_canonical_link_html(canonical_urls.get(url, "")))
        for n, url in enumerate(urls)
    ]
    long_page_id = urls.index(min(canonical_urls))
    rows[long_page_id] = (
        *rows[long_page_id][:2],
        "<p>filler</p>" * 800_000 + rows[long_page_id][2],
    )

    direct_matches = {
        url: reference_match_rule(url, allowlist, blocklist) for url in urls
    }
    components = find_connected_components(urls, [*canonical_urls.items(), *redirects])
    expected = []
    for n, url in enumerate(urls):
        actions = {
            direct_matches[alias][3]
            for alias in urls
            if components[alias] == components[url]
        } - {None}
        expected.append(
            (
                n,
                *direct_matches[url][:3],
                direct_matches[url][3] or min(actions, default="allow"),
            )
        )
    rules_df = url_filter.build_rule_table(spark, allowlist, blocklist)
    redirects_df = frame(REDIRECTS_SCHEMA, redirects)
    classified_df = url_filter.classify_urls(pages(rows), rules_df, redirects_df)
    assert sorted(row[:5] for row in classified_df.collect()) == expected
    assert sum(row[3:] == (None, "block") for row in expected) > 5


def test_url_is_not_joined_to_every_rule_for_its_host(spark, pages, monkeypatch):
    allowlist = [
        "forum.test",
        "forum.test/t/12",
        "forum.test/t/12",
        "forum.test/\U0001d11e",
    ]
    blocklist = [
        "forum.test/\U0001d11e\u00e9",
        *(f"forum.test/t/{n}" for n in range(0, 30_000, 3)),
    ]
    paths = ["", "/t", "/\U0001d11e", "/\U0001d11e\u00e9/", "/t/12"]
    paths += [f"/t/{n}" for n in range(0, 30_000, 701)]
    urls = [f"http://www.forum.test{path}" for path in paths]
    find_candidates = url_filter._possible_rules
    candidate_dfs = []
    monkeypatch.setattr(
        url_filter,
        "_possible_rules",
        lambda *args: candidate_dfs.append(find_candidates(*args)) or candidate_dfs[-1],
    )
    monkeypatch.setattr(url_filter.ScratchSpace, "discard", lambda *args: None)

    rows = [(n, url, None) for n, url in enumerate(urls)]
    classified_df = url_filter.classify_urls(
        pages(rows), url_filter.build_rule_table(spark, allowlist, blocklist)
    )
    expected = [
        (n, *reference_match_rule(url, allowlist, blocklist))
        for n, url in enumerate(urls)
    ]
    assert sorted(row[:5] for row in classified_df.collect()) == expected
    assert candidate_dfs[0].count() <= sum(len(path) + 1 for path in paths)


def test_accepts_empty_input_and_rejects_unknown_actions(spark, pages, frame):
    assert (
        url_filter.classify_urls(
            pages([]), url_filter.build_rule_table(spark, [], [])
        ).count()
        == 0
    )
    rules_df = frame("host string, path string, action string", [("org", "/", "maybe")])
    with pytest.raises(InvalidInputError):
        url_filter.classify_urls(pages([]), rules_df)
