"""Tests for the glob automaton and the URL filter rules built on it."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlog.llm import queries
from fleetlog.llm.globs import GlobSet
from fleetlog.llm.recipes import GLOB_RULES, SITE_RULES
from fleetlog.llm.url_filter import SiteRule, canonical, apply_url_rules
from tests.llm.support import read_table_rows, with_conflicting_columns
from tests.support import to_multiset

GLOB_TO_REGEX = {
    "**a": ".*a",
    "*é": "[^/]*é",
    "?": "[^/]",
    r"\*": r"\*",
    "a": "a",
    "é": "é",
    "/": "/",
}


def pages(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url STRING").coalesce(2)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(list(GLOB_TO_REGEX)), max_size=6), max_size=40),
    st.lists(st.text("aé/*\n", max_size=6)),
)
def test_glob_set_matches_equivalent_regexes(patterns, texts):
    regexes = ["".join(map(GLOB_TO_REGEX.get, pattern)) for pattern in patterns]
    expected = [
        next(
            (
                i
                for i, regex in enumerate(regexes)
                if re.fullmatch(regex, text, re.DOTALL)
            ),
            -1,
        )
        for text in texts
    ]
    automaton = GlobSet(["".join(pattern) for pattern in patterns])
    assert automaton.first_match(pa.array(texts, pa.string())).tolist() == expected


def test_pattern_can_span_multiple_bitset_words():
    texts = pa.array(["ab" * 100 + "/", "ab" * 100, "ab" * 99])
    assert GlobSet(["a?" * 100 + "*", "ab" * 100 + "**"]).first_match(
        texts
    ).tolist() == [1, 0, -1]


def test_rules_match_subdomains_and_prefer_longest_match(spark):
    long_path = "/es/" + "x" * 20_000
    www = "www.example.com"
    expected = {
        "https://WWW.Example.com/en/a?b#c": (www, "/en/a", f"{www}/en/", "allow"),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://casino.com/": ("casino.com", "/", "com/", "allow"),
        "http://casino.com?x=/": ("casino.com", "", None, "block"),
        "http://a.org/casino/b.net/es/": ("a.org", "/casino/b.net/es/", None, "allow"),
        "http://Ä.net:80/fr/": ("Ä.net:80", "/fr/", None, "allow"),
        "a\n://net/fr/\n://b": ("net", "/fr/\n://b", "net/fr/", "block"),
        f"://x.net{long_path}": ("x.net", long_path, "net/es/", "block"),
        "example.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_conflicting_columns(pages(spark, [*expected] * 2), "host", "rule")
    verdicts_df = apply_url_rules(pages_df, SITE_RULES, GLOB_RULES)
    actual_df = verdicts_df.select("url", "host", "path", "rule", "verdict")
    assert to_multiset(actual_df) == to_multiset(
        [(url, *outcome) for url, outcome in expected.items()] * 2
    )


def test_canonical_normalizes_urls():
    # The username and password are dummy credentials.
    expected = {
        b"me:secret@%41.org.:8080/%7ea/%2fb%c3": b"a.org/~a/%2Fb%C3",
        b"a.org/b/./c/%2E%2e/../../d/..": b"a.org/",
        b"[::1]:80/a//.b/./c": b"[::1]/a//.b/c",
        b"": b"",
    }
    assert {raw_url: canonical(raw_url) for raw_url in expected} == expected


def test_glob_rules_normalize_escapes_ports_and_dot_segments(spark):
    blocked = [
        "/%77p-admin/x",
        "/%6Cogin",
        "/a%2Eexe",
        "/login/../cart",
        ".:80/x/../login",
    ]
    allowed = ["/wp-admin/../about", "/a%2Flogin", "/%256Cogin"]
    urls = {f"http://a.org{path}": path in blocked for path in blocked + allowed}
    urls |= {"http://casino@a.org/": False, "http://a.org@c%61sino.org/": True}
    rows = apply_url_rules(pages(spark, urls), SITE_RULES, GLOB_RULES).collect()
    assert {row.url: row.verdict == "block" for row in rows} == urls
    assert all(row.url == f"http://{row.host}{row.path}" for row in rows)


def test_ties_literal_wildcards_and_empty_input(spark):
    rules = [SiteRule("allow", "A.org", "/*"), SiteRule("block", "org", "/*xy")]
    verdicts_df = apply_url_rules(
        pages(spark, ["x://a.org/*xy", "x://a.org/b"]), rules, default="block"
    )
    assert to_multiset(verdicts_df.select("rule", "verdict")) == to_multiset(
        [("a.org/*", "allow"), (None, "block")]
    )
    assert apply_url_rules(pages(spark, []), []).collect() == []
    with pytest.raises(ValueError, match="slash"):
        apply_url_rules(pages(spark, []), [SiteRule("block", "org", "en")])


def test_url_verdicts_query_matches_linear_rule_scan(spark, sample):
    rows_by_id = {
        row.page_id: row for row in queries.url_verdicts(spark, sample).collect()
    }
    for page_id, url in read_table_rows(sample, "pages", "page_id", "url"):
        host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
        matches = [
            (rule.host + rule.path, rule.verdict)
            for rule in SITE_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        ]
        row = rows_by_id.pop(page_id)
        fallback = (None, "block" if row.pattern else "allow")
        outcome = max(matches, key=lambda match: len(match[0]), default=fallback)
        assert row[1:5] == (host.lower(), path, *outcome)
    assert not rows_by_id
