"""Test the glob automaton against regular expressions, and URL rules on hand-written cases."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, physical_plan
from txflow.llm.shift_and import GlobAutomaton
from txflow.llm.urls import UrlRule, apply_url_rules

GLOB_TOKEN_TO_REGEX = {
    "a": "a",
    "é": "é",
    "/": "/",
    "\\*": r"\*",
    "?": "[^/]",
    "*a": "[^/]*a",
    "**/": ".*/",
}
GLOB_SUFFIX_TO_REGEX = {"": "", "*": "[^/]*", "**": ".*"}
GLOBS = st.tuples(
    st.lists(st.sampled_from(list(GLOB_TOKEN_TO_REGEX)), max_size=5),
    st.sampled_from(list(GLOB_SUFFIX_TO_REGEX)),
)

RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "ADS*.net"),
    UrlRule("allow", "tie.com", "/a?"),
    UrlRule("block", "tie.com", "/?b"),
]


def make_pages(spark, urls):
    pages_df = spark.createDataFrame(
        [(None, url) for url in urls], "page_id long, url string"
    )
    return with_conflicting_columns(pages_df)


@settings(deadline=None)
@given(
    st.lists(GLOBS, max_size=40), st.lists(st.text("aé/*😀", max_size=8), max_size=20)
)
def test_returns_first_matching_glob(globs, texts):
    automaton = GlobAutomaton(["".join(tokens) + suffix for tokens, suffix in globs])
    patterns = [
        "".join(map(GLOB_TOKEN_TO_REGEX.get, tokens)) + GLOB_SUFFIX_TO_REGEX[suffix]
        for tokens, suffix in globs
    ]
    expected = [
        next(
            (i for i, pattern in enumerate(patterns) if re.fullmatch(pattern, text)), -1
        )
        for text in texts
    ]
    assert list(automaton.first_matches(pa.array(texts, pa.string()))) == expected


def test_state_bits_carry_across_machine_words():
    hosts = [f"{'x' * (i % 150)}{i}.test" for i in range(400)]
    assert list(GlobAutomaton(hosts).first_matches(pa.array([*hosts, "x"]))) == [
        *range(400),
        -1,
    ]


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "HTTP://A.Example.ORG/es/1?q#f",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/1", "example.org", "/ES/1", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://x.io/.example.org/es/", "x.io", "/.example.org/es/", None, "allow"),
        (
            "http://me@example.org.:80/es/",
            "example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://Ä.ads7.net", "Ä.ads7.net", "", "ADS*.net", "block"),
        ("http://ads.network/", "ads.network", "/", None, "allow"),
        ("http://tie.com/ab", "tie.com", "/ab", "tie.com/?b", "block"),
        ("http://a.org/" + "x" * 20_000, "a.org", "/" + "x" * 20_000, "org/", "allow"),
        *[(url, "", "", None, "allow") for url in (None, None, "", "example.org/es/")],
    ]
    result_df = apply_url_rules(make_pages(spark, [case[0] for case in cases]), RULES)
    assert_rows(result_df, [(None, *case[1:]) for case in cases])
    assert "Exchange" not in physical_plan(result_df)


def test_handles_empty_rules_or_pages(spark):
    result_df = apply_url_rules(
        make_pages(spark, ["http://a:1/b"]), [], default="block", bare_host=False
    )
    assert_rows(result_df, [(None, "a:1", "/b", None, "block")])
    assert apply_url_rules(make_pages(spark, []), RULES).isEmpty()


@pytest.mark.parametrize(
    "rule", [UrlRule("deny", "a.org"), UrlRule("block", "a.org", "ads")]
)
def test_rejects_malformed_rules(spark, rule):
    with pytest.raises(ValueError):
        apply_url_rules(make_pages(spark, []), [rule])
