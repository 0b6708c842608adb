"""All URLs in this module are synthetic test data."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import plans
from shoptrail.llm.url_filter import RuleTrie, apply_url_rules
from shoptrail.workspace import create_local_df
from tests.llm.support import read_table_rows, with_clashing_columns
from tests.support import assert_rows, get_physical_plan

HOSTS = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
PATHS = st.one_of(st.just(""), st.text("xy/", max_size=4).map("/".__add__))


def brute_force_longest_match(rules, host, path):
    matches = []
    for verdict, rule in rules:
        domain, slash, path_prefix = rule.partition("/")
        if f".{host}".endswith(f".{domain}") and path.startswith(slash + path_prefix):
            matches.append((len(rule), len(domain), verdict, rule))
    return max(matches, default=None)


@settings(max_examples=500)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["allow", "block"]), st.tuples(HOSTS, PATHS).map("".join)
        ),
        max_size=30,
    ),
    HOSTS,
    PATHS,
)
def test_trie_lookup_matches_brute_force(rules, host, path):
    assert RuleTrie(rules).longest_match(host, path) == brute_force_longest_match(
        rules, host, path
    )


@pytest.mark.parametrize("trie_characters", [1, 1000])
def test_handles_edge_case_urls(spark, trie_characters):
    long_path = "/en/" + "x/" * 300_000
    expected = [
        (
            "HTTP://WWW.Example.NET/en/A?q=/de/#x",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/en", "example.net", "/en", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://É.org/fr/\n://x", "É.org", "/fr/\n://x", "org/fr/", "allow"),
        ("http://internet/", "internet", "/", None, "unlisted"),
        ("http://a.net?/en/", "a.net", "", None, "block"),
        (
            "http://me@example.com.:80/de/x",
            "me@example.com.:80",
            "/de/x",
            None,
            "block",
        ),
        (
            f"x://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        *[
            (url, "", "", None, "unlisted")
            for url in (None, None, "", "example.net/de/")
        ],
    ]
    pages_df = with_clashing_columns(
        create_local_df(spark, [row[:1] for row in expected], "url string")
    )
    result_df = apply_url_rules(pages_df, plans.URL_RULES, "unlisted", trie_characters)
    assert_rows(result_df, expected, "url", "host", "path", "rule", "verdict")
    assert (
        result_df.columns == pages_df.columns
        and "Exchange" not in get_physical_plan(result_df)
    )


def test_handles_empty_inputs_and_rejects_invalid_verdict(spark):
    assert apply_url_rules(
        create_local_df(spark, [], "url string"), plans.URL_RULES
    ).isEmpty()
    assert_rows(
        apply_url_rules(create_local_df(spark, [["http://a.net/"]], "url string"), []),
        [(None, "allow")],
        "rule",
        "verdict",
    )
    with pytest.raises(ValueError, match="verdict"):
        RuleTrie([("deny", "net/")])


def test_url_query_returns_verdict_for_every_page(spark, medium_tables):
    expected = []
    for page in read_table_rows(medium_tables, "pages"):
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        *_, verdict, rule = brute_force_longest_match(
            plans.URL_RULES, host.lower(), path
        ) or ("allow", None)
        expected.append((page["page_id"], host.lower(), path, rule, verdict))
    assert_rows(plans.url_verdicts(spark, medium_tables), expected)
