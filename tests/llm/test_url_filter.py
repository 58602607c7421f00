import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelmood.llm import queries, sql
from parcelmood.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    build_tries,
    apply_url_rules,
    longest_match,
)
from parcelmood.operators.frames import create_local_frame
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.made_up import with_conflicting_columns

HOSTS = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
PATHS = st.one_of(st.just(""), st.text("xy/", max_size=5).map("/".__add__))

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
URLS = {
    "https://WWW.Example.ORG/es/a?b#c": (
        "www.example.org",
        "/es/a",
        "example.org/es/",
        BLOCK,
    ),
    "http://example.org/es": ("example.org", "/es", "org/", ALLOW),
    "http://example.org/en/1234/5": (
        "example.org",
        "/en/1234/5",
        "example.org/en/1",
        BLOCK,
    ),
    "http://example.org/EN/1": ("example.org", "/EN/1", "org/", ALLOW),
    "http://counterexample.org/es/": ("counterexample.org", "/es/", "org/", ALLOW),
    "http://example.org?to=/es/": ("example.org", "", None, ALLOW),
    "http://a.com:80/de/": ("a.com:80", "/de/", None, ALLOW),
    "x?y://É.com/de/\nftp://org/": ("É.com", "/de/\nftp://org/", "com/de/", BLOCK),
    f"://{'a.' * 9000}com/fr/{'b/' * 9000}": (
        f"{'a.' * 9000}com",
        f"/fr/{'b/' * 9000}",
        "com/fr/",
        ALLOW,
    ),
    **dict.fromkeys([None, "", "example.org/es/", "://"], ("", "", None, ALLOW)),
}


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS),
        min_size=1,
        max_size=25,
    ),
    HOSTS,
    PATHS,
)
def test_trie_lookup_matches_brute_force(rules, host, path):
    matches = [
        (rule_host.count(".") + 1, len(rule_path), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    (trie,) = build_tries(
        Rule(verdict, "".join(pattern)) for verdict, *pattern in rules
    )
    assert longest_match(trie, host, path) == max(matches, default=None)


def test_url_verdicts_match_reference_sql(spark, small_tables):
    assert_matches_sql(
        queries.url_verdicts(spark, small_tables), sql.URL_VERDICTS, small_tables
    )


@pytest.mark.parametrize("limit", [1000, 30], ids=["one trie", "several tries"])
def test_applies_rules_to_edge_case_urls(spark, limit):
    pages_df = with_conflicting_columns(
        create_local_frame(spark, zip([*URLS, *URLS]), "url string")
    )
    verdicts_df = apply_url_rules(
        pages_df, queries.URL_RULES, max_trie_characters=limit
    )
    expected = [
        (url, *expected_fields, "mine") for url, expected_fields in URLS.items()
    ] * 2
    assert_same_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict", "score").collect(),
        expected,
    )


def test_handles_empty_rules_or_pages(spark):
    pages_df = create_local_frame(spark, [("http://a.org/",)], "url string")
    assert apply_url_rules(pages_df, [], default=BLOCK).collect() == [
        ("http://a.org/", "a.org", "/", None, BLOCK)
    ]
    assert apply_url_rules(pages_df.limit(0), queries.URL_RULES).collect() == []


@pytest.mark.parametrize("rule", [("maybe", "org/"), (BLOCK, "/path")])
def test_rejects_invalid_rules(rule):
    with pytest.raises(ValueError, match="A rule needs"):
        Rule(*rule)
