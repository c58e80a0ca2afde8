"""All URLs in this module are synthetic test data."""

import re

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import create_dataframe
from tests.comparison import assert_matches_sql, sort_rows, rows
from tests.llm.corpora import create_corpus_database
from txwatch.llm import queries
from txwatch.llm.url_filter import GlobAutomaton, Rule, canonicalize, apply_url_rules

SITE_RULES = [Rule.parse(line) for line in queries.SITE_RULES]
CART_URL_VARIANTS = [
    "http://shop.test/cart/",
    "http://user:a@b@SHOP.test.:8080/cart/x",
    "http://%53hop%2etest/%63ar%74/",
    "http://shop.test//a/%2E%2E/../cart/.",
    "http://shop.test/cart/x/..",
]
LOOKALIKE_URLS = [
    f"http://shop.test/{path}" for path in ("cart%2F", "cart/../x", "%2563art/")
]


def run_url_filter(spark, urls, *args, **kwargs):
    urls_df = create_dataframe(
        spark, [(url, 0, 0) for url in urls], "url string, host int, rule int"
    )
    return apply_url_rules(urls_df, *args, **kwargs)


@given(
    st.lists(st.text("abé#*?", max_size=9), max_size=40),
    st.lists(st.text("abcé#*", max_size=8)),
)
def test_automaton_is_equivalent_to_regex_matching(globs, texts):
    patterns = [glob.replace("*", "[^#]*").replace("?", "[^#]") for glob in globs] + [
        ".*"
    ]
    expected = [
        [bool(re.fullmatch(p, text)) for p in patterns].index(True) for text in texts
    ]
    assert GlobAutomaton(globs).first_match(texts).tolist() == expected


def test_glob_can_span_multiple_machine_words():
    automaton = GlobAutomaton(["ab" * 100 + "*c"])
    assert automaton.first_match(["ab" * 100 + "xc", "ab" * 99 + "c"]).tolist() == [
        0,
        1,
    ]


def test_applies_longest_rule_matching_host_or_parent_domain(spark):
    expected = [
        (
            "http://A.Example.COM/en/x?q=/",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/#",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?next=/en/", "example.com", "", None, "allow"),
        ("http://a.org/.net/es/", "a.org", "/.net/es/", None, "allow"),
        ("http://a.org/?u=http://b.net/es/", "a.org", "/", None, "allow"),
        ("://net/fr/\n", "net", "/fr/\n", "net/fr/", "block"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    result_df = run_url_filter(
        spark, [row[0] for row in expected], SITE_RULES, as_written=True
    )
    assert rows(result_df, "url", "host", "path", "rule", "verdict") == sort_rows(
        expected
    )


def test_equivalent_urls_cannot_bypass_rule(spark):
    urls = [
        *CART_URL_VARIANTS,
        *LOOKALIKE_URLS,
        "http://shop.test@other.test/cart/",
        None,
    ]
    result_df = run_url_filter(spark, urls, [Rule.parse("block shop.test/cart/")])
    blocked_urls = rows(result_df.filter("verdict = 'block'"), "url")
    assert blocked_urls == sort_rows((url,) for url in CART_URL_VARIANTS)


@pytest.mark.parametrize(
    "written, expected",
    [
        (("", ""), ("", "/")),
        (("[::1]:80", "/../.."), ("[::1]", "/")),
        (("É.test:", "/A%2fb%20%7e/\0/./c"), ("É.test", "/A%2fb%20~/\0/c")),
    ],
)
def test_canonicalize_preserves_significant_characters(written, expected):
    assert canonicalize(*written) == expected


def test_ties_resolve_to_block_and_fallback_rules_have_lowest_precedence(spark):
    rules = [
        Rule("allow", "a.test", "/x*"),
        Rule("block", "a.test", "/*y"),
        Rule("allow", "test"),
    ]
    urls = [
        "http://a.test/xy",
        "http://spam.test/",
        f"http://{'x' * 20_000}spam.org",
        "http://b",
    ]
    result_df = run_url_filter(
        spark, urls, rules, fallback=[Rule("block", "*spam*")], default="block"
    )
    assert rows(result_df, "rule", "fallback_rule", "verdict") == sort_rows(
        [
            ("a.test/*y", None, "block"),
            ("test", None, "allow"),
            (None, "*spam*", "block"),
            (None, None, "block"),
        ]
    )


def test_handles_empty_rules_and_empty_input(spark):
    assert rows(run_url_filter(spark, ["http://a.test/"], []), "verdict") == [
        ("allow",)
    ]
    assert rows(run_url_filter(spark, [], SITE_RULES)) == []


def test_rejects_rule_with_unknown_verdict():
    with pytest.raises(ValueError, match="Not a rule"):
        Rule.parse("deny a.test/")


def test_job_matches_reference_sql_on_edge_case_urls(spark, tmp_path):
    edge_case_urls = [
        None,
        "",
        "http://a.com",
        "http://a.net:1/es/",
        "http://a.xxx.:1",
        "x://a/%/%c3+\n",
    ]
    urls = enumerate([*CART_URL_VARIANTS, *LOOKALIKE_URLS, *edge_case_urls])
    pages_df = create_dataframe(spark, urls, "page_id long, url string")
    database = duckdb.connect()
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    database.from_arrow(pages_df.toArrow()).create("pages")
    result_df = queries.url_verdicts(spark, str(tmp_path))
    assert_matches_sql(result_df, queries.URL_VERDICTS_SQL, database)


def test_job_matches_reference_sql(spark, sample_data):
    result_df = queries.url_verdicts(spark, sample_data)
    assert_matches_sql(
        result_df, queries.URL_VERDICTS_SQL, create_corpus_database(sample_data)
    )
