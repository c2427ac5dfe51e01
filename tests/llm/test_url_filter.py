"""Compare URL filter verdicts with a brute-force scan of all rules."""

import random

import pytest

from ratingyard.llm.url_filter import (
    RULES_SCHEMA,
    STANDARD_RULES,
    URL_VERDICTS_SQL,
    judge_urls,
    url_verdicts,
)
from tests.build import create_df, collect_rows
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.build import add_conflicting_columns

RESULT_COLUMNS = ("url", "host", "path", "rule", "verdict")


def test_handles_url_edge_cases_with_standard_rules(spark):
    expected = [
        (
            "X://WWW.Example.COM/en/A#y",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.example.com/en/",
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.example.com/en/",
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://É.net?u=http://a.net/fr/", "É.net", "", None, "allow"),
        (
            "x://net/fr/" + "a/" * 50_000,
            "net",
            "/fr/" + "a/" * 50_000,
            "net/fr/",
            "block",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = create_df(spark, "url string", [row[:1] for row in expected])
    pages = add_conflicting_columns(pages, "host", "rule", "_fits")
    rules = create_df(spark, RULES_SCHEMA, list(STANDARD_RULES))
    assert_same_rows(collect_rows(judge_urls(pages, rules), *RESULT_COLUMNS), expected)
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_handles_ties_null_fields_and_empty_rule_set(spark):
    pages = create_df(
        spark, "url string", [("x://a.org/p",), ("x://b.org",), ("x://c.org/",)]
    )
    rules = [
        ("allow", "a.org", "/"),
        ("block", "A.org", "/"),
        (None, "b.org", None),
        ("block", None, ""),
    ]
    result = judge_urls(pages, create_df(spark, RULES_SCHEMA, rules))
    assert_same_rows(
        collect_rows(result, "rule", "verdict"),
        [("a.org/", "block"), ("b.org", "block"), (None, "allow")],
    )
    no_rules_result = judge_urls(
        pages, create_df(spark, RULES_SCHEMA, []), default="block"
    )
    assert set(collect_rows(no_rules_result, "rule", "verdict")) == {(None, "block")}


@pytest.mark.parametrize("trie_chars", [10**6, 100])
def test_applies_longest_matching_rule_with_single_or_multiple_tries(spark, trie_chars):
    rng = random.Random(2)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "ab", "b"], k=rng.randint(1, 3)))
        return host, "/" + "".join(rng.choices(["x", "y", "/"], k=rng.randrange(4)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(40)
    ]
    expected = []
    for host, path in (generate_host_and_path() for _ in range(400)):
        matching_rules = [
            (
                len(rule_host + rule_path),
                rule_host.count("."),
                verdict,
                rule_host + rule_path,
            )
            for verdict, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        expected.append((f"http://{host}{path}", host, path, rule, verdict))
    pages = create_df(spark, "url string", [row[:1] for row in expected])
    result = judge_urls(
        pages, create_df(spark, RULES_SCHEMA, rules), trie_chars=trie_chars
    )
    assert_same_rows(collect_rows(result, *RESULT_COLUMNS), expected)


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(url_verdicts(spark, sample_dir), URL_VERDICTS_SQL, sample_dir)
