"""Tests for URL rules and their token index. All URLs are synthetic."""

import random
from fnmatch import fnmatchcase

from larder.llm.queries import URL_RULES, url_verdicts
from larder.llm.urls import RULE_SCHEMA, index_rules, apply_url_rules
from tests.llm import support
from tests.support import make_df, rows_of

SCHEMA = "page_id long, url string"


def judged(spark, urls, rules):
    return apply_url_rules(
        make_df(spark, SCHEMA, enumerate(urls)), make_df(spark, RULE_SCHEMA, rules)
    ).drop("url")


def brute_force_verdict(url: str, rules) -> tuple:
    host, slash, path = (
        url.partition("://")[2].split("?")[0].split("#")[0].partition("/")
    )
    host = host.translate(support.ASCII_LOWER)
    matches = []
    for verdict, rule in rules:
        rule_host, *rule_path = rule.partition("/")
        in_domain = fnmatchcase(host, rule_host) or fnmatchcase(host, f"*.{rule_host}")
        if in_domain and fnmatchcase(slash + path, "".join(rule_path) + "*"):
            matches.append((len(rule), verdict == "block", rule, verdict))
    return host, slash + path, *max(matches, default=(0, 0, None, "allow"))[2:]


def test_parses_and_classifies_example_urls(spark):
    cases = {
        "https://WWW.Example.ORG/es/a?b#c": (
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?x=/es/": ("example.org", "", None, "allow"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "http://a.net/b.com/de/": ("a.net", "/b.com/de/", None, "allow"),
        "://a\n.com/de/\n://x": ("a\n.com", "/de/\n://x", "com/de/", "block"),
        "http://com/de/"
        + "x/" * 200_000: ("com", "/de/" + "x/" * 200_000, "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert [row[1:] for row in rows_of(judged(spark, cases, URL_RULES))] == list(
        cases.values()
    )


def test_index_lookup_matches_brute_force(spark):
    rng = random.Random(6)

    def make_random_address(*extra_parts: str) -> str:
        parts = ["a", "b", "ab", "c1", "(", *extra_parts]
        return "".join(
            rng.choices([*parts, "."], k=rng.randint(2, 4))
            + rng.choices([*parts, "/", "/"], k=3)
        )

    rules = [
        (rng.choice(["allow", "block"]), make_random_address("*")) for _ in range(400)
    ]
    urls = [f"http://{make_random_address()}" for _ in range(300)] + [
        f"x://a.{rule.replace('*', 'b')}a" for _, rule in rules
    ]
    expected = [
        (page_id, *brute_force_verdict(url, rules)) for page_id, url in enumerate(urls)
    ]
    assert len({row[3] for row in expected}) > 100
    assert rows_of(judged(spark, urls, rules)) == expected


def test_rules_are_indexed_by_least_frequent_complete_token(spark):
    rules = make_df(
        spark,
        RULE_SCHEMA,
        [("block", rule) for rule in ("shop.com/de/", "shop.com/de", "ad*.com", "*x*")],
    )
    url_tokens = make_df(
        spark, "token string", [["com"]] * 3 + [["shop"]] * 2 + [["de"]]
    )
    expected = [
        ("*x*", ""),
        ("ad*.com", "com"),
        ("shop.com/de", "shop"),
        ("shop.com/de/", "de"),
    ]
    assert rows_of(index_rules(rules, url_tokens), "rule", "token") == expected


def test_ties_duplicates_null_rules_and_column_name_collisions(spark):
    pages = make_df(
        spark, SCHEMA, [(1, "http://a.b/"), (1, "http://a.b/"), (None, "http://c/")]
    )
    rules = make_df(
        spark,
        RULE_SCHEMA,
        [("allow", "a.b"), ("block", "A.B"), ("block", None), (None, "c")],
    )
    result = apply_url_rules(
        support.with_clashing_columns(pages, "host", "rule", "verdict"),
        rules,
        default="review",
    )
    assert rows_of(result, "page_id", "rule", "verdict") == [
        (1, "A.B", "block")
    ] * 2 + [(None, None, "review")]
    support.assert_columns_untouched(result)


def test_empty_tables(spark):
    assert judged(spark, [], URL_RULES).isEmpty()
    assert rows_of(judged(spark, ["http://a/"], []), "verdict") == [("allow",)]


def test_report_on_sample_data(spark, small_data):
    pages = support.sample_rows(small_data, "pages")
    expected = sorted(
        (page["page_id"], *brute_force_verdict(page["url"] or "", URL_RULES))
        for page in pages
    )
    assert rows_of(url_verdicts(spark, small_data)) == expected
