import random
import re

from mailquarry.llm import queries, settings
from mailquarry.llm.url_filter import (
    index_rules,
    classify_urls,
    compile_pattern_rules,
    compile_site_rules,
)
from tests.llm.corpus import (
    run_duckdb,
    add_conflicting_columns,
    collect_without_conflicting_columns,
)
from tests.support import assert_same_table, final_plan, make_df, rows


def compile_rules(spark, sites=(), patterns=()):
    sites_df = make_df(spark, "host STRING, path STRING, verdict STRING", list(sites))
    patterns_df = make_df(spark, "pattern STRING, verdict STRING", list(patterns))
    return compile_site_rules(sites_df).union(compile_pattern_rules(patterns_df))


def make_pages_df(spark, urls):
    return make_df(spark, "page_id LONG, url STRING", list(enumerate(urls)))


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    expected = [
        (
            "http://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/15",
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://x.org?/es/", "x.org", "", None, "allow"),
        ("http://x.com:80/de/", "x.com:80", "/de/", None, "allow"),
        ("http://x.net/a.com/de/", "x.net", "/a.com/de/", None, "allow"),
        ("a?b://É.com/de/\n://c", "É.com", "/de/\n://c", "com/de/", "block"),
        ("http://casino.com/fr/", "casino.com", "/fr/", "com/fr/", "allow"),
        (
            "http://x.net/" + "a/" * 50_000 + "?Casino",
            "x.net",
            "/" + "a/" * 50_000,
            "^casino^",
            "block",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    invalid_rules = [(None, "/", "block"), ("net", "/", None)]
    rules_df = compile_rules(
        spark,
        [*settings.SITE_RULES * 2, *invalid_rules],
        [("^casino^", "block"), (None, "block")],
    )
    pages_df = make_pages_df(spark, [row[0] for row in expected])
    classified_rows = collect_without_conflicting_columns(
        classify_urls(
            add_conflicting_columns(pages_df.union(pages_df), "host", "verdict"),
            rules_df,
        )
    )
    actual = [
        tuple(row[c] for c in ("page_id", "url", "host", "path", "rule", "verdict"))
        for row in classified_rows
    ]
    assert sorted(actual) == sorted([(i, *row) for i, row in enumerate(expected)] * 2)


def test_indexed_lookup_matches_full_scan(spark, as_on_a_cluster):
    rng = random.Random(2)

    def random_string(tokens, max_tokens):
        return "".join(rng.choices(tokens, k=rng.randint(3, max_tokens)))

    addresses = [
        random_string(["ad", "s", "X", "1", "/", ".", "-", "?"], 12) for _ in range(400)
    ]
    patterns = {
        random_string(["ad", "s", "x", "1", "/", ".", "?", "*", "^"], 7)
        for _ in range(300)
    }

    def matches(pattern, address):
        wildcards = {"*": ".*", "^": "(^|[^a-z0-9]|$)"}
        return re.search(
            "".join(wildcards.get(c, re.escape(c)) for c in pattern), address.lower()
        )

    expected_rules = [
        max(
            (p for p in patterns if matches(p, address)),
            key=lambda p: (len(p), p),
            default=None,
        )
        for address in addresses
    ]
    rules_df = compile_rules(
        spark, patterns=[(pattern, "block") for pattern in patterns]
    )
    classified_df = classify_urls(
        make_pages_df(spark, [f"http://{address}" for address in addresses]), rules_df
    )
    assert len(set(expected_rules)) > 50
    assert rows(classified_df.select("page_id", "rule")) == list(
        enumerate(expected_rules)
    )


def test_indexes_rule_by_rarest_complete_token(spark):
    rules_df = compile_rules(
        spark,
        [("example.org", "/en/1", "block"), ("gone.org", "/", "block")],
        [("ad*s", "block")],
    )
    token_counts = [("", 9), ("example", 9), ("org", 3), ("en", 5), ("1", 1)]
    index_df = index_rules(
        rules_df, make_df(spark, "token STRING, urls LONG", token_counts)
    )
    assert rows(index_df.select("rule", "token")) == [
        ("ad*s", ""),
        ("example.org/en/1", "org"),
    ]


def test_prefers_block_on_tie_and_handles_empty_inputs(spark):
    rules_df = compile_rules(spark, [("a.org", None, "allow"), ("A.org", "", "block")])
    pages_df = make_pages_df(spark, ["http://a.org", "http://a.organ"])
    assert rows(classify_urls(pages_df, rules_df).select("page_id", "verdict")) == [
        (0, "block"),
        (1, "allow"),
    ]
    unmatched_df = classify_urls(pages_df, compile_rules(spark), default="block")
    assert rows(unmatched_df.select("verdict")) == [("block",)] * 2
    assert rows(classify_urls(make_pages_df(spark, []), rules_df)) == []


def test_query_matches_reference_sql_without_python_udfs(spark, small_archive):
    verdicts_df = queries.url_verdicts(spark, small_archive)
    expected = run_duckdb(small_archive, queries.SITE_RULE_OF_PAGE_SQL)
    assert_same_table(verdicts_df.select(*expected.column_names), expected)
    assert not re.search("Python|Arrow|NestedLoop", final_plan(verdicts_df))
