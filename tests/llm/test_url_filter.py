import re

import pytest
from hazeline.llm.url_filter import UrlRule, classify_urls
from hazeline.operators.frames import create_local_df


def run_url_filter(spark, urls, *rules, **options):
    """Classify ``urls`` and collect the result. All URLs in these tests are synthetic."""
    pages_df = create_local_df(
        spark,
        [(url, "old", "old") for url in urls],
        "url string, host string, verdict string",
    )
    return classify_urls(pages_df, *rules, **options).collect()


def test_blocks_urls_with_one_strict_term_or_enough_distinct_soft_terms(spark):
    expected = {
        "CASINO777": "block",
        "%63asino": "block",
        "payday_loan": "block",
        "a/" * 200_000 + "casino": "block",
        "free-bets": "block",
        "hot-live-poker": "block",
        "occasinos": "allow",
        "essex/freedom/alphabets": "allow",
        "free/free/free": "allow",
        "live-poker": "allow",
    }
    assert [
        row.verdict
        for row in run_url_filter(spark, [f"http://a.net/{path}" for path in expected])
    ] == [*expected.values()]


def test_handles_custom_terms_tied_rules_duplicates_and_empty_input(spark):
    rows = run_url_filter(
        spark,
        ["a-b", "a-b", "a", "casino"],
        strict_terms=[],
        soft_terms={5: ["a", "B"]},
    )
    assert [row.verdict for row in rows] == ["block", "block", "allow", "allow"]
    assert (
        run_url_filter(spark, ["casino"], strict_terms=[], soft_terms={})[0].verdict
        == "allow"
    )
    assert (
        run_url_filter(
            spark,
            ["x://a.b/cd"],
            [UrlRule("allow", "a.b"), UrlRule("block", "b", "/cd")],
        )[0].verdict
        == "block"
    )
    assert run_url_filter(spark, []) == []
    with pytest.raises(ValueError):
        run_url_filter(spark, [], [UrlRule("maybe", "org")])


def test_dataframe_rules_and_list_rules_give_same_result(spark, no_broadcasts):
    rules = [UrlRule("block", "Example.org", f"/{n}") for n in range(1, 30)]
    rules += [
        UrlRule("allow", "org"),
        UrlRule("allow", "example.org", "/12"),
        UrlRule("allow", "a.example.org", "/2"),
    ]
    hosts = (
        "example.org",
        "A.example.org",
        "badexample.org",
        "example.org.net",
        "x." * 500 + "org",
    )
    urls = [
        None,
        "none",
        *(
            f"https://{host}{path}"
            for host in hosts
            for path in ("", "/", "/123", "/25", "/casino")
        ),
    ]
    pages_df = create_local_df(
        spark,
        [(url, "mine", 0) for url in urls * 2],
        "url string, rule string, domain int",
    )
    rules_df = create_local_df(
        spark,
        [*rules, *rules, (None, "net", "/")],
        "verdict string, host string, path string",
    )
    expected_df = classify_urls(pages_df, rules)
    actual_df = classify_urls(pages_df, rules_df).select(expected_df.columns)
    assert sorted(actual_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )
