from tests.comparison import records
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_df,
    with_conflicting_columns,
)
from vigilake.llm.queries import SITE_RULES
from vigilake.llm.url_filter import SiteRule, Vocabulary, classify_urls

# Synthetic URLs, each with its expected host, path, rule and verdict.
CASES = [
    (
        "http://A.Example.NET/en/x?q=/de/#f",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.net?p=/en/", "example.net", "", None, "allow"),
    ("http://planet/", "planet", "/", None, "allow"),
    ("http://ÉX.test/a://b.net/\nc", "Éx.test", "/a://b.net/\nc", None, "allow"),
    (
        "http://casino.example.org/fr/1",
        "casino.example.org",
        "/fr/1",
        "org/fr/",
        "allow",
    ),
    ("http://CASINO24.test/", "casino24.test", "/", None, "block"),
    ("http://a.test/?q=%70orn", "a.test", "/", None, "block"),
    (
        "http://essex.test/specialist/alphabets",
        "essex.test",
        "/specialist/alphabets",
        None,
        "allow",
    ),
    ("http://poker.test/poker/poker", "poker.test", "/poker/poker", None, "allow"),
    ("http://poker.test/bonus", "poker.test", "/bonus", None, "block"),
    ("http://farm.test/free", "farm.test", "/free", None, "allow"),
    ("http://a.test/?" + "q-" * 200_000 + "xxx", "a.test", "/", None, "block"),
    ("example.net/en/", "", "", None, "allow"),
    ("casino", "", "", None, "block"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_pages_df(spark, urls):
    return make_df(spark, [(url, 7) for url in urls], "url string, host int")


def test_site_rules_take_precedence_and_terms_match_whole_words(spark):
    result = records(
        classify_urls(
            with_conflicting_columns(make_pages_df(spark, [case[0] for case in CASES])),
            SITE_RULES,
        )
    )
    assert [
        tuple(row[name] for name in ("url", "host", "path", "rule", "verdict"))
        for row in result
    ] == CASES
    assert_conflicting_columns_preserved(result)


def test_counts_all_overlapping_terms(spark):
    vocabulary = Vocabulary(strict=(), soft={"easy-cash": 2, "cash-now": 2, "cash": 1})
    (row,) = records(
        classify_urls(
            make_pages_df(spark, ["http://easy-cash-now.test"]), vocabulary=vocabulary
        )
    )
    assert (row["soft_terms"], row["soft_weight"], row["verdict"]) == (
        ["cash", "cash-now", "easy-cash"],
        5,
        "block",
    )


def test_first_rule_wins_ties_and_empty_vocabulary_blocks_nothing(spark):
    rules = [SiteRule("block", "a.test"), SiteRule("allow", "a.test")]
    result = classify_urls(
        make_pages_df(spark, ["http://a.test/", "http://casino.test/"]),
        rules,
        Vocabulary((), {}),
    )
    assert [row["verdict"] for row in records(result)] == ["block", "allow"]


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(make_pages_df(spark, [])).isEmpty()
