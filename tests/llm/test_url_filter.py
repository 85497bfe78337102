"""Test URL filter rules and vocabulary matching on synthetic URLs."""

from roadmetrics.llm.queries import URL_RULES
from roadmetrics.llm.url_filter import ALLOW, BLOCK, Rule, Vocabulary, judge_urls
from tests.llm.corpora import make_dataframe, add_conflicting_columns


def judged(spark, urls, *columns, **options) -> dict:
    pages_df = add_conflicting_columns(
        make_dataframe(spark, [(url,) for url in urls], "url string"),
        "host",
        "verdict",
        "row",
        "judged",
    )
    return {
        row[0]: tuple(row[1:])
        for row in judge_urls(pages_df, **options).select("url", *columns).collect()
    }


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://casino.example.net/en/": (
            "casino.example.net",
            "/en/",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://example.net?to=http://org/fr/": ("example.net", "", None, ALLOW),
        "://org/fr/": ("org", "/fr/", "org/fr/", ALLOW),
        "http://Ä.planet/": ("Ä.planet", "/", None, ALLOW),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    assert (
        judged(spark, expected, "host", "path", "rule", "verdict", rules=URL_RULES)
        == expected
    )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    expected = {
        "http://CASINO24.example/": (BLOCK, 1, 0),
        "http://a.example/%63asino": (BLOCK, 1, 0),
        f"http://a.example/{'a/' * 200_000}xxx": (BLOCK, 1, 0),
        "http://occasinos.sussex.example/alphabet": (ALLOW, 0, 0),
        "http://cheap-pills.example/": (BLOCK, 0, 2),
        "http://poker.example/poker/poker": (ALLOW, 0, 1),
        "http://free.example/win": (ALLOW, 0, 2),
    }
    assert judged(spark, expected, "verdict", "strict_hits", "soft_hits") == expected


def test_handles_tied_rules_empty_vocabulary_and_empty_input(spark):
    options = {
        "rules": [Rule(BLOCK, "a"), Rule(ALLOW, "a")],
        "vocabulary": Vocabulary((), {}),
    }
    expected = {"x://a/": (BLOCK, "extra"), "x://casino/": (ALLOW, "extra")}
    assert judged(spark, expected, "verdict", "row", **options) == expected
    assert judged(spark, []) == {}
    assert (
        judge_urls(make_dataframe(spark, [("x://a/",)] * 2, "url string")).count() == 2
    )
