"""Tests for URL parsing, rules and the regression model on unseen names. All URLs are synthetic."""

from itertools import product

import pytest

from bondrecon.llm.url_filter import ALLOW, BLOCK, UrlModel, UrlRule, classify_urls
from tests.llm import corpora

LABELLED_URL_SCHEMA = "url string, blocked boolean"
NEUTRAL_MODEL = UrlModel(0.0, [0])
RULES = [UrlRule(BLOCK, "net", "/"), UrlRule(ALLOW, "example.net", "/en/")]


def make_url_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "http://A.Example.NET/en/X?q=/de/#f": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.net?to=http://x.net/": ("example.net", "", None, ALLOW),
        "x://É.planet/a\nb": ("É.planet", "/a\nb", None, ALLOW),
        f"http://net/{'a' * 200_000}": ("net", f"/{'a' * 200_000}", "net/", BLOCK),
        **dict.fromkeys([None, "", "example.net/", "://"], ("", "", None, ALLOW)),
    }
    urls_df = corpora.with_colliding_columns(
        make_url_df(spark, [*expected, *expected]), "host", "verdict"
    )
    actual = classify_urls(urls_df, NEUTRAL_MODEL, RULES).collect()
    outcomes = [(row.host, row.path, row.rule, row.verdict) for row in actual]
    assert outcomes == [*expected.values()] * 2
    corpora.assert_colliding_columns_preserved(actual)


@pytest.mark.parametrize("pattern", ["http://{}{}.example/", "http://example/{}/{}"])
def test_model_generalises_to_unseen_names(spark, pattern):
    keyword_labels = {"casino": True, "pills": True, "library": False, "garden": False}
    rows = [
        (pattern.format(w, suffix), keyword_labels[w])
        for w, suffix in product(keyword_labels, ["1", "-hub", "24", "x"])
    ]
    model = UrlModel.fit(
        spark.createDataFrame(
            [*rows, *rows, (None, True), ("", None)], LABELLED_URL_SCHEMA
        )
    )
    classified_df = classify_urls(
        make_url_df(spark, [pattern.format(f"my{w}", "zone") for w in keyword_labels]),
        model,
    )
    assert [row.verdict for row in classified_df.collect()] == [
        BLOCK,
        BLOCK,
        ALLOW,
        ALLOW,
    ]


def test_rule_overrides_model(spark):
    classified_df = classify_urls(
        make_url_df(spark, ["a://example.net/en/", "a://b/"]), UrlModel(9.0, [0]), RULES
    )
    assert [row.verdict for row in classified_df.collect()] == [ALLOW, BLOCK]


def test_handles_empty_inputs(spark):
    untrained_model = UrlModel.fit(spark.createDataFrame([], LABELLED_URL_SCHEMA))
    assert (
        classify_urls(make_url_df(spark, ["a://b/c"]), untrained_model)
        .first()
        .block_probability
        == 0.5
    )
    assert classify_urls(make_url_df(spark, []), untrained_model).collect() == []
