"""All URLs in this module are synthetic test data."""

from random import Random

import numpy as np
import pytest

from chartlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_model,
)
from tests.llm.corpus import generate_text, with_extra_columns

RULES = [
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(ALLOW, "a.test", "/x"),
    UrlRule(BLOCK, "test", "/xyz"),
]

CASES = {
    "http://WWW.Example.com/en/A?x#y": (
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        ALLOW,
    ),
    "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", BLOCK),
    "https://example.com/en/1#top": ("example.com", "/en/1", "example.com/en/", BLOCK),
    "https://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "https://example.com?to=http://b.com/": ("example.com", "", None, ALLOW),
    "https://example.com:80/en/": ("example.com:80", "/en/", None, ALLOW),
    "x://É.COM/a\nb": ("É.com", "/a\nb", "com/", ALLOW),
    "http://a.test/xyz": ("a.test", "/xyz", "test/xyz", BLOCK),
    "http://a.com/" + "p" * 600_000: ("a.com", "/" + "p" * 600_000, "com/", ALLOW),
    "example.com/en/": ("", "", None, ALLOW),
    "://": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "url string, verdict string")


@pytest.fixture(scope="module")
def undecided(spark):
    return train_url_model(
        create_labelled_df(spark, [("http://a.test/", None), (None, "unknown")])
    )


def test_parses_urls_and_applies_longest_matching_rule(spark, undecided):
    urls_df = with_extra_columns(
        create_labelled_df(spark, [(url, "old") for url in CASES] * 2), "HOST", "rule"
    )
    actual = classify_urls(urls_df, undecided, RULES).collect()
    assert len(actual) == 2 * len(CASES)
    for row in actual:
        assert (row.host, row.path, row.rule, row.verdict) == CASES[row.url]


def test_classifies_unseen_urls_with_separate_host_and_path_features(spark):
    rng = Random(12)

    def make_example(seed):
        domain, page = generate_text(seed, 2, 10**6).split()
        return rng.choice(
            [
                (f"http://{domain}casino.test/{page}", BLOCK),
                (f"http://{domain}.test/{page}/keygen", BLOCK),
                (f"http://{domain}.test/{page}/casino", ALLOW),
                (f"http://{domain}.test/{page}", ALLOW),
            ]
        )

    rows = list(map(make_example, range(900)))
    model = train_url_model(create_labelled_df(spark, rows[:600]), max_rows=400)
    predictions = (
        classify_urls(create_labelled_df(spark, rows[600:]), model)
        .select("url", "verdict")
        .collect()
    )
    assert np.mean([tuple(row) in rows for row in predictions]) > 0.98
    overridden_df = classify_urls(
        create_labelled_df(spark, rows[600:]), model, [UrlRule(ALLOW, "test")]
    )
    assert overridden_df.filter("verdict = 'block'").isEmpty()


def test_empty_input(spark, undecided):
    assert classify_urls(create_labelled_df(spark, []), undecided, RULES).isEmpty()


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError):
        UrlRule("maybe", "a.test")
