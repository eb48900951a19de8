"""Tests for URL rules on hand-computed cases and URL language models against reference Witten-Bell smoothing."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from starmill.llm.queries import URL_RULES, url_verdicts
from starmill.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    classify_urls,
    fit_from_rules,
)
from starmill.llm.url_model import END, START, UNSEEN_PROBABILITY, fit_url_model
from tests.llm.corpora import EDGE_CASE_PAGES, create_corpus_df, random_text
from tests.support import to_multiset, collect_rows

URL_RULE_CASES = [
    (
        "https://www.example.com/en/1",
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
        ALLOW,
    ),
    (
        "https://a.WWW.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    (
        "https://Blog.Example.COM/en/2?x=/y#z",
        "blog.example.com",
        "/en/2",
        "example.com/en/",
        BLOCK,
    ),
    ("https://example.com/EN/2", "example.com", "/EN/2", "com/", ALLOW),
    ("https://example.com/en", "example.com", "/en", "com/", ALLOW),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
    ("https://example.com#/en/", "example.com", "", None, None),
    ("https://example.com:80/en/", "example.com:80", "/en/", None, None),
    ("https://É.org?u=http://example.net/es/", "É.org", "", None, None),
    ("see\n/ ://net/fr/a\nb", "net", "/fr/a\nb", "net/fr/", BLOCK),
    ("http://example.net/de/", "example.net", "/de/", None, None),
    ("example.com/en/", "", "", None, None),
    (None, "", "", None, None),
]


def test_longest_matching_rule_takes_precedence(spark):
    result_df = apply_rules(
        create_corpus_df(spark, "pages", [(1, url) for url, *_ in URL_RULE_CASES]),
        URL_RULES,
    )
    assert (
        collect_rows(result_df.select("url", "host", "path", "rule", "verdict"))
        == URL_RULE_CASES
    )


def log_likelihood(url, training_urls, order):
    def extract_ngrams(text):
        text = START * order + text + END
        return [
            tuple((text[i - size : i], text[i]) for size in range(order + 1))
            for i in range(order, len(text))
        ]

    counts_by_context = defaultdict(Counter)
    for ngrams, count in Counter(
        ngrams for text in training_urls for ngrams in extract_ngrams(text)
    ).items():
        for context, character in ngrams:
            counts_by_context[context][character] += (
                count if len(context) == order else 1
            )
    total = 0.0
    for ngrams in extract_ngrams(url):
        probability = UNSEEN_PROBABILITY
        for context, character in ngrams:
            if counts := counts_by_context[context]:
                probability = (counts[character] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        total += math.log(probability)
    return total / (len(url) + 1)


def test_log_likelihood_differences_match_reference_smoothing(spark):
    accepted, rejected = (
        set(random_text(1, 60, alphabet).split()) for alphabet in ("abc.", "bcdé")
    )
    rows = [(f"http://{url}", False) for url in accepted] + [
        (f"{url}#part", True) for url in rejected
    ]
    model = fit_url_model(
        spark.createDataFrame(
            rows * 2 + [("zz", None)], "url string, rejected boolean"
        ),
        order=3,
    )
    urls = ["", "abc", "édc.b", "zz😀", *accepted]
    expected = [
        log_likelihood(url, rejected, 3) - log_likelihood(url, accepted, 3)
        for url in urls
    ]
    assert model.differences(pa.array(urls)).to_pylist() == pytest.approx(expected)


def test_probabilities_are_calibrated_and_model_size_is_bounded(spark):
    rng = random.Random(0)
    rates = {"news": 0.1, "forum": 0.5, "casino": 0.9}
    rows = [
        (f"{site}.test/{i}", rng.random() < rates[site])
        for site in rates
        for i in range(2000)
    ]
    model = fit_url_model(
        spark.createDataFrame(rows, "url string, rejected boolean"), min_share=0.002
    )
    assert len(model.rejected.own_chance) <= 6 / 0.002
    for site, rate in rates.items():
        unseen_urls = pa.array([f"{site}.test/{i}" for i in range(2000, 2200)])
        assert np.mean(model.chances(unseen_urls).to_numpy()) == pytest.approx(
            rate, abs=0.08
        )


def test_unmatched_urls_fall_back_to_model(spark):
    rules = [Rule(ALLOW, "good.test"), Rule(BLOCK, "bad.test")]
    sites = ["good.test/library/essay", "bad.test/casino/bonus"]
    training_urls = [f"https://{site}/{i}" for site in sites for i in range(100)]
    test_urls = [
        "https://new.example/casino-bonus",
        "https://new.example/essay-library",
        "https://good.test/casino/bonus",
    ]
    model = fit_from_rules(
        create_corpus_df(spark, "pages", list(enumerate(training_urls))), rules
    )
    rows = classify_urls(
        create_corpus_df(spark, "pages", list(enumerate(test_urls))), rules, model
    ).collect()
    assert [(row.rule, row.verdict) for row in rows] == [
        (None, BLOCK),
        (None, ALLOW),
        ("good.test/", ALLOW),
    ]
    assert rows[-1].block_chance > 0.5, "the rule must have overruled the model"


def test_classifies_every_edge_case_page(spark, odd_corpus):
    rows = url_verdicts(spark, odd_corpus).collect()
    assert to_multiset(row[:1] for row in rows) == to_multiset(
        row[:1] for row in EDGE_CASE_PAGES
    )
    assert all(
        row.verdict == (BLOCK if row.block_chance > 0.5 else ALLOW)
        for row in rows
        if row.rule is None
    )
