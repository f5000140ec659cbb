"""Tests for URL rule matching, n-gram scoring and classification of URLs that match no rule.

All URLs are synthetic.
"""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from skytally.llm.url_filter import (
    SITE_RULES,
    Rule,
    fit_models,
    classify_urls,
    score_urls,
    url_verdicts,
)
from tests.builders import make_df
from tests.llm.corpora import collect_ordered_results, with_clashing_columns


def run_url_filter(spark, urls: list, rules) -> list[dict]:
    pages_df = with_clashing_columns(
        spark, pa.table({"url": pa.array(urls, pa.string())})
    )
    return collect_ordered_results(
        classify_urls(pages_df.withColumn("verdict", pages_df.serial), rules), urls
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (None, "", "", None),
        ("", "", "", None),
        ("example.net/en/", "", "", None),
        ("http://Shop.NET/Sale?next=/en/", "shop.net", "/Sale", "net/"),
        ("http://net/", "net", "/", "net/"),
        ("http://shop.net", "shop.net", "", None),
        ("http://shop.net#/x", "shop.net", "", None),
        ("http://planet/x", "planet", "/x", None),
        ("https://m.example.net/en/1", "m.example.net", "/en/1", "example.net/en/"),
        ("https://m.example.net/en/1", "m.example.net", "/en/1", "example.net/en/"),
        ("https://myexample.net/en/1", "myexample.net", "/en/1", "net/"),
        ("https://example.net/EN/", "example.net", "/EN/", "net/"),
        ("https://example.com:80/de/", "example.com:80", "/de/", None),
        ("a://É.org/fr/\n://b.net/", "É.org", "/fr/\n://b.net/", "org/fr/"),
        (
            f"a://example.com/de/?{'x' * 300_000}",
            "example.com",
            "/de/",
            "example.com/de/",
        ),
    ]
    results = run_url_filter(spark, [case[0] for case in cases], SITE_RULES)
    assert [
        (row["url"], row["host"], row["path"], row["rule"]) for row in results
    ] == cases
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in SITE_RULES}
    assert all(
        row["verdict"] == verdict_by_rule[row["rule"]] for row in results if row["rule"]
    )
    assert all(row["verdict"] in ("allow", "block") for row in results)


def test_unmatched_urls_are_classified_by_similarity_to_labelled_urls(spark):
    rng = random.Random(0)
    tokens_by_verdict = {
        "allow": ["wiki", "docs", "news", "guide", "maps"],
        "block": ["casino", "bet", "win4u", "xx", "pill"],
    }

    def generate_url(verdict: str, domain: str) -> str:
        subdomain, page = (
            "-".join(rng.choices(tokens_by_verdict[verdict], k=2)) for _ in range(2)
        )
        return f"https://{subdomain}.{domain}/{page}/{rng.randrange(9999)}"

    labelled_urls = [
        generate_url(verdict, f"{verdict[0]}.test")
        for verdict in tokens_by_verdict
        for _ in range(150)
    ]
    expected_verdicts = rng.choices(list(tokens_by_verdict), k=200)
    urls = [
        generate_url(verdict, "c.test") for verdict in expected_verdicts
    ] + labelled_urls
    results = run_url_filter(
        spark, urls, [Rule("allow", "a.test", "/"), Rule("block", "b.test", "/")]
    )
    assert (
        sum(
            row["verdict"] == verdict
            for row, verdict in zip(results, expected_verdicts)
        )
        >= 195
    )
    assert all(0 <= row["block_probability"] <= 1 for row in results)


def test_scores_match_interpolated_ngram_reference(spark):
    examples = [("abab", "allow"), ("abc", "allow"), ("ccba", "block"), ("cb", "block")]

    def extract_trigrams(url: str) -> list[tuple[str, str]]:
        padded = f"\x02\x02{url}\x03"
        return [(padded[i - 2 : i], padded[i]) for i in range(2, len(padded))]

    counts = defaultdict(Counter)
    for url, verdict in examples:
        for history, symbol in extract_trigrams(url):
            for context in ("", history[1:], history):
                counts[verdict, context][symbol] += 1

    def estimate_prob(verdict: str, history: str, symbol: str) -> float:
        prob = 1 / 256
        for context in ("", history[1:], history):
            if symbol_counts := counts[verdict, context]:
                prob = (symbol_counts[symbol] + len(symbol_counts) * prob) / (
                    symbol_counts.total() + len(symbol_counts)
                )
        return prob

    def compute_score(url: str) -> float:
        ratios = [
            estimate_prob("allow", *ngram) / estimate_prob("block", *ngram)
            for ngram in extract_trigrams(url)
        ]
        return sum(map(math.log, ratios)) / len(ratios)

    urls = ["ab", "cbz", ""]
    models = fit_models(
        make_df(spark, "url string, verdict string", examples), 2, 1, 1000
    )
    scores_df = score_urls(
        make_df(spark, "key string, url string", list(zip(urls, urls))), models, 2
    )
    assert dict(map(tuple, scores_df.collect())) == pytest.approx(
        {url: compute_score(url) for url in urls}
    )


@pytest.mark.parametrize("urls", [["http://a.net/", "http://a.com/"], []])
def test_falls_back_to_rules_when_training_data_is_insufficient(spark, urls):
    actual = [
        (row["verdict"], row["block_probability"])
        for row in run_url_filter(spark, urls, SITE_RULES)
    ]
    assert actual == [("block", None), ("allow", None)][: len(urls)]


def test_sample_pages_are_classified_without_python_udfs(spark, medium_dir, capsys):
    verdicts_df = url_verdicts(spark, medium_dir)
    assert {row.verdict for row in verdicts_df.collect() if not row.rule} == {
        "allow",
        "block",
    }
    verdicts_df.explain()
    assert "Python" not in capsys.readouterr().out
