"""Test the license scan against a brute-force comparison of every block with every template."""

import random
import re

import pytest

from skytally.llm.license_texts import PHRASES, TEMPLATES
from skytally.llm.licenses import license_labels, match_templates, scan_licenses
from tests.llm.corpora import (
    make_corpus_df,
    numbered,
    odd_rows,
    make_text,
    collect_ordered_results,
    read_sample_rows,
    text_of,
)


def tokenize(text: bytes) -> list[bytes]:
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())


def find_all_matches(words: list[bytes], templates, threshold: float) -> list[tuple]:
    matches = []
    for label, text in templates:
        template = tokenize(text.encode())
        stride = next(size for size in (8, 16, 32, 64) if size >= len(template))
        for start in range(0, max(len(words) - stride, 1), stride):
            score = len(set(template) & set(words[start : start + 2 * stride])) / len(
                set(template)
            )
            if score >= threshold:
                matches.append((start, label, score))
    return matches


def summary(row: dict) -> dict:
    words = tokenize(text_of(row))
    phrases = [(label, tokenize(text.encode())) for label, text in PHRASES]
    phrase_matches = [
        (start, label)
        for label, phrase in phrases
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    template_matches = find_all_matches(words, TEMPLATES, 0.9)
    return {
        "n_words": len(words),
        "n_base": len(phrase_matches),
        "first_word": min((start for start, _ in phrase_matches), default=None),
        "last_word": max((start for start, _ in phrase_matches), default=None),
        "base_labels": ",".join(sorted({label for _, label in phrase_matches})),
        "labels": ",".join(
            sorted({match[1] for match in phrase_matches + template_matches})
        ),
        "score": max((score for _, _, score in template_matches), default=0),
    }


def notices() -> list[dict]:
    """Build synthetic documents with license notices: intact, reworded and split across rows."""
    texts = [
        "CC-BY, cc by; ALL RIGHTS\nRESERVED.",
        "ends with cc",
        "by the way: écc by, general public licensee",
        f"{make_text(1, 500)} Licensed under the Apache License,\nVersion 2.0 {make_text(2, 9)}",
        TEMPLATES[2][1].replace("binary", "compiled"),
        "The GNU General Public License (version 3) applies.",
    ]
    return [*numbered(texts), *odd_rows()]


@pytest.mark.parametrize("rows", [notices, list])
def test_scan_assigns_license_labels(spark, rows):
    rows = rows()
    results = collect_ordered_results(scan_licenses(make_corpus_df(spark, rows)), rows)
    for row, result in zip(rows, results):
        assert summary(row).items() <= result.items()
    expected_labels = ["cc-by,reserved", "", "", "apache-2.0", "bsd", "gpl,gpl-3.0"]
    assert [result["labels"] for result in results[:6]] == expected_labels[: len(rows)]


@pytest.mark.parametrize("threshold", [0.6, 1])
def test_candidate_filters_keep_all_matching_blocks(spark, threshold):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(25)]

    def make_random_text(count: int) -> str:
        return " ".join(rng.choices(vocabulary, range(25, 0, -1), k=count))

    templates = [(f"t{size}", make_random_text(size)) for size in (1, 3, 5, 8, 9, 20)]
    rows = numbered([make_random_text(size) for size in range(0, 130, 4)])
    expected = [
        (row["doc_id"], *match)
        for row in rows
        for match in find_all_matches(tokenize(text_of(row)), templates, threshold)
    ]
    matches_df = match_templates(make_corpus_df(spark, rows), templates, threshold)
    assert sorted(matches_df.drop("tag", "stride").collect()) == sorted(expected)


def test_sample_labels_match_brute_force(spark, small_dir):
    actual = {
        row.doc_id: row.asDict() for row in license_labels(spark, small_dir).collect()
    }
    expected = {row["doc_id"]: summary(row) for row in read_sample_rows(small_dir)}
    assert actual == {
        doc_id: {"doc_id": doc_id, **row} for doc_id, row in expected.items()
    }
