"""Test quality metrics against plain Python, and boilerplate removal against hand-worked cases."""

import random
from collections import Counter

import pytest

from skytally.llm.quality import apply_quality_rules, quality_verdicts
from tests.llm.corpora import (
    make_corpus_df,
    numbered,
    odd_rows,
    make_text,
    collect_ordered_results,
    read_sample_rows,
    text_of,
)


def compute_expected_metrics(row: dict) -> dict:
    text = text_of(row)
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode()),
        "n_symbols": sum(map(text.count, b"#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 2 * n_repeat_words > len(words),
    }


def edge_rows() -> list[dict]:
    random_text = " ".join(random.Random(0).choices("abcdef", k=120))
    half_repeated = f"{make_text(1, 15)} {make_text(2, 30)} {make_text(1, 15)}"
    texts = [
        make_text(3, 49),
        make_text(3, 50),
        half_repeated,
        random_text,
        "a a a a",
        "x\n\nx\r\n \nx\n \n",
    ]
    return [*numbered(texts), *odd_rows()]


@pytest.mark.parametrize("rows", [edge_rows, list])
def test_metrics_match_reference_and_infrequent_lines_are_kept(spark, rows):
    rows = rows()
    for row, result in zip(
        rows,
        collect_ordered_results(apply_quality_rules(make_corpus_df(spark, rows)), rows),
    ):
        assert compute_expected_metrics(row).items() <= result.items()
        assert (result["text"], result["kept"]) == (
            row.get("text"),
            not result["base_failed"],
        )


def test_removes_per_source_boilerplate_and_rejects_documents_left_too_short(spark):
    footer = make_text(99, 60)
    bodies = [make_text(seed, 100) for seed in range(8)]
    headers = ["Page 1 of 20", "PAGE 22  of 7 ", "\tpage 3 of 456\r", "page 4 of 4"]
    pages = [f"{header}\n{body}\n\n{footer}" for header, body in zip(headers, bodies)]
    pages_at_threshold = [f"{body}\n{footer}" for body in bodies[4:7]]
    rows = [
        *numbered([*pages, f"{footer}\n{make_text(50, 20)}"], source=None),
        *numbered(pages_at_threshold, source="books"),
        *numbered([bodies[7]] * 9, source="copies"),
    ]
    results = collect_ordered_results(
        apply_quality_rules(make_corpus_df(spark, rows), max_documents=3), rows
    )
    assert [(row["text"], row["n_removed_lines"], row["kept"]) for row in results] == [
        *((f"{body}\n", 2, True) for body in bodies[:4]),
        (make_text(50, 20), 1, False),
        *((text, 0, True) for text in [*pages_at_threshold, *[bodies[7]] * 9]),
    ]
    lenient_df = apply_quality_rules(
        make_corpus_df(spark, rows), max_documents=3, max_share=0.8
    )
    assert [
        row["n_removed_lines"] for row in collect_ordered_results(lenient_df, rows)[:6]
    ] == [1, 1, 1, 1, 1, 0]


def test_sample_verdicts_match_reference_without_python_udfs(spark, small_dir, capsys):
    verdicts_df = quality_verdicts(spark, small_dir)
    actual = {row.doc_id: row.asDict() for row in verdicts_df.collect()}
    for row in read_sample_rows(small_dir):
        assert compute_expected_metrics(row).items() <= actual[row["doc_id"]].items()
    verdicts_df.explain()
    assert "Python" not in capsys.readouterr().out
