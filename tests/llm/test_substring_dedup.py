"""Test both substring deduplication operators and their shard routing against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.llm import routing
from skytally.llm.mixing import mix_sources
from skytally.llm.phrase_dedup import remove_repeated_phrases, repeated_phrases
from skytally.llm.quality import apply_quality_rules
from skytally.llm.runtime import interim_steps
from skytally.llm.suffix_dedup import (
    remove_repeated_bytes,
    repeated_byte_strings,
    build_suffix_array,
)
from skytally.llm.units import Words
from skytally.statements import statement
from tests.builders import values
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    make_corpus_df,
    distinct_documents,
    document_of,
    numbered,
    odd_rows,
    make_text,
    collect_ordered_results,
    read_sample_rows,
    text_of,
)


def find_duplicate_word_positions(
    rows: list[dict], window: int
) -> dict[tuple, set[int]]:
    seen, positions = set(), {}
    for document in distinct_documents(rows):
        words, positions[document] = document[-1].split(), set()
        for start in range(len(words) - window + 1):
            if (phrase := tuple(words[start : start + window])) in seen:
                positions[document].update(range(start, start + window))
            seen.add(phrase)
    return positions


def build_duplicate_byte_masks(
    rows: list[dict], window: int
) -> dict[tuple, np.ndarray]:
    def hash_windows(data: bytes) -> list[int]:
        return [
            hash(data[start : start + window])
            for start in range(len(data) - window + 1)
        ]

    hashes_by_doc = {
        document: hash_windows(document[-1]) for document in distinct_documents(rows)
    }
    counts = Counter(value for hashes in hashes_by_doc.values() for value in hashes)
    masks = {document: np.zeros(len(document[-1]), bool) for document in hashes_by_doc}
    for document, hashes in hashes_by_doc.items():
        for start in (start for start, value in enumerate(hashes) if counts[value] > 1):
            masks[document][start : start + window] = True
    return masks


def kept_bytes(row: dict, duplicate_mask: np.ndarray) -> bytes:
    return np.frombuffer(text_of(row), np.uint8)[~duplicate_mask].tobytes()


def span_edges(duplicate_mask: np.ndarray) -> list[int]:
    return np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False)).tolist()


def crowded_rows() -> list[dict]:
    """Build a skewed corpus: widely shared text, plus chance repeats from a tiny vocabulary."""
    line = make_text(1, 12)
    passage = make_text(2, 90)
    rng = random.Random(0)
    boilerplate_texts = [
        f"{make_text(n, 25)} {line} {make_text(n + 500, 9)} {passage}"
        for n in range(9, 49)
    ]
    random_texts = [" ".join(rng.choices(["a", "bb"], k=150)) for _ in range(20)]
    return numbered([*boilerplate_texts, *random_texts])


@pytest.mark.parametrize(
    ("rows", "window", "shard"),
    [(odd_rows, 20, 1 << 18), (crowded_rows, 12, 96), (list, 20, 1 << 18)],
)
def test_removes_repeated_phrases_after_first_occurrence(spark, rows, window, shard):
    rows = rows()
    expected = find_duplicate_word_positions(rows, window)
    results = collect_ordered_results(
        remove_repeated_phrases(make_corpus_df(spark, rows), window, shard), rows
    )
    for row, result in zip(rows, results):
        words, removed_positions = text_of(row).split(), expected[document_of(row)]
        assert text_of(result).split() == [
            w for i, w in enumerate(words) if i not in removed_positions
        ]
        assert (result["n_words"], result["n_removed"]) == (
            len(words),
            len(removed_positions),
        )
        assert {
            i for span in result["spans"] for i in range(*span.values())
        } == removed_positions
        assert removed_positions or result["text"] == row.get("text")


@pytest.mark.parametrize(
    ("rows", "window", "shard"),
    [(odd_rows, 400, 1 << 18), (crowded_rows, 40, 320), (list, 400, 1 << 18)],
)
def test_removes_all_occurrences_of_repeated_byte_strings(spark, rows, window, shard):
    rows = rows()
    expected_masks = build_duplicate_byte_masks(rows, window)
    results = collect_ordered_results(
        remove_repeated_bytes(make_corpus_df(spark, rows), window, shard), rows
    )
    for row, result in zip(rows, results):
        mask = expected_masks[document_of(row)]
        assert result["kept_bytes"] == kept_bytes(row, mask)
        assert (result["n_bytes"], result["n_removed"]) == (len(mask), mask.sum())
        assert [
            edge for span in result["spans"] for edge in span.values()
        ] == span_edges(mask)


def test_byte_dedup_threshold_counts_bytes_not_words(spark):
    many_words = " ".join(f"w{i:02}" for i in range(100))
    few_words = "x" + " ".join(f"{i:039}" for i in range(10))
    assert (len(many_words), len(few_words)) == (399, 400)
    rows = numbered(
        [f"({many_words})", f"[{many_words}]", f"({few_words})", f"[{few_words}]"]
    )
    results = collect_ordered_results(
        remove_repeated_bytes(make_corpus_df(spark, rows)), rows
    )
    assert [result["n_removed"] for result in results] == [0, 0, 400, 400]
    assert [result["kept_bytes"] for result in results] == [
        *map(text_of, rows[:2]),
        b"()",
        b"[]",
    ]


def test_deduplicates_long_periodic_text(spark):
    corpus_df = make_corpus_df(spark, numbered(["ha " * 200_000]))
    assert remove_repeated_phrases(corpus_df).first().text == "ha "
    assert remove_repeated_bytes(corpus_df).first().spans == [(0, 600_000)]


def test_operators_compose_without_intermediate_materialisation(spark):
    passage = make_text(1, 60)
    rows = numbered([f"menu\n{passage}", f"menu\n{make_text(2, 60)} {passage}"])
    cleaned_df = apply_quality_rules(make_corpus_df(spark, rows), max_documents=1)
    assert values(mix_sources(remove_repeated_phrases(cleaned_df)), "size") == [60, 60]


def test_segments_per_key_do_not_exceed_shard_capacity(spark):
    config = routing.RoutingConfig(Words, window=12, anchor=4, shard=96)
    with interim_steps(spark) as materialise:
        segments_df = routing.route(
            make_corpus_df(spark, crowded_rows()), config, materialise
        ).stretches
        largest_group_size = (
            segments_df.groupBy("key").count().agg(F.max("count")).first()[0]
        )
    assert largest_group_size <= config.max_group


def test_phrase_report_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        repeated_phrases(spark, small_dir), statement("repeated_phrases"), small_dir
    )


def test_byte_report_matches_brute_force(spark, small_dir):
    rows = read_sample_rows(small_dir)
    expected_masks = build_duplicate_byte_masks(rows, 400)
    actual = {
        row.doc_id: row[1:] for row in repeated_byte_strings(spark, small_dir).collect()
    }
    assert any(mask.any() for mask in expected_masks.values())
    for row in rows:
        mask = expected_masks[document_of(row)]
        digest = hashlib.sha256(kept_bytes(row, mask)).hexdigest()
        n_spans = len(span_edges(mask)) // 2
        assert actual[row["doc_id"]] == (len(mask), mask.sum(), n_spans, digest)


@pytest.mark.parametrize("alphabet", [[1], [1, 2], [3, 200, 256], [5, 2**30]])
def test_suffix_array_matches_naive_sort(alphabet):
    rng = random.Random(1)
    for length in [*range(60), 1000, 3001]:
        symbols = rng.choices(alphabet, k=length)
        expected = sorted(range(length), key=lambda start: symbols[start:])
        assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected
