"""Test MinHash signatures against exact similarity, and clusters against all-pairs comparison."""

import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest

from skytally.llm.bag_minhash import Bags, compute_signatures
from skytally.llm.near_dedup import (
    classify_near_duplicates,
    drop_duplicate_rows,
    near_duplicate_classes,
    remove_near_duplicates,
)
from tests.llm.corpora import (
    make_corpus_df,
    distinct_documents,
    document_of,
    replace_words,
    numbered,
    odd_rows,
    make_text,
    collect_ordered_results,
    read_sample_rows,
)


def shingles(text: bytes) -> Counter:
    words = text.split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def find_cluster_representatives(rows: list[dict]) -> dict[tuple, tuple]:
    bags = {document: shingles(document[-1]) for document in distinct_documents(rows)}
    roots = {document: document for document in bags}
    for (left_doc, left_bag), (right_doc, right_bag) in itertools.combinations(
        bags.items(), 2
    ):
        overlap = sum(
            min(left_bag[key], right_bag[key])
            for key in left_bag.keys() & right_bag.keys()
        )
        if overlap and 5 * overlap >= 4 * (
            left_bag.total() + right_bag.total() - overlap
        ):
            low, high = sorted([roots[left_doc], roots[right_doc]])
            roots = {
                document: low if root == high else root
                for document, root in roots.items()
            }
    return roots


def families() -> list[dict]:
    """Build variants straddling the threshold, a chain, and unrelated texts sharing a passage."""
    rng = random.Random(0)
    base = make_text(1, 150)
    passage = make_text(2, 100)
    edits = [rng.sample(range(150), rng.randint(1, 4)) for _ in range(60)]
    variants = [
        replace_words(base, *positions, mark=f"m{i}x")
        for i, positions in enumerate(edits)
    ]
    chain = [
        replace_words(make_text(3, 200), *range(5, 30 * step, 10)) for step in range(7)
    ]
    unrelated = [
        f"{passage} {make_text(seed, rng.randint(8, 40))}" for seed in range(100, 140)
    ]
    boundary_cases = [
        make_text(4, 104),
        make_text(4, 84),
        make_text(5, 104),
        make_text(5, 83),
    ]
    same_shingle_set = ["a b c d e " * 5, "a b c d e " * 50]
    return numbered([*variants, *chain, *unrelated, *boundary_cases, *same_shingle_set])


@pytest.mark.parametrize("rows", [odd_rows, families, list])
def test_clusters_match_brute_force(spark, rows):
    rows = rows()
    expected = find_cluster_representatives(rows)
    for row, result in zip(
        rows,
        collect_ordered_results(
            classify_near_duplicates(make_corpus_df(spark, rows)), rows
        ),
    ):
        has_null_id, representative_id, _ = representative = expected[document_of(row)]
        assert result["class_id"] == (None if has_null_id else representative_id)
        assert result["is_duplicate"] == (representative != document_of(row))


@pytest.mark.parametrize("rows", [odd_rows, list])
def test_near_dedup_keeps_one_row_per_cluster(spark, rows):
    rows = rows() * 2
    deduplicated = (
        remove_near_duplicates(make_corpus_df(spark, rows)).toArrow().to_pylist()
    )
    assert sorted(map(document_of, deduplicated)) == sorted(
        set(find_cluster_representatives(rows).values())
    )


def test_row_deduplication_is_independent_of_input_order(spark):
    rows = [
        {**row, "source": source} for source in ("a", None, "b") for row in odd_rows()
    ]
    corpus_df = make_corpus_df(spark, rows)
    results, reordered_results = (
        sorted(drop_duplicate_rows(input_df).toArrow().to_pylist(), key=document_of)
        for input_df in (corpus_df, corpus_df.orderBy("serial", ascending=False))
    )
    assert results == reordered_results
    assert list(map(document_of, results)) == distinct_documents(rows)
    assert list(results[0]) == corpus_df.columns


def test_rows_are_partially_deduplicated_before_shuffle(spark, capsys):
    drop_duplicate_rows(make_corpus_df(spark, numbered(["again"]) * 9)).explain()
    assert "row_number(), 1, Partial" in capsys.readouterr().out


def test_sample_clusters_match_brute_force(spark, small_dir):
    expected = {
        document[1]: root[1]
        for document, root in find_cluster_representatives(
            read_sample_rows(small_dir)
        ).items()
    }
    actual = {
        row.doc_id: row.class_id
        for row in near_duplicate_classes(spark, small_dir).collect()
    }
    assert actual == expected
    assert len(set(actual.values())) < len(actual)


@pytest.mark.parametrize(
    ("left", "right", "similarity"),
    [
        ("a " * 7 + "b " * 2 + "c", "a " * 3 + "b " * 5 + "d d", 5 / 15),
        ("a " * 100, "a " * 37, 0.37),
        ("a b c d", "a b c e", 3 / 5),
        ("a b", "c", 0),
    ],
)
def test_signatures_estimate_weighted_similarity_without_bias(left, right, similarity):
    left_signature, right_signature = compute_signatures(
        Bags(pa.array([left, right]), 1), 20_000
    )
    assert (left_signature == right_signature).mean() == pytest.approx(
        similarity, abs=0.012
    )
    assert Bags(pa.array([left]), 1).similarity(Bags(pa.array([right]), 1)) == [
        similarity
    ]


def test_signatures_are_independent_of_batching():
    texts = [make_text(1, 3), make_text(2, 4000), "", make_text(3, 50)]
    batch_signatures = compute_signatures(Bags(pa.array(texts), 5), 125)
    for text, signature in zip(texts, batch_signatures):
        assert (compute_signatures(Bags(pa.array([text]), 5), 125) == signature).all()
