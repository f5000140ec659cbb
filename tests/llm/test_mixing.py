"""Test targets against hand-computed values, rates against raking, and copies against targets."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from skytally.llm.mixing import (
    Mixer,
    capped_targets,
    mix_sources,
    explode_copies,
    source_mix,
)
from tests.llm.corpora import make_corpus_df, odd_rows, collect_ordered_results, text_of


def make_sized_rows() -> list[dict]:
    rng = random.Random(0)
    strata = [("web", "en")] * 5 + [
        ("web", None),
        ("books", "en"),
        ("books", None),
        ("books", None),
    ]
    sizes = [int(rng.lognormvariate(5, 1)) for _ in range(3000)]
    return [
        dict(zip(("source", "lang"), rng.choice(strata)), doc_id=doc_id, n_chars=size)
        for doc_id, size in enumerate(sizes)
    ]


def sum_sampled_by(
    rows: list[dict], group_column: str, weight_column: str = "copies"
) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row[group_column]] += row["size"] * row[weight_column]
    return totals


@pytest.fixture(scope="module")
def mixer(spark):
    return Mixer(
        make_corpus_df(spark, make_sized_rows()), ["source", "lang"], col("n_chars")
    )


def test_redistributes_excess_from_capped_sources():
    sizes = {"a": 10, "b": 40, "c": 150, "d": 0}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5}
    assert capped_targets(sizes, weights, 300, 2) == {
        "a": 20,
        "b": 80,
        "c": 200,
        "d": 0,
    }


def test_two_column_balancing_matches_raking(mixer):
    targets = {"source": {"web": 3e5, "books": 5e5}, "lang": {"en": 5.5e5, None: 2.5e5}}
    rows = make_sized_rows()
    sizes = np.array([row["n_chars"] for row in rows])
    raked_rates = np.ones(len(rows))
    for _ in range(100):
        for column, column_targets in targets.items():
            for value, target in column_targets.items():
                mask = np.array([row[column] == value for row in rows])
                raked_rates[mask] *= target / (sizes * raked_rates)[mask].sum()
    results = collect_ordered_results(mixer.mix(targets, max_copies=10), rows)
    assert [row["rate"] for row in results] == pytest.approx(raked_rates)
    assert all(abs(row["copies"] - row["rate"]) < 1 for row in results)
    for column, column_targets in targets.items():
        assert sum_sampled_by(results, column) == pytest.approx(
            column_targets, rel=1e-3
        )


def test_rates_converge_when_capped_by_max_copies(mixer):
    # Each rate is a source factor times a language factor. Uncapped, English books would get 3.7.
    rates = {
        ("web", "en"): 1.3,
        ("web", None): 0.6,
        ("books", "en"): 2,
        ("books", None): 1.7,
    }
    rows = make_sized_rows()
    targets = {"source": Counter(), "lang": Counter()}
    for row in rows:
        for column, column_targets in targets.items():
            column_targets[row[column]] += (
                row["n_chars"] * rates[row["source"], row["lang"]]
            )
    results = collect_ordered_results(mixer.mix(targets, max_copies=2), rows)
    assert {
        (row["source"], row["lang"]): row["rate"] for row in results
    } == pytest.approx(rates)
    assert max(row["copies"] for row in results) == 2


def test_zero_target_excludes_source_and_missing_target_leaves_it_unchanged(mixer):
    results = collect_ordered_results(
        mixer.mix({"source": {"web": 0}}), make_sized_rows()
    )
    assert {(row["source"], row["copies"]) for row in results} == {
        ("web", 0),
        ("books", 1),
    }


def test_infeasible_target_raises(mixer):
    with pytest.raises(ValueError, match="more than 2 times"):
        mixer.mix({"source": {"web": 1e9}})


@pytest.mark.parametrize("rows", [odd_rows, list])
def test_mix_sources_handles_edge_case_rows(spark, rows):
    rows = rows()
    mixed_df = mix_sources(make_corpus_df(spark, rows))
    results = collect_ordered_results(mixed_df, rows)
    assert [row["size"] for row in results] == [
        len(text_of(row).split()) for row in rows
    ]
    assert sum_sampled_by(results, "source", "rate") == pytest.approx(
        {row["source"]: row["target"] for row in results}
    )
    assert all(row["copies"] == 2 for row in results if row["source"] != "web")
    copy_counts = Counter(row.serial for row in explode_copies(mixed_df).collect())
    assert copy_counts == Counter({row["serial"]: row["copies"] for row in results})


def test_sample_meets_targets_regardless_of_partitioning(spark, medium_dir, settings):
    results = source_mix(spark, medium_dir).orderBy("doc_id").toArrow().to_pylist()
    targets = {row["source"]: row["target"] for row in results}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in results)
    )
    assert sum_sampled_by(results, "source") == pytest.approx(targets, rel=0.02)
    assert all(row["taken"] <= 2 * row["size"] for row in results)
    settings({"spark.sql.shuffle.partitions": "3"})
    assert (
        source_mix(spark, medium_dir).orderBy("doc_id").toArrow().to_pylist() == results
    )
