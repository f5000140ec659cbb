"""Test the individual stages of the corpus pipeline."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    SCHEMA,
    make_corpus_df,
    replace_words,
    numbered,
    odd_rows,
    make_text,
)


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", [0, 1, 2, 3, 9, 10, 11, None]),
        ("near_dedup", [1, 2, 5, 5, 6, 7, 19, None, None]),
        ("substring_dedup", [5, 5, 6, None]),
        ("source_mix", []),
        ("bpe_encoding", []),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, name, dropped):
    rows = odd_rows()
    output_df = dict(corpus_pipeline.STAGES)[name](
        spark, make_corpus_df(spark, rows), ""
    )
    output_ids = Counter(row.doc_id for row in output_df.collect())
    assert Counter(row.get("doc_id") for row in rows) - output_ids == Counter(dropped)
    assert output_df.columns == SCHEMA.names or name == "bpe_encoding"


def test_near_dedup_keeps_one_copy_of_duplicated_document(spark):
    original, unrelated, near_duplicate = numbered(
        [make_text(1, 150), make_text(2, 150), replace_words(make_text(1, 150), 70)]
    )
    rows = [
        *[original] * 40,
        {**original, "source": "mirror"},
        unrelated,
        near_duplicate,
        near_duplicate,
    ]
    deduplicated_df = corpus_pipeline.drop_near_duplicates(
        spark, make_corpus_df(spark, rows), ""
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 1]
