"""Corpus pipeline: quality filtering, near and substring deduplication, mixing and tokenization.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
return the `documents` columns, with `n_chars` recomputed from the text; other columns are dropped.
Rows with the same id and text count as one document: near-deduplication keeps at most one of them,
and other stages keep or drop them together. Null ids, languages and sources are passed through,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from skytally.llm.bpe import standard_codec
from skytally.llm.mixing import mix_sources, explode_copies
from skytally.llm.near_dedup import remove_near_duplicates
from skytally.llm.phrase_dedup import remove_repeated_phrases
from skytally.llm.quality import apply_quality_rules
from skytally.llm.runtime import keep
from skytally.llm.tables import read_documents


def _select_document_columns(df: DataFrame) -> DataFrame:
    n_chars = length("text").cast("long").alias("n_chars")
    return df.select("doc_id", "text", "lang", "source", n_chars)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines, and drop null, short, repetitive and boilerplate-heavy texts."""
    return _select_document_columns(apply_quality_rules(docs).filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row for the first document in each near-duplicate cluster.

    Texts without words form a single cluster.
    """
    return _select_document_columns(remove_near_duplicates(docs))


def cut_repeated_phrases(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occurred earlier, and drop documents left with no words.

    A text that had no words to begin with is kept unchanged.
    """
    n_removed = col("n_removed")
    should_keep = when(n_removed == 0, True).otherwise(n_removed < col("n_words"))
    return _select_document_columns(remove_repeated_phrases(docs).filter(should_keep))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the source weights. Copies keep their id."""
    return _select_document_columns(explode_copies(mix_sources(docs)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with `token_ids` and `n_tokens`. Null text yields no tokens."""
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    encoded = standard_codec(spark).encode(docs)
    return encoded.select("doc_id", "lang", "source", n_tokens, "token_ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_phrases),
    ("source_mix", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, writing each result as Parquet to the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir))
    return docs
