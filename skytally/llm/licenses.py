"""License detection: phrase matching and an exact set-containment join of blocks with templates.

The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
Words are ordered by ascending corpus frequency. To match a template, a text block must share one
of its first few words (the prefix filter), have enough words (the length filter), and have enough
remaining after the first shared one (the positional filter). Candidates that pass are verified.
"""

import math
from collections import Counter
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    lit,
    posexplode,
    size,
    sort_array,
)

from skytally.llm.arrays import lists, find_run_starts, slice_text_batches
from skytally.llm.columns import (
    annotate,
    document_keys,
    named,
    null_to_empty,
    temp_column_name,
)
from skytally.llm.license_texts import PHRASES, TEMPLATES
from skytally.llm.runtime import (
    Batches,
    make_arrow_udf,
    map_batches,
    create_local_table,
)
from skytally.llm.tables import read_documents
from skytally.llm.units import Words

LabelledTexts = Sequence[tuple[str, str]]

_MIN_STRIDE = 8
_INDEX_SCHEMA = "stride int, token int, label string, template array<int>, needed int"


class _Tokens(Words):
    """Tokenises text into runs of ASCII alphanumeric or non-ASCII characters, lowercasing A-Z."""

    def __init__(self, texts: pa.Array):
        super().__init__(pc.ascii_lower(texts))

    @staticmethod
    def _is_word_byte(data: np.ndarray) -> np.ndarray:
        return (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)

    def numbered(self, vocabulary: Sequence[bytes]) -> np.ndarray:
        """Return each word's index in `vocabulary`, or -1 if it is out of vocabulary."""
        value_set = pa.array(vocabulary, pa.large_binary())
        return pc.index_in(self.spellings(), value_set).fill_null(-1).to_numpy()

    def locate(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map flat word indices to their row and their position within that row."""
        row = np.searchsorted(self.bounds, word_indices, "right") - 1
        return row, word_indices - self.bounds[row]


def _tokenise_entries(entries: LabelledTexts) -> list[tuple[str, list[bytes]]]:
    tokenised = [
        (label, _Tokens(pa.array([text])).spellings().to_pylist())
        for label, text in entries
    ]
    if not all(words for _, words in tokenised):
        raise ValueError("Every phrase and template needs at least one word")
    return tokenised


def _count_words(vocabulary: list[bytes], batches: Batches) -> Batches:
    counts = np.zeros(len(vocabulary) + 1, np.int64)
    for batch in slice_text_batches(batches):
        counts += np.bincount(
            _Tokens(batch["text"]).numbered(vocabulary) + 1, minlength=len(counts)
        )
    yield pa.record_batch(
        {"word": pa.array(vocabulary, pa.binary()), "count": counts[1:]}
    )


def _sort_by_frequency(texts: DataFrame, vocabulary: list[bytes]) -> list[bytes]:
    """Sort `vocabulary` by ascending frequency across `texts`."""
    counts = map_batches(
        texts, partial(_count_words, vocabulary), "word binary, count long"
    )
    totals = Counter(
        {bytes(word): total for word, total in counts.groupBy("word").sum().collect()}
    )
    return sorted(vocabulary, key=totals.__getitem__)


def _extract_blocks(
    vocabulary: list[bytes], least_needed: dict[int, int], batches: Batches
) -> Batches:
    """Yield each block's sorted, distinct token ids, skipping blocks too small for any template."""
    for batch in slice_text_batches(batches):
        terms = _Tokens(batch["text"])
        token_ids = terms.numbered(vocabulary)
        in_vocab = np.flatnonzero(token_ids >= 0)
        row, position = terms.locate(in_vocab)
        for stride, min_overlap in least_needed.items():
            last_block = np.maximum((np.diff(terms.bounds) - 1) // stride - 1, 0)[row]
            block_ids = np.clip(position // stride - [[1], [0]], 0, last_block)
            keys = (terms.bounds[row] + block_ids * stride) * len(
                vocabulary
            ) + token_ids[in_vocab]
            keys = np.sort(keys, axis=None)
            start, token = np.divmod(keys[find_run_starts(keys)], len(vocabulary))
            offsets = find_run_starts(start)
            block_rows, first_word = terms.locate(start[offsets])
            tokens = pa.ListArray.from_arrays(
                np.append(offsets, len(token)), token.astype(np.int32)
            )
            blocks = pa.record_batch(
                {
                    "doc": batch["doc"].take(block_rows),
                    "tag": batch["tag"].take(block_rows),
                    "start": first_word,
                    "stride": np.full(len(offsets), stride, np.int32),
                    "tokens": tokens,
                }
            )
            yield blocks.filter(np.diff(offsets, append=len(token)) >= min_overlap)


def match_templates(
    documents: DataFrame, templates: LabelledTexts, threshold: float = 0.9
) -> DataFrame:
    """Find every block of `text` containing at least `threshold` of a template's distinct words.

    For each template, blocks start at every multiple of `stride` and are two strides long. The
    stride is the template length rounded up to a power of two (minimum 8), so every occurrence
    falls entirely within some block.
    Returns `doc`, `tag`, the block's `start` and `stride` in words, `label` and `containment`.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    texts = documents.select(*named(document_keys()), null_to_empty().alias("text"))
    tokenised = _tokenise_entries(templates)
    words = sorted({word for _, words in tokenised for word in words})
    vocabulary = _sort_by_frequency(texts.select("text"), words)
    rank = {word: i for i, word in enumerate(vocabulary)}

    prefixes, min_overlaps = [], {}
    for label, words in tokenised:
        stride = max(1 << (len(words) - 1).bit_length(), _MIN_STRIDE)
        tokens = sorted({rank[word] for word in words})
        min_overlap = math.ceil(round(threshold * len(tokens), 9))
        min_overlaps[stride] = min(min_overlap, min_overlaps.get(stride, min_overlap))
        prefix = tokens[: len(tokens) - min_overlap + 1]
        prefixes += [(stride, token, label, tokens, min_overlap) for token in prefix]
    prefix_index = create_local_table(documents.sparkSession, prefixes, _INDEX_SCHEMA)

    schema = "doc long, tag long, start long, stride int, tokens array<int>"
    blocks = map_batches(
        texts, partial(_extract_blocks, vocabulary, min_overlaps), schema
    )
    overlap, min_overlap = array_intersect("tokens", "template"), col("needed")
    return (
        blocks.select("*", posexplode("tokens").alias("position", "token"))
        .join(broadcast(prefix_index), ["stride", "token"])
        .filter(
            (size("tokens") >= min_overlap)
            & (size("tokens") - col("position") >= min_overlap)
        )
        # Emit each pair only at its first shared token to avoid duplicates.
        .filter((get(overlap, 0) == col("token")) & (size(overlap) >= min_overlap))
        .withColumn("containment", size(overlap) / size("template"))
        .select("doc", "tag", "start", "stride", "label", "containment")
    )


def _find_phrase_positions(
    phrases: list[tuple[str, list[bytes]]], texts: pa.Array
) -> pa.Array:
    vocabulary = sorted({word for _, words in phrases for word in words})
    terms = _Tokens(texts)
    token_ids = terms.numbered(vocabulary)
    matches = [np.empty((2, 0), np.int64)]
    for phrase_id, (_, words) in enumerate(phrases):
        starts = np.flatnonzero(token_ids == vocabulary.index(words[0]))
        starts = starts[
            starts + len(words) <= terms.bounds[terms.locate(starts)[0] + 1]
        ]
        for offset, word in enumerate(words):
            starts = starts[token_ids[starts + offset] == vocabulary.index(word)]
        matches.append([starts, np.full(len(starts), phrase_id)])
    starts, phrase_id = np.concatenate(matches, axis=1)
    order = np.argsort(starts, kind="stable")
    row, position = terms.locate(starts[order])
    labels = pa.array([label for label, _ in phrases], pa.string()).take(
        phrase_id[order]
    )
    return pa.StructArray.from_arrays(
        [
            np.diff(terms.bounds),
            lists(position, row, len(texts)),
            lists(labels, row, len(texts)),
        ],
        ["n_words", "starts", "labels"],
    )


def _find_phrases(text: Column, phrases: LabelledTexts) -> Column:
    tokenised = _tokenise_entries(phrases)

    def find_phrases(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [_find_phrase_positions(tokenised, batch["text"]) for batch in batches]
        )

    return_type = "n_words long, starts array<long>, labels array<string>"
    return make_arrow_udf(find_phrases, return_type)(text)


def scan_licenses(
    documents: DataFrame,
    phrases: LabelledTexts = PHRASES,
    templates: LabelledTexts = TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Label each document by the license phrases and templates in its `text`.

    Adds `n_words`, `n_base` (the number of phrase matches), `first_word` and `last_word` (start
    positions of the first and last phrase match, null if none), `base_labels` (phrase labels),
    `labels` (phrase and template labels) and `score` (highest containment of a matched template,
    0 if none). Labels are deduplicated, sorted and comma-separated. Null or empty text has no words
    and no labels, and duplicate rows get the same result.

    Long texts are not truncated, ids may be null, and empty input gives empty output. Other columns
    are preserved unless an output column has the same name.
    """
    template_matches = (
        match_templates(documents, templates, threshold)
        .groupBy("doc", "tag")
        .agg(collect_set("label").alias("labels"), F.max("containment").alias("score"))
    )
    phrase_col = temp_column_name()
    phrase_hits = col(phrase_col)

    def join_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    def build_summary_columns(match: Column) -> dict[str, Column]:
        return {
            "n_words": phrase_hits["n_words"],
            "n_base": size(phrase_hits["starts"]).cast("long"),
            "first_word": array_min(phrase_hits["starts"]),
            "last_word": array_max(phrase_hits["starts"]),
            "base_labels": join_labels(phrase_hits["labels"]),
            "labels": join_labels(
                concat(phrase_hits["labels"], coalesce(match["labels"], array()))
            ),
            "score": coalesce(match["score"], lit(0.0)),
        }

    scanned = documents.withColumn(phrase_col, _find_phrases(null_to_empty(), phrases))
    return annotate(
        scanned, template_matches, document_keys(), build_summary_columns
    ).drop(phrase_col)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license labels and match positions for each document."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return scan_licenses(documents).drop("text")
