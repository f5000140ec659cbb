"""Deduplicate passages with sharded Aho-Corasick automata, keeping the first occurrence.

Scanning every document with every automaton would be quadratic in the corpus size. Instead, all
documents are streamed through `routing`, which assigns each text segment to the only shard whose
automaton could match it. Each shard verifies the repeated passages in its segments, compiles them
into an automaton, and scans its text to find every occurrence.
"""

import hashlib
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col

from skytally.llm import routing
from skytally.llm.arrays import RollingHash, expand_ranges, find_run_starts, mix_hash64
from skytally.llm.columns import annotate, document_keys, null_to_empty
from skytally.llm.runtime import (
    Materialiser,
    make_arrow_udf,
    interim_steps,
    materialise_lookup,
)
from skytally.llm.tables import read_documents
from skytally.llm.units import Words, word_count

# A trie node's children are searched linearly, so encode each word as two symbols from small
# alphabets. The alphabets are disjoint, which keeps matches aligned with word boundaries.
_SYMBOLS_PER_WORD, _FIRST_ALPHABET = 2, 128


def _encode_word_ids(word_ids: np.ndarray) -> str:
    high, low = np.divmod(word_ids, _FIRST_ALPHABET)
    symbols = np.column_stack([low + 1, high + _FIRST_ALPHABET + 1]).astype("<u4")
    return symbols.tobytes().decode("utf-32-le", "surrogatepass")


def _find_repeated_passages(
    word_ids: np.ndarray, encoded: str, bounds: np.ndarray, window: int
) -> set[str]:
    """Find maximal runs of repeated windows by hash, then verify them against the earlier text."""
    _, positions = expand_ranges(bounds[:-1], np.diff(bounds) - window + 1)
    hashes = RollingHash(mix_hash64(word_ids.astype(np.uint64))).windows(window)[
        positions
    ]
    _, first_idx, unique_idx = np.unique(hashes, return_index=True, return_inverse=True)
    distance = positions - positions[first_idx[unique_idx]]
    positions = positions[distance > 0]
    distance = distance[distance > 0]
    run_starts = find_run_starts(distance, positions - np.arange(len(positions)))
    lengths = np.diff(run_starts, append=len(positions)) + window - 1
    runs = (
        np.column_stack([positions[run_starts], lengths, distance[run_starts]])
        * _SYMBOLS_PER_WORD
    )
    candidates = (
        (encoded[pos : pos + length], pos - offset)
        for pos, length, offset in runs.tolist()
    )
    return {
        passage
        for passage, earlier_pos in candidates
        if encoded.startswith(passage, earlier_pos)
    }


def _find_occurrences(
    passages: set[str], encoded: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage id, start and end of every occurrence, ordered by end position."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage_id, passage in enumerate(passages):
        automaton.add_word(passage, passage_id)
    automaton.make_automaton()
    last_symbol, passage = np.fromiter(
        automaton.iter(encoded) if passages else (), (np.int64, 2)
    ).T
    lengths = np.fromiter(map(len, passages), np.int64) // _SYMBOLS_PER_WORD
    end = (last_symbol + 1) // _SYMBOLS_PER_WORD
    return passage, end - lengths[passage], end


def _search_shard(window: int, shard: pa.RecordBatch) -> pa.RecordBatch:
    shard = routing.sort_by_location(shard)
    words = Words(shard["text"])
    word_ids = words.spellings().dictionary_encode().indices.to_numpy()
    encoded = _encode_word_ids(word_ids)
    passages = _find_repeated_passages(word_ids, encoded, words.bounds, window)
    passage_ids, start, end = _find_occurrences(passages, encoded)

    row = np.searchsorted(words.bounds, start, "right") - 1
    in_bounds = np.flatnonzero(end <= words.bounds[row + 1])
    duplicates = np.delete(
        in_bounds, np.unique(passage_ids[in_bounds], return_index=True)[1]
    )
    # Drop occurrences contained in another, since they are redundant.
    duplicates = duplicates[np.lexsort([-end[duplicates], start[duplicates]])]
    duplicates = duplicates[find_run_starts(np.maximum.accumulate(end[duplicates]))]
    row = row[duplicates]
    start = start[duplicates]
    end = end[duplicates]
    return pa.record_batch(
        {
            "doc": shard["doc"].take(row),
            "tag": shard["tag"].take(row),
            "start": shard["start"].to_numpy()[row] + start - words.bounds[row],
            "length": end - start,
        }
    )


def _find_duplicate_occurrences(
    documents: DataFrame, layout: routing.RoutingConfig, materialise: Materialiser
) -> DataFrame:
    segments, duplicates = routing.route(documents, layout, materialise)
    search = partial(_search_shard, layout.window)
    matches = routing.search_shards(segments, layout, search, routing.LOCATION_SCHEMA)
    return matches.union(duplicates.filter("later").drop("later"))


def remove_repeated_phrases(
    documents: DataFrame, window: int = 20, shard_words: int = 1 << 18
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also occurs earlier.

    An earlier occurrence starts in a preceding document or earlier in the same one, based on the
    original input. Words are split on ASCII whitespace and compared exactly, and each is removed
    with its trailing whitespace. Adds `n_words` (before removal), `n_removed` and the removed
    `spans` as word offsets. Null texts and texts shorter than a window are unchanged. Duplicate
    input rows do not count as repeats of each other. The result does not depend on `shard_words`.

    Long texts are not truncated, null ids sort last, and empty input produces empty output. Other
    columns are preserved unless an output column has the same name.
    """
    layout = routing.RoutingConfig(Words, window, max(2 * window // 5, 1), shard_words)
    with interim_steps(documents.sparkSession) as materialise:
        duplicates = _find_duplicate_occurrences(documents, layout, materialise)
        removals = materialise_lookup(routing.merge_spans(duplicates))

    def build_output_columns(matched: Column) -> dict[str, Column]:
        spans = coalesce(matched["spans"], array())
        return {
            "text": routing.remove_spans(Words, col("text"), matched["spans"]).cast(
                "string"
            ),
            "n_words": word_count(null_to_empty()),
            "n_removed": routing.total_span_length(spans),
            "spans": spans,
        }

    return annotate(documents, removals, document_keys(), build_output_columns)


def _word_digests(texts: pa.Array) -> pa.Array:
    normalised = (b" ".join(text.as_py().split()) for text in texts)
    return pa.array(
        (hashlib.sha256(text).hexdigest() for text in normalised), pa.string()
    )


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals per document after keeping only the first occurrence of each 20-gram."""
    digest = make_arrow_udf(_word_digests, "string")(null_to_empty().cast("binary"))
    return remove_repeated_phrases(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )
