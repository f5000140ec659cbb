"""Remove every occurrence of long repeated byte strings, using a sharded suffix array.

Two suffixes only need comparing if they begin with the same window of bytes, and `routing` assigns
such suffixes to the same shard. Each shard is sorted with the difference-cover (DC3) algorithm of
Kärkkäinen and Sanders ("Simple Linear Work Suffix Array Construction", 2003), which makes identical
windows adjacent. This takes one shuffle of the candidate text, whereas running the recursion across
the cluster would shuffle a record for every byte at every level.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, octet_length, sha2, size

from skytally.llm import routing
from skytally.llm.arrays import expand_ranges, find_run_starts
from skytally.llm.columns import annotate, document_keys, null_to_empty
from skytally.llm.runtime import interim_steps, materialise_lookup
from skytally.llm.tables import read_documents
from skytally.llm.units import Bytes

_COMPARE_BATCH_BYTES = 1 << 19


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a positive integer sequence, in suffix order."""
    count = len(symbols)
    if count < 2:
        return np.arange(count)
    padded = np.concatenate([symbols, np.zeros(4, np.int64)])
    base = max(int(padded.max()), count) + 1
    pairs = padded[:-1] * base + padded[1:]
    if base**3 >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # The sample is the difference cover {1, 2} modulo 3. Its first half must end in padding, which
    # may require a dummy empty suffix, so that comparisons of lexicographic names never continue
    # into the second half.
    num_dummy = int(count % 3 == 1)
    sample = np.concatenate(
        [np.arange(1, count + num_dummy, 3), np.arange(2, count, 3)]
    )
    triples = pairs[sample] * base + padded[sample + 2]
    order = np.argsort(triples)
    sorted_triples = triples[order]
    differs = sorted_triples[1:] != sorted_triples[:-1]
    if not differs.all():
        lex_names = np.ones(len(sample), np.int64)
        lex_names[order[1:]] = np.cumsum(differs) + 1
        order = build_suffix_array(lex_names)
    sample = sample[order[num_dummy:]]
    rank = np.zeros(count + 2, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # Advancing a non-sample suffix and a sample suffix by one or two symbols puts both in the
    # sample, where they can be compared by rank.
    shift1_keys = padded[:count] * base + rank[1:-1]
    shift2_keys = pairs[:count] * base + rank[2:]
    non_sample = 3 * np.argsort(shift1_keys[::3])
    in_first_half = order[num_dummy:] < len(non_sample)
    merge_positions = (
        np.arange(len(non_sample))
        + np.searchsorted(shift1_keys[sample[in_first_half]], shift1_keys[non_sample])
        + np.searchsorted(shift2_keys[sample[~in_first_half]], shift2_keys[non_sample])
    )
    merged = np.empty(count, np.int64)
    is_sample = np.ones(count, bool)
    merged[merge_positions], is_sample[merge_positions] = non_sample, False
    merged[is_sample] = sample
    return merged


def _find_repeated_starts(
    data: np.ndarray, suffixes: np.ndarray, window: int
) -> np.ndarray:
    """Return ascending offsets of suffixes whose first `window` bytes match an adjacent suffix."""
    last_bytes = data[suffixes + (window - 1)]
    candidates = np.flatnonzero(last_bytes[1:] == last_bytes[:-1])
    windows = sliding_window_view(data, window)
    is_repeated = np.zeros(len(data), bool)
    for batch in np.array_split(
        candidates, len(candidates) * window // _COMPARE_BATCH_BYTES + 1
    ):
        lower = suffixes[batch]
        upper = suffixes[batch + 1]
        is_equal = (windows[lower] == windows[upper]).all(axis=1)
        is_repeated[lower[is_equal]] = is_repeated[upper[is_equal]] = True
    return np.flatnonzero(is_repeated)


def _search_shard(window: int, shard: pa.RecordBatch) -> pa.RecordBatch:
    text = Bytes(shard["text"])
    is_window_start = np.zeros(len(text.values), bool)
    is_window_start[
        expand_ranges(text.bounds[:-1], np.diff(text.bounds) - window + 1)[1]
    ] = True
    suffixes = build_suffix_array(text.values.astype(np.int64) + 1)
    repeat_offsets = _find_repeated_starts(
        text.values, suffixes[is_window_start[suffixes]], window
    )

    run_starts = find_run_starts(repeat_offsets - np.arange(len(repeat_offsets)))
    row = np.searchsorted(text.bounds, repeat_offsets[run_starts], "right") - 1
    return pa.record_batch(
        {
            "doc": shard["doc"].take(row),
            "tag": shard["tag"].take(row),
            "start": shard["start"].to_numpy()[row]
            + repeat_offsets[run_starts]
            - text.bounds[row],
            "length": np.diff(run_starts, append=len(repeat_offsets)) + window - 1,
        }
    )


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 400, shard_bytes: int = 1 << 18
) -> DataFrame:
    """Remove every repeated substring of at least `min_bytes` bytes from the UTF-8 encoded `text`.

    All occurrences are removed, whether in the same document or another, including overlapping
    ones. Matches never cross document boundaries. Adds `n_bytes`, `n_removed`, the removed `spans`
    as byte offsets, and `kept_bytes`, which may contain partial characters at span boundaries. A
    null text is treated as empty, and duplicate input rows do not count as repeats of each other.
    The result does not depend on `shard_bytes`.

    Long texts are not truncated, ids may be null, and empty input produces empty output. Other
    columns are preserved unless an output column has the same name.
    """
    layout = routing.RoutingConfig(
        Bytes, min_bytes, max(3 * min_bytes // 8, 1), shard_bytes
    )
    with interim_steps(documents.sparkSession) as materialise:
        segments, duplicates = routing.route(documents, layout, materialise)
        search = partial(_search_shard, min_bytes)
        matches = routing.search_shards(
            segments, layout, search, routing.LOCATION_SCHEMA
        )
        removals = materialise_lookup(
            routing.merge_spans(matches.union(duplicates.drop("later")))
        )

    def build_output_columns(matched: Column) -> dict[str, Column]:
        spans = coalesce(matched["spans"], array())
        return {
            "n_bytes": octet_length(null_to_empty()).cast("long"),
            "n_removed": routing.total_span_length(spans),
            "spans": spans,
            "kept_bytes": routing.remove_spans(
                Bytes, null_to_empty(), matched["spans"]
            ),
        }

    return annotate(documents, removals, document_keys(), build_output_columns)


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals per document after dropping all repeated substrings of at least 400 bytes."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
