"""Co-locate the identical windows of a corpus in small shards, without shuffling every window.

A *window* is a fixed number of consecutive units, and its *anchor* is the shorter n-gram inside it
with the minimum hash (Schleimer et al., "Winnowing", 2003). Adjacent windows usually share an
anchor, so a text splits into *segments*, one per anchor, and every window belongs to exactly one.
Identical windows have identical anchors. A segment whose anchor is unique in the corpus therefore
has no repeated windows, and any other only needs comparing with segments that share its anchor.

An anchor in boilerplate can be a hot key, with more segments than a shard can hold. The task that
extracts those segments then deduplicates them and splits the rest into smaller ones, keyed by more
of their text. This repeats until each group is small or contains a single distinct window. Hashes
are only used for routing, so a collision adds work but never changes the matches.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from skytally.llm.arrays import (
    RollingHash,
    lists,
    expand_ranges,
    find_run_starts,
    mix_hash64,
    slice_text_batches,
)
from skytally.llm.columns import select_keyed_bytes
from skytally.llm.runtime import Batches, Materialiser, make_arrow_udf, map_batches
from skytally.llm.units import Bytes, Words
from skytally.operators.joins import lookup

# A range of units in a document.
LOCATION_COLUMNS = ["doc", "tag", "start", "length"]
LOCATION_SCHEMA = "doc long, tag long, start long, length long"

# `lead` is the number of units before the anchor.
_SEGMENT_SCHEMA = f"{LOCATION_SCHEMA}, key long, lead long, text binary, role string"
# Segment roles: ready to search, potentially hot key, or first/later occurrence of a duplicate.
_READY = "ready"
_CROWDED = "crowded"
_FIRST_COPY = "first"
_LATER_COPY = "later"
# Periodic text has a segment for nearly every unit, so segment text is extracted in batches.
_SEGMENTS_PER_BATCH = 8192
_PARTS_PER_SPLIT = 16
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class RoutingConfig(NamedTuple):
    """The unit type, and the window, anchor and shard sizes in those units."""

    units: type[Bytes] | type[Words]
    window: int
    anchor: int
    shard: int

    @property
    def max_group(self) -> int:
        """The maximum number of segments per key that is guaranteed to fit in a shard."""
        return max(self.shard // (2 * self.window), 2)


class RoutingResult(NamedTuple):
    """The segments left to search (`stretches`) and the duplicates found in routing (`copies`).

    `copies` holds the location of every member of each group of identical texts or segments, with
    `later` set on all but the first occurrence. Only the first is searched further.
    """

    stretches: DataFrame
    copies: DataFrame


class _Stretches(NamedTuple):
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor_at: np.ndarray
    key: np.ndarray

    def where(self, selector: np.ndarray | slice) -> "_Stretches":
        return _Stretches(*(column[selector] for column in self))

    def in_chunks(self) -> Iterator["_Stretches"]:
        for start in range(0, len(self.row), _SEGMENTS_PER_BATCH):
            yield self.where(slice(start, start + _SEGMENTS_PER_BATCH))

    def rows(
        self, texts: pa.RecordBatch, units: Bytes | Words, doc_offsets=0
    ) -> pa.RecordBatch:
        """Build a `_SEGMENT_SCHEMA` batch without `role`, given each text's document offset."""
        return pa.record_batch(
            {
                "doc": texts["doc"].take(self.row),
                "tag": texts["tag"].take(self.row),
                "start": self.start + (doc_offsets - units.bounds[:-1])[self.row],
                "length": self.end - self.start,
                "key": self.key,
                "lead": self.anchor_at - self.start,
                "text": pa.array(units.excerpts(self.start, self.end), pa.binary()),
            }
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_segments(units: Bytes | Words, layout: RoutingConfig) -> _Stretches:
    hashes = RollingHash(units.values).windows(layout.anchor)
    # Pack the position into the low bits, which also breaks ties in favour of the leftmost n-gram.
    packed = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    minima = _sliding_minimum(packed, layout.window - layout.anchor + 1)
    start = np.union1d(
        find_run_starts(minima), units.bounds[units.bounds < len(minima)]
    )
    row = np.searchsorted(units.bounds, start, "right") - 1
    last_window = start + np.diff(start, append=len(minima)) - 1
    end = np.minimum(last_window + layout.window, units.bounds[row + 1])
    anchor_pos = (minima[start] & _LOW_32_BITS_MASK).view(np.int64)
    segments = _Stretches(
        row, start, end, anchor_pos, hashes[anchor_pos].view(np.int64)
    )
    return segments.where(end - start >= layout.window)


def _extract_anchors(layout: RoutingConfig, batches: Batches) -> Batches:
    for texts in slice_text_batches(batches):
        units = layout.units(texts["text"])
        segments = _find_segments(units, layout)
        digests = (hashlib.sha256(text.as_buffer()).digest() for text in texts["text"])
        yield pa.record_batch(
            {
                "doc": texts["doc"],
                "tag": texts["tag"],
                "start": np.zeros(len(texts), np.int64),
                "length": np.diff(units.bounds),
                "digest": pa.array(digests, pa.binary()),
                "keys": lists(segments.key, segments.row, len(texts)),
            }
        )


def sort_by_location(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Sort rows by document, then by position within the document."""
    return batch.sort_by([(column, "ascending") for column in LOCATION_COLUMNS])


def _with_role(batch: pa.RecordBatch, role: str) -> pa.RecordBatch:
    text = (
        batch["text"]
        if role in (_READY, _CROWDED)
        else pa.nulls(len(batch), pa.binary())
    )
    with_text = batch.drop_columns("text").append_column("text", text)
    return with_text.append_column("role", pa.repeat(role, len(batch)))


def _merge_overlapping(batch: pa.RecordBatch) -> pa.RecordBatch:
    doc, tag, start, length = (batch[column].to_numpy() for column in LOCATION_COLUMNS)
    end = start + length
    run_starts = find_run_starts(doc, tag, np.cumsum(start > np.roll(end, 1)))
    merged_lengths = np.maximum.reduceat(end, run_starts) - start[run_starts]
    return batch.take(run_starts).set_column(
        LOCATION_COLUMNS.index("length"), "length", pa.array(merged_lengths)
    )


def _deduplicate_locally(
    batch: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the first occurrence of each distinct segment, and the locations of duplicates."""
    batch = sort_by_location(batch)
    text_ids = batch["text"].dictionary_encode().indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(text_ids), prepend=-1) > 0
    duplicates = [
        _with_role(
            batch.filter(is_first & (np.bincount(text_ids)[text_ids] > 1)), _FIRST_COPY
        ),
        _with_role(_merge_overlapping(batch.filter(~is_first)), _LATER_COPY),
    ]
    return batch.filter(is_first), pa.concat_batches(duplicates)


def _split_segments(
    segments: pa.RecordBatch, layout: RoutingConfig, width: int
) -> pa.RecordBatch:
    """Split segments by bucketing their windows on anchor offset, with a bucket size of `width`.

    All possible windows in a bucket overlap in a common core, whose hash is mixed into their key.
    """
    units = layout.units(segments["text"])
    lead = segments["lead"].to_numpy()
    last_lead = lead - (np.diff(units.bounds) - layout.window)
    row, bucket = expand_ranges(
        last_lead // width, lead // width - last_lead // width + 1
    )
    anchor_pos = units.bounds[row] + lead[row]
    core_start = anchor_pos - bucket * width
    core_hash = RollingHash(units.values).spans(
        core_start, core_start + layout.window - width + 1
    )
    parent_hash = mix_hash64((segments["key"].to_numpy()[row] + bucket).view(np.uint64))
    start = np.maximum(core_start - width + 1, units.bounds[row])
    end = np.minimum(core_start + layout.window, units.bounds[row + 1])
    subsegments = _Stretches(
        row, start, end, anchor_pos, (parent_hash + core_hash).view(np.int64)
    )
    return subsegments.rows(segments, units, segments["start"].to_numpy())


def _reduce_hot_segments(layout: RoutingConfig, width: int, crowds: Batches) -> Batches:
    for hot_batch in crowds:
        distinct, duplicates = _deduplicate_locally(hot_batch)
        yield duplicates
        for segments in slice_text_batches([distinct]):
            subsegments, duplicates = _deduplicate_locally(
                _split_segments(segments, layout, width)
            )
            yield pa.concat_batches([duplicates, _with_role(subsegments, _CROWDED)])


def _extract_segments(layout: RoutingConfig, width: int, batches: Batches) -> Batches:
    for texts in slice_text_batches(batches):
        units = layout.units(texts["text"])
        segments = _find_segments(units, layout)
        for ready_chunk in segments.where(
            np.isin(segments.key, texts[_READY].flatten())
        ).in_chunks():
            yield _with_role(ready_chunk.rows(texts, units), _READY)
        hot_chunks = segments.where(
            np.isin(segments.key, texts[_CROWDED].flatten())
        ).in_chunks()
        yield from _reduce_hot_segments(
            layout, width, (chunk.rows(texts, units) for chunk in hot_chunks)
        )


def _deduplicate_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    first = F.min(struct(*LOCATION_COLUMNS)).alias("first")
    return df.groupBy(*keys).agg(
        first, (F.max(struct(*LOCATION_COLUMNS)) > first).alias("copied")
    )


def _find_duplicates(
    df: DataFrame, deduplicated: DataFrame, keys: list[str]
) -> DataFrame:
    """Locate duplicate rows. Materialise the result separately so Spark can split skewed keys."""
    is_later = (struct(*LOCATION_COLUMNS) > col("first")).alias("later")
    return lookup(df, deduplicated.filter("copied"), keys, "inner").select(
        *LOCATION_COLUMNS, is_later
    )


def _find_repeated_keys(df: DataFrame, layout: RoutingConfig) -> DataFrame:
    """Return each `key` that occurs more than once, with a segment `role` based on its count."""
    role = (
        when(col("count") > layout.max_group, _CROWDED).otherwise(_READY).alias("role")
    )
    return df.groupBy("key").count().filter(col("count") > 1).select("key", role)


def _select_repeated_anchors(
    doc_anchors: DataFrame, layout: RoutingConfig, materialise: Materialiser
) -> DataFrame:
    """Return the repeated anchors, grouped by role, of the first document for each distinct text."""
    first = min_by(struct("tag", "keys"), "doc").alias("first")
    distinct_docs = doc_anchors.groupBy("digest").agg(first)
    anchors = distinct_docs.select("first.tag", explode("first.keys").alias("key"))
    keys_by_role = [
        collect_set(when(col("role") == role, col("key"))).alias(role)
        for role in (_READY, _CROWDED)
    ]
    repeated_keys = materialise(_find_repeated_keys(anchors, layout))
    return materialise(
        anchors.join(repeated_keys, "key").groupBy("tag").agg(*keys_by_role)
    )


def route(
    documents: DataFrame, layout: RoutingConfig, materialise: Materialiser
) -> RoutingResult:
    """Find all segments that may contain a repeated window, with few segments per routing `key`."""
    if not 1 <= layout.anchor < layout.window:
        raise ValueError("An anchor must be shorter than a window, and not empty")
    texts = select_keyed_bytes(documents)
    role = col("role")
    schema = f"{LOCATION_SCHEMA}, digest binary, keys array<long>"
    doc_anchors = map_batches(texts, partial(_extract_anchors, layout), schema)
    doc_anchors = materialise(doc_anchors.filter(col("length") >= layout.window))
    ready_dfs, duplicate_dfs = [], [
        materialise(
            _find_duplicates(
                doc_anchors, _deduplicate_by_keys(doc_anchors, ["digest"]), ["digest"]
            )
        )
    ]

    pending = texts.join(
        _select_repeated_anchors(doc_anchors, layout, materialise), "tag"
    ).dropDuplicates(["tag", "doc"])
    map_func = _extract_segments
    width = layout.window - layout.anchor + 1
    while width > 1:
        width = math.ceil(width / _PARTS_PER_SPLIT)
        segments = materialise(
            map_batches(pending, partial(map_func, layout, width), _SEGMENT_SCHEMA)
        )
        ready_dfs.append(segments.filter(role == _READY))
        merged = segments.filter(role.isin(_FIRST_COPY, _LATER_COPY))
        duplicate_dfs.append(merged.select(*LOCATION_COLUMNS, role == _LATER_COPY))
        subsegments = segments.filter(role == _CROWDED).drop("role")
        classified = materialise(
            subsegments.join(
                materialise(_find_repeated_keys(subsegments, layout)), "key"
            )
        )
        ready_dfs.append(classified.filter(role == _READY))
        map_func = _reduce_hot_segments
        pending = classified.filter(role == _CROWDED).select(*subsegments.columns)
        if pending.isEmpty():
            break
    else:
        merged = materialise(_deduplicate_by_keys(pending, ["key", "text"]))
        ready_dfs.append(merged.select("*", "first.*"))
        duplicate_dfs.append(
            materialise(_find_duplicates(pending, merged, ["key", "text"]))
        )
    ready_dfs = [
        segments.select("key", *LOCATION_COLUMNS, "text") for segments in ready_dfs
    ]
    return RoutingResult(
        reduce(DataFrame.union, ready_dfs), reduce(DataFrame.union, duplicate_dfs)
    )


def _search_shard_batches(search: Callable, size: int, batches: Batches) -> Batches:
    buffered = []
    for batch in batches:
        combined = pa.concat_batches([*buffered, batch])
        start = 0
        key_starts = find_run_starts(combined["key"].to_numpy())
        shard_ids = np.cumsum(combined["length"].to_numpy())[key_starts] // size
        for end in key_starts[find_run_starts(shard_ids)[1:]]:
            yield search(combined.slice(start, end - start))
            start = end
        buffered = [combined.slice(start)]
    yield from map(search, buffered)


def search_shards(
    segments: DataFrame,
    layout: RoutingConfig,
    search: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `search` to shards of about `layout.shard` units. No key is split across shards."""
    partitioned = segments.repartition("key").sortWithinPartitions("key")
    return map_batches(
        partitioned, partial(_search_shard_batches, search, layout.shard), schema
    )


def merge_spans(locations: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent locations into sorted `[start, end)` `spans` per document."""
    doc_window = Window.partitionBy("doc", "tag").orderBy("start", "length")
    end = col("start") + col("length")
    prev_max_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        locations.withColumn("opens", col("start") > prev_max_end)
        .withColumn("span", count_if("opens").over(doc_window))
        .groupBy("doc", "tag", "span")
        .agg(
            F.min("start").cast("int").alias("start"),
            F.max(end).cast("int").alias("end"),
        )
        .groupBy("doc", "tag")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def total_span_length(spans: Column) -> Column:
    """Return the total number of units in the spans."""
    zero = lit(0).cast("long")
    return aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"])


def remove_spans(
    unit_type: type[Bytes] | type[Words], text: Column, spans: Column
) -> Column:
    """Return the bytes of `text` with `spans` removed. Text with null spans stays in the JVM."""

    def remove_from_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        units = unit_type(texts)
        rows = spans.value_parent_indices().to_numpy()
        starts, ends = (
            units.bounds[rows] + offsets.to_numpy()
            for offsets in spans.flatten().flatten()
        )
        return units.without(rows, starts, ends)

    text_bytes = text.cast("binary")
    has_spans = spans.isNotNull()
    # Mark the UDF nondeterministic so that a downstream filter is not pushed below it, where it
    # would start a Python worker of its own.
    remove_udf = make_arrow_udf(remove_from_batch, "binary").asNondeterministic()
    remaining = remove_udf(when(has_spans, text_bytes).otherwise(lit(b"")), spans)
    return when(has_spans, remaining).otherwise(text_bytes)
