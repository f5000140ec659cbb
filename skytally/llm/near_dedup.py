"""Near-duplicate clustering using BagMinHash LSH and exact similarity verification.

Pairs within an LSH bucket are never enumerated. Each member is verified against the bucket's
leader, which connects duplicate clusters of any size. If the other members still span several
clusters, an exact prefix filter finds the remaining edges, so no bucket is capped and no edge lost.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    first,
    isnotnull,
    isnull,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    nullif,
    row_number,
    struct,
    to_json,
)

from skytally.llm.arrays import lists, expand_ranges, mix_hash64, slice_text_batches
from skytally.llm.bag_minhash import Bags, compute_band_keys, compute_signatures
from skytally.llm.columns import (
    MAX_ID,
    annotate,
    select_keyed_bytes,
    document_keys,
    named,
    temp_column_name,
)
from skytally.llm.runtime import (
    Batches,
    Materialiser,
    interim_steps,
    materialise_lookup,
    map_batches,
)
from skytally.llm.tables import read_documents
from skytally.operators.graph import connected_components
from skytally.operators.joins import lookup

# Filter tolerance, so that floating-point rounding cannot drop a pair exactly at the threshold.
_EPSILON = 1e-9


def _compute_lsh_buckets(
    shingle: int, bands: int, rows: int, batches: Batches
) -> Batches:
    for batch in slice_text_batches(batches):
        bags = Bags(batch["text"], shingle)
        band_keys = compute_band_keys(
            compute_signatures(bags, bands * rows), bands
        ).ravel()
        hashed = batch.drop_columns("text").append_column(
            "digest", pa.array(bags.digests())
        )
        buckets = lists(band_keys, np.arange(len(band_keys)) // bands, len(batch))
        yield hashed.append_column("buckets", buckets)


def _verify_pair_batches(shingle: int, threshold: float, batches: Batches) -> Batches:
    for pairs in slice_text_batches(batches, "source_text", "target_text"):
        similarity = Bags(pairs["source_text"], shingle).similarity(
            Bags(pairs["target_text"], shingle)
        )
        yield pairs.drop_columns(["source_text", "target_text"]).filter(
            similarity >= threshold
        )


def _build_token_sets(shingle: int, batches: Batches) -> Batches:
    """Convert multisets to sets with the same overlaps by numbering each shingle's occurrences."""
    for batch in slice_text_batches(batches):
        bags = Bags(batch["text"], shingle)
        element, occurrence = expand_ranges(0, bags.weights)
        tokens = mix_hash64(bags.elements[element]).view(np.int64) ^ occurrence
        with_size = batch.drop_columns("text").append_column(
            "size", pa.array(bags.sizes)
        )
        yield with_size.append_column(
            "tokens", lists(tokens, bags.owners[element], len(batch))
        )


def _assign_bucket_leaders(bags: DataFrame, materialise: Materialiser) -> DataFrame:
    """Pair each non-leader `node` of a shared `bucket` with the `leader` to verify it against.

    The leader is the member with the largest total size of shared buckets across all bands. Among
    edited copies it is closest to the original, so the others resemble it more than each other.
    """
    banded = bags.select("node", explode("buckets").alias("bucket"))
    shared_buckets = materialise(
        banded.groupBy("bucket").count().filter(col("count") > 1)
    )
    collisions = F.sum("count").over(Window.partitionBy("node")).alias("company")
    members = materialise(
        banded.join(shared_buckets, "bucket").select("bucket", "node", collisions)
    )
    leader = F.max(struct("company", "node"))["node"].alias("leader")
    with_leader = lookup(
        members.drop("company"), members.groupBy("bucket").agg(leader), ["bucket"]
    )
    return materialise(with_leader.filter(col("node") != col("leader")))


def _relabel(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each row's `group` with its connected component in `labels`, if it has one."""
    labelled = lookup(nodes, labels.withColumnRenamed("node", "group"), ["group"])
    return labelled.withColumn("group", coalesce("component", "group")).drop(
        "component"
    )


def _find_unresolved_followers(followers: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `node` and `group` of followers sharing a bucket with another group's follower."""
    grouped = _relabel(followers.withColumn("group", col("node")), labels)
    bucket_flags = grouped.groupBy("bucket").agg(
        (F.min("group") < F.max("group")).alias("mixed")
    )
    unresolved = lookup(grouped, bucket_flags.filter("mixed"), ["bucket"], "inner")
    return unresolved.select("node", "group").distinct()


def _find_candidate_pairs(
    token_sets: DataFrame, threshold: float, materialise: Materialiser
) -> DataFrame:
    """Return the cross-group pairs that pass the prefix and positional filters.

    With tokens ordered by ascending frequency, a pair's overlap is bounded by the tokens either
    side has `left` from their first common token onwards. Boilerplate shared by many documents
    sorts last, so it generates no candidate pairs.
    """
    tokens = token_sets.select(
        "node", "group", "size", explode("tokens").alias("token")
    )
    shared_tokens = materialise(
        tokens.groupBy("token").count().filter(col("count") > 1)
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "token")
    size, remaining = col("size"), col("left")
    ranked = tokens.join(shared_tokens, "token").withColumn(
        "left", row_number().over(frequency_window)
    )
    prefixes = materialise(
        ranked.filter(remaining >= (threshold - _EPSILON) * size).drop("count")
    )

    overlap_ratio = threshold / (1 + threshold) - _EPSILON
    index_prefixes = prefixes.filter(
        remaining >= 2 * overlap_ratio * size
    ).withColumnsRenamed(
        {name: f"other_{name}" for name in ("node", "group", "size", "left")}
    )
    other_size = col("other_size")
    other_remaining = col("other_left")
    can_match = (other_size <= size) & (
        least(remaining, other_remaining) >= overlap_ratio * (size + other_size)
    )
    # Filter at group level before joining members, to avoid self-joining a large cluster.
    group_bounds = index_prefixes.groupBy("token", "other_group").agg(
        F.min(other_size).alias("other_size"),
        F.max(other_remaining).alias("other_left"),
    )
    return (
        prefixes.join(group_bounds, "token")
        .filter((col("group") != col("other_group")) & can_match)
        .drop("other_size", "other_left")
        .join(index_prefixes, ["token", "other_group"])
        .filter(can_match & ((other_size < size) | (col("other_node") < col("node"))))
        .selectExpr("node AS source", "other_node AS target", "group", "other_group")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, shingle: int, threshold: float
) -> DataFrame:
    with_texts = pairs
    for side in ("source", "target"):
        with_texts = lookup(
            with_texts, texts.toDF(side, f"{side}_text"), [side], "inner"
        )
    return map_batches(
        with_texts,
        partial(_verify_pair_batches, shingle, threshold),
        pairs.schema.toDDL(),
    )


def _cluster_bags(
    bags: DataFrame,
    texts: DataFrame,
    shingle: int,
    threshold: float,
    materialise: Materialiser,
) -> DataFrame:
    """Add each bag's `group`: the smallest node in its connected component of verified edges."""
    followers = _assign_bucket_leaders(bags, materialise)
    pairs = materialise(
        followers.selectExpr("node AS source", "leader AS target").distinct()
    )
    paired_nodes = pairs.select(
        explode(array("source", "target")).alias("node")
    ).distinct()
    paired_keys = bags.join(paired_nodes, "node").select("node", "first.*")
    texts = texts.join(paired_keys, ["doc", "tag"]).dropDuplicates(["doc", "tag"])
    texts = materialise(texts.select("node", "text"))
    labels = materialise(
        connected_components(_verify_pairs(pairs, texts, shingle, threshold))
    )

    unresolved = _find_unresolved_followers(followers, labels).join(texts, "node")
    schema = "node long, group long, size long, tokens array<long>"
    token_sets = materialise(
        map_batches(unresolved, partial(_build_token_sets, shingle), schema)
    )
    cross_edges = _verify_pairs(
        _find_candidate_pairs(token_sets, threshold, materialise),
        texts,
        shingle,
        threshold,
    )
    merged = connected_components(
        cross_edges.selectExpr("group AS source", "other_group AS target")
    )
    return _relabel(_relabel(bags.withColumn("group", col("node")), labels), merged)


def classify_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle: int = 5,
    bands: int = 25,
    rows: int = 5,
) -> DataFrame:
    """Add each document's cluster as `class_id`, and set `is_duplicate` on all but the first.

    Two documents match if their multisets of `shingle`-word shingles have a weighted Jaccard
    similarity of at least `threshold`. A cluster is a connected component of matches, identified by
    the id of its first document. Every match is verified; with the default `bands` and `rows`, the
    false negative rate is one in 20,000 at a similarity of 0.8, and one in 5 billion at 0.9.

    A text shorter than a shingle only matches texts with the same words, so null, empty and blank
    texts form one cluster. Repeated rows are not flagged as duplicates of each other.

    Long texts are not truncated, null ids sort last, and empty input gives empty output. Other
    columns are preserved unless an output column has the same name.
    """
    texts = select_keyed_bytes(documents)
    doc_key = struct("doc", "tag")
    with interim_steps(documents.sparkSession) as materialise:
        schema = "doc long, tag long, digest binary, buckets array<long>"
        hashed = materialise(
            map_batches(
                texts, partial(_compute_lsh_buckets, shingle, bands, rows), schema
            )
        )
        bags = materialise(
            hashed.groupBy("digest")
            .agg(F.min(doc_key).alias("first"), first("buckets").alias("buckets"))
            .withColumn("node", monotonically_increasing_id())
        )
        clustered = _cluster_bags(bags, texts, shingle, threshold, materialise)
        clustered = materialise(clustered.select("digest", "first", "group"))
        canonical_docs = clustered.groupBy("group").agg(F.min("first").alias("head"))
        with_canonical = lookup(clustered, canonical_docs, ["group"])
        non_canonical = hashed.join(with_canonical, "digest").filter(
            doc_key != col("head")
        )
        duplicates = materialise_lookup(
            non_canonical.selectExpr("doc", "tag", "head.doc AS head").distinct()
        )

    def build_cluster_columns(match: Column) -> dict[str, Column]:
        canonical_id = coalesce(nullif(match["head"], lit(MAX_ID)), col("doc_id"))
        return {"class_id": canonical_id, "is_duplicate": match.isNotNull()}

    return annotate(documents, duplicates, document_keys(), build_cluster_columns)


def drop_duplicate_rows(documents: DataFrame) -> DataFrame:
    """Deduplicate on `doc_id` and `text`, deterministically keeping one row per key.

    Only duplicated rows are shuffled, and each task emits at most one per key. Null ids compare
    equal, as do null and empty texts. Empty input gives empty output, and all columns are
    preserved.
    """
    counts = documents.groupBy(*named(document_keys())).count()
    duplicate_keys = materialise_lookup(counts.filter(col("count") > 1))
    if duplicate_keys.isEmpty():
        return documents
    key_col = temp_column_name()
    rank_col = temp_column_name()
    flagged = annotate(
        documents, duplicate_keys, document_keys(), lambda match: {key_col: match}
    )
    window = Window.partitionBy(key_col).orderBy(
        md5(to_json(struct("*").dropFields(key_col)))
    )
    ranked = flagged.filter(isnotnull(key_col)).withColumn(
        rank_col, row_number().over(window)
    )
    deduplicated = ranked.filter(col(rank_col) == 1).drop(rank_col)
    return flagged.filter(isnull(key_col)).union(deduplicated).drop(key_col)


def remove_near_duplicates(documents: DataFrame, **settings: float) -> DataFrame:
    """Keep one row per near-duplicate cluster, passing `settings` to `classify_near_duplicates`.

    Each cluster's first document is returned once with its `class_id`, even if its row is repeated.
    """
    classified = classify_near_duplicates(drop_duplicate_rows(documents), **settings)
    return classified.filter(~col("is_duplicate")).drop("is_duplicate")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its cluster of exact and near duplicates."""
    classified = classify_near_duplicates(read_documents(spark, data_dir))
    return classified.select("doc_id", "class_id", "is_duplicate")
