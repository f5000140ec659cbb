"""Interval join between the stream of listings and the stream of flight details responses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from skytally.functions.clock import seconds_between, time_slot
from skytally.operators.joins import lookup
from skytally.operators.snapshots import (
    shift_snapshots,
    snapshots_of,
    with_snapshot_columns,
)
from skytally.schemas import (
    AIRLINE,
    LISTING_FIELDS,
    LONG,
    STRING,
    TIMESTAMP,
    build_snapshot_schema,
)
from skytally.session import run_concurrently
from skytally.sources.folders import new_scratch_path
from skytally.sources.landed import get_landed_table
from skytally.sources.scratch import materialize
from skytally.sources.tables import SnapshotTable
from skytally.streaming.runner import run_stream

# Maximum delay from a listing to a matching response. Must not exceed one hour.
MATCH_WINDOW_SECONDS = 15 * 60
# Target number of candidate listing-response pairs per salt for each id and time slot.
_PAIRS_PER_SALT = 2_000
# Each salt replicates the responses, and there is no benefit beyond this many salts per task.
_SALTS_PER_TASK = 4

_RESPONSE_FIELDS = {"response_id": LONG, "fetched_at": TIMESTAMP, AIRLINE: STRING}


def _compute_salt_counts(listings_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return the number of `salts` for each `id` and `slot` that is skewed on either join side."""
    keys_df = listings_df.select("id", "slot", lit(True).alias("is_listing")).union(
        responses_df.select("id", "slot", lit(False))
    )
    listing_count = count_if("is_listing")
    response_count = count_if(~col("is_listing"))
    target_salt_count = ceil(
        listing_count / _PAIRS_PER_SALT * greatest(response_count, lit(1))
    )
    num_partitions = int(
        listings_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt_count = least(
        target_salt_count, listing_count, lit(_SALTS_PER_TASK * num_partitions)
    ).cast("int")
    return materialize(
        keys_df.groupBy("id", "slot").agg(salt_count.alias("salts")).filter("salts > 1")
    )


def join_responses_within_window(
    listings_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Left join each listing to all of its responses fetched within the match window.

    Joining on id and time slot avoids comparing rows that are far apart in time. For skewed keys,
    the listings are salted across tasks and the responses are replicated for each salt.
    """
    slot = time_slot("fetched_at", MATCH_WINDOW_SECONDS)
    responses_df = responses_df.filter(isnotnull("id")).select("id", *_RESPONSE_FIELDS)
    responses_df = responses_df.withColumn("slot", explode(array(slot - 1, slot)))
    listings_df = listings_df.withColumn(
        "slot", time_slot("observed_at", MATCH_WINDOW_SECONDS)
    )
    hot_keys_df = _compute_salt_counts(listings_df, responses_df)
    salt_count = coalesce("salts", lit(1))

    # Listings with a null id never match, so they can go to any partition.
    listing_hash = F.hash("feed_seq")
    salt = when(isnull("id"), listing_hash).otherwise(pmod(listing_hash, salt_count))
    left_df = (
        lookup(listings_df, hot_keys_df, ["id", "slot"])
        .withColumn("salt", salt)
        .drop("salts")
    )
    right_df = lookup(responses_df, hot_keys_df, ["id", "slot"]).select(
        col("id").alias("about"),
        col("slot").alias("for_slot"),
        explode(sequence(lit(0), salt_count - 1)).alias("for_salt"),
        *_RESPONSE_FIELDS,
    )
    left_keys = ("id", "slot", "salt")
    right_keys = ("about", "for_slot", "for_salt")
    if not hot_keys_df.isEmpty():
        # Small inputs can yield many pairs, so prevent partition coalescing and broadcast joins.
        num_partitions = int(
            listings_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        left_df = left_df.repartition(num_partitions, *left_keys)
        right_df = right_df.repartition(num_partitions, *right_keys).hint("merge")
    within_window = seconds_between("observed_at", "fetched_at").between(
        0, MATCH_WINDOW_SECONDS
    )
    key_conditions = [
        col(left_key) == col(right_key)
        for left_key, right_key in zip(left_keys, right_keys)
    ]
    return left_df.join(right_df, [*key_conditions, within_window], "left").drop(
        "slot", "salt", *right_keys
    )


def union_input_streams(feed_df: DataFrame, details_df: DataFrame) -> DataFrame:
    """Union the two input streams so that a single checkpoint tracks both."""
    responses_df = details_df.select("id", *_RESPONSE_FIELDS)
    return feed_df.select(*LISTING_FIELDS).unionByName(
        responses_df, allowMissingColumns=True
    )


class ResponseMatchStore:
    """Persisted matches and the deduplicated listings and responses they are derived from.

    Each micro-batch recomputes the snapshots it can affect. An unmatched listing is therefore
    visible immediately, and its row is replaced if a matching response arrives late.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        def build_table(name: str, **columns) -> SnapshotTable:
            return SnapshotTable(
                spark, f"{output_dir}/{name}", build_snapshot_schema(**columns)
            )

        self._listings = build_table("listings", **LISTING_FIELDS)
        self._answers = build_table("answers", id=STRING, **_RESPONSE_FIELDS)
        self._matches = build_table(
            "answer_matches", **LISTING_FIELDS, **_RESPONSE_FIELDS
        )
        self._matches.create()

    def add(self, batch_df: DataFrame) -> None:
        """Process a micro-batch of the stream returned by `union_input_streams`."""
        events_df = with_snapshot_columns(
            batch_df, coalesce("observed_at", "fetched_at")
        )

        def append_new_records(table: SnapshotTable, key_column: str) -> None:
            records_df = events_df.filter(isnotnull(key_column)).select(
                *table.schema.names
            )
            table.append_new(records_df.distinct(), [key_column])

        actions = [
            partial(snapshots_of, events_df),
            partial(append_new_records, self._listings, "feed_seq"),
            partial(append_new_records, self._answers, "response_id"),
        ]
        batch_snapshots, _, _ = run_concurrently(events_df.sparkSession, actions)
        affected_snapshots = shift_snapshots(batch_snapshots, [-1, 0])
        responses_df = self._answers.read_snapshots(
            shift_snapshots(affected_snapshots, [0, 1])
        )
        self._matches.replace(
            join_responses_within_window(
                self._listings.read_snapshots(affected_snapshots), responses_df
            )
        )

    def read(self) -> DataFrame:
        """Return both matched and unmatched listings."""
        return self._matches.read().select(*LISTING_FIELDS, *_RESPONSE_FIELDS)


def stream_details_match(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join the feed and response streams, keeping listings with no response in the match window."""
    output = output or new_scratch_path(spark, "matches")
    match_store = ResponseMatchStore(spark, output)
    feed_df = get_landed_table(spark, data_dir, "flight_feed").stream()
    details_df = get_landed_table(spark, data_dir, "flight_details").stream()
    combined_df = union_input_streams(feed_df, details_df)
    run_stream(
        combined_df, match_store.add, f"{output}/checkpoints/answer_matches", every
    )
    return match_store.read()
