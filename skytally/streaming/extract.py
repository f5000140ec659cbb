"""Streaming extract that stores each listing exactly once, even with late or duplicate input."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skytally.maintenance.details import LatestResponseStore
from skytally.operators.cleaning import trim_text
from skytally.operators.snapshots import snapshots_of, with_snapshot_columns
from skytally.plans.enrich import accepted, enrich_listings, get_rejected_listings
from skytally.plans.extract import get_quarantine_table
from skytally.schemas import (
    LISTING_FIELDS,
    LONG,
    TYPED_FLIGHT_FIELDS,
    build_snapshot_schema,
)
from skytally.session import cached, run_concurrently
from skytally.sources.folders import new_scratch_path
from skytally.sources.landed import (
    STREAMED_FLIGHTS,
    ExtractInputs,
    get_landed_table,
    read_airports,
)
from skytally.sources.tables import SnapshotTable
from skytally.streaming.runner import run_stream

_LISTED_FLIGHTS_SCHEMA = build_snapshot_schema(feed_seq=LONG, **TYPED_FLIGHT_FIELDS)


class ListingStore:
    """Output tables for accepted and quarantined listings.

    Duplicates of a listing belong to the same poll, so checking that snapshot in both tables is
    enough to deduplicate them. No other state is needed.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.flights = SnapshotTable(
            spark, f"{output_dir}/{STREAMED_FLIGHTS}", _LISTED_FLIGHTS_SCHEMA
        )
        self.quarantine = get_quarantine_table(spark, f"{output_dir}/rejected_listings")
        self.flights.create()
        self.quarantine.create()

    def add(self, inputs: ExtractInputs) -> None:
        """Enrich and append the listings that are not already in either table."""
        snapshots = snapshots_of(with_snapshot_columns(inputs.feed, "observed_at"))
        new_listings_df = inputs.feed.select(*LISTING_FIELDS).distinct()
        for table in (self.flights, self.quarantine):
            new_listings_df = new_listings_df.join(
                table.read_snapshots(snapshots), "feed_seq", "left_anti"
            )
        with cached(enrich_listings(inputs, listings=new_listings_df)) as enriched_df:
            writes = [
                partial(self.flights.append, trim_text(accepted(enriched_df))),
                partial(self.quarantine.append, get_rejected_listings(enriched_df)),
            ]
            run_concurrently(enriched_df.sparkSession, writes)


def stream_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Enrich the feed as it arrives, store each listing once, and return the stored flights."""
    output = output or new_scratch_path(spark, "stream-extract")
    listing_store = ListingStore(spark, output)
    response_store = LatestResponseStore(spark, f"{output}/extract_answers")

    def process_batch(listings_df: DataFrame) -> None:
        response_store.catch_up(get_landed_table(spark, data_dir, "flight_details"))
        listing_store.add(
            ExtractInputs(
                listings_df,
                response_store.about(listings_df),
                read_airports(spark, data_dir, output),
            )
        )

    feed_df = get_landed_table(spark, data_dir, "flight_feed").stream()
    run_stream(feed_df, process_batch, f"{output}/checkpoints/extract", every)
    return listing_store.flights.read()
