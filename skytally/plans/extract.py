"""Extract step: write landed polls to the flight store, one snapshot per poll."""

import logging
from collections import Counter
from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skytally.functions.aggregates import flights_number
from skytally.operators.cleaning import cast_to_string, trim_text, missing_to_null
from skytally.operators.joins import prefilter_by_batch_keys
from skytally.operators.snapshots import (
    Snapshot,
    between_hours,
    batch_snapshots_by_date,
    in_snapshot_hours,
    in_snapshots,
    snapshots_of,
    with_snapshot_columns,
)
from skytally.plans.config import EtlConfig, ExtractTableConfig, parse_extract_table
from skytally.plans.enrich import (
    ACCEPTED,
    REJECTED_SCHEMA,
    accepted,
    enrich_listings,
    get_rejected_listings,
)
from skytally.schemas import AIRLINE, COMPUTED_COLUMNS, DISTANCE, SNAPSHOT_COLUMNS
from skytally.session import run_concurrently
from skytally.sources.folders import glob_paths, make_folder, new_scratch_path
from skytally.sources.landed import ExtractInputs, read_flights, read_polls
from skytally.sources.tables import SnapshotTable

log = logging.getLogger(__name__)

# A table of flight altitude and ground speed, in the format of a configuration file entry.
FLIGHT_MOTION_CONFIG = {
    "table_name": "flight_motion",
    "columns": ["id", AIRLINE, "altitude", "ground_speed", *COMPUTED_COLUMNS],
    "output_path": "flight_motion",
}

# A backlog is extracted in batches of this many dates, so a failure loses at most one batch.
DATES_PER_BATCH = 7

# Hidden folder in each table that holds a completion marker for every fully extracted poll.
_EXTRACTED_MARKER = "_extracted"


def get_quarantine_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table of rejected listings and their rejection reasons."""
    return SnapshotTable(spark, path, REJECTED_SCHEMA)


def get_extracted_polls(
    spark: SparkSession, table: ExtractTableConfig
) -> set[Snapshot]:
    """Return the fully extracted polls, including any that produced no rows or have been purged."""
    return set(
        map(
            Snapshot.named,
            glob_paths(spark, f"{table.output_path}/{_EXTRACTED_MARKER}", "*"),
        )
    )


def filter_polls(polls: ExtractInputs, condition: Column) -> ExtractInputs:
    """Filter the feed by `condition`, and prefilter the details by the remaining flight IDs."""
    feed = polls.feed.filter(condition)
    return polls._replace(
        feed=feed, details=prefilter_by_batch_keys(polls.details, feed, "id")
    )


def store_polls(
    enriched: DataFrame,
    table: ExtractTableConfig,
    polled: Collection[Snapshot],
    limit: int | None = None,
) -> Counter[str]:
    """Overwrite the `polled` snapshots with accepted listings; return rejection counts by reason.

    Nothing is cached. Both writes run the join, but the rejected side prunes the name columns.
    """
    spark = enriched.sparkSession

    def quarantine_rejected() -> Counter[str]:
        rejected_df = get_rejected_listings(enriched)
        if table.quarantine_path:
            quarantine = get_quarantine_table(spark, table.quarantine_path)
            quarantine.replace(rejected_df, polled)
            rejected_df = quarantine.read_snapshots(polled)
        return Counter(dict(rejected_df.groupBy("reason").count().collect()))

    accepted_df = cast_to_string(trim_text(accepted(enriched, limit)), table.columns)
    _, rejection_counts = run_concurrently(
        spark,
        [partial(table.open(spark).replace, accepted_df, polled), quarantine_rejected],
    )
    for poll in polled:
        make_folder(spark, f"{table.output_path}/{_EXTRACTED_MARKER}/{poll.name}")
    return rejection_counts


def run_extract(
    polls: ExtractInputs,
    table: ExtractTableConfig,
    limit: int | None = None,
    first: Snapshot | None = None,
    last: Snapshot | None = None,
) -> Counter[str]:
    """Write each poll of the feed as a snapshot of `table`; return listing counts by verdict.

    Only the polls from `first` through `last` are read (all by default). Each poll overwrites its
    stored snapshot, even if all its listings are rejected, and other snapshots are unchanged.
    A positive `limit` keeps only the first `limit` accepted listings per poll. A long backlog is
    processed in batches of dates, oldest first, and each batch rereads the details.
    """
    if first or last:
        polls = filter_polls(polls, between_hours("observed_at", first, last))
    count_rows = (
        with_snapshot_columns(polls.feed, "observed_at")
        .groupBy(*SNAPSHOT_COLUMNS)
        .count()
        .collect()
    )
    listing_counts = Counter(
        {Snapshot(date, hour): count for date, hour, count in count_rows}
    )
    batches = batch_snapshots_by_date(listing_counts, DATES_PER_BATCH) or [[]]
    verdict_counts = Counter()
    for batch in batches:
        batch_polls = (
            filter_polls(polls, in_snapshot_hours("observed_at", batch))
            if len(batches) > 1
            else polls
        )
        verdict_counts += store_polls(
            enrich_listings(batch_polls, table.columns), table, batch, limit
        )
    verdict_counts += Counter(
        {ACCEPTED: listing_counts.total() - verdict_counts.total()}
    )
    log.info(
        "Extracted %d polls into %s: %s",
        len(listing_counts),
        table.table_name,
        dict(verdict_counts),
    )
    return verdict_counts


def read_stored_flights(spark: SparkSession, table: ExtractTableConfig) -> DataFrame:
    """Read the stored flights with distance cast to double. Empty before the first extract."""
    store = table.open(spark)
    store.create()
    return store.read().withColumn(DISTANCE, col(DISTANCE).try_cast("double"))


def import_history(history: DataFrame, store: SnapshotTable) -> None:
    """Backfill `store` with the snapshots of `history` for which it has no partition yet."""
    store.copy_in(trim_text(history.filter(~in_snapshots(store.snapshots()))))


def extract_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Build the flight store from the landed feed, details and airports, and return its rows."""
    table = EtlConfig.under(output or new_scratch_path(spark, "extract")).flights
    run_extract(read_polls(spark, data_dir, output), table, limit)
    return read_stored_flights(spark, table)


def extract_capped_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int | None = 100,
) -> DataFrame:
    """Run the extract, storing only the first `limit` accepted flights of each poll."""
    return extract_job(spark, data_dir, output, limit)


def extract_configured_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    entry: dict | None = None,
) -> DataFrame:
    """Extract a table whose name, columns and output path come from a configuration entry."""
    table = parse_extract_table(
        entry or FLIGHT_MOTION_CONFIG, output or new_scratch_path(spark, "extract")
    )
    run_extract(read_polls(spark, data_dir, output), table)
    return table.open(spark).read()


def extract_into_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge new polls into the stored history, and return row and flight counts per snapshot."""
    table = EtlConfig.under(output or new_scratch_path(spark, "extract")).flights
    store = table.open(spark)
    import_history(read_flights(spark, data_dir), store)
    run_extract(read_polls(spark, data_dir, output), table)
    return (
        missing_to_null(store.read())
        .groupBy(*SNAPSHOT_COLUMNS)
        .agg(F.count("*").alias("row_count"), flights_number())
    )


def snapshot_csv_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the flight history as human-readable CSV snapshots, and read it back."""
    store = EtlConfig.under(output or new_scratch_path(spark, "export")).flights.open(
        spark
    )
    store.copy_in(trim_text(read_flights(spark, data_dir)))
    return store.read()


def rejected_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return the feed rows that fail validation, each with its rejection reason."""
    table = EtlConfig.under(output or new_scratch_path(spark, "extract")).flights
    quarantine = get_quarantine_table(spark, table.quarantine_path)
    polls = read_polls(spark, data_dir, output)
    quarantine.replace(
        get_rejected_listings(enrich_listings(polls)),
        snapshots_of(with_snapshot_columns(polls.feed, "observed_at")),
    )
    return quarantine.read().drop(*SNAPSHOT_COLUMNS)
