"""Incremental extract scheduled after every poll. Its cost scales with the amount of new data."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from skytally.ingest.details_json import (
    get_response_tables,
    responses_to_details,
    load_responses,
)
from skytally.maintenance.airports import upsert_airports
from skytally.maintenance.batches import merge_backlog
from skytally.maintenance.details import LatestResponseStore
from skytally.operators.cleaning import drop_missing
from skytally.operators.snapshots import (
    Snapshot,
    batch_snapshots_by_date,
    in_snapshot_hours,
    snapshots_of,
    with_snapshot_columns,
)
from skytally.plans.config import EtlConfig, ExtractTableConfig
from skytally.plans.extract import (
    DATES_PER_BATCH,
    get_extracted_polls,
    read_stored_flights,
    run_extract,
)
from skytally.sources.folders import new_scratch_path
from skytally.sources.landed import ScheduledExtractInputs, ExtractInputs, read_arrivals
from skytally.sources.versioned import read_published

log = logging.getLogger(__name__)


def _upsert_responses(
    inputs: ScheduledExtractInputs, store_dir: str
) -> LatestResponseStore:
    spark = inputs.flight_feed.sparkSession
    response_store = LatestResponseStore(spark, f"{store_dir}/newest_answers")
    valid_table, quarantine_table = get_response_tables(spark, store_dir)

    def upsert_details(details: DataFrame) -> None:
        response_store.add(drop_missing(details, "id"))

    def upsert_json_lines(lines: DataFrame) -> None:
        load_responses(lines, valid_table, quarantine_table)
        lines = with_snapshot_columns(lines, "landed_at")
        valid_df, quarantined_df = (
            table.read_beside(lines).join(lines, "line_id", "left_semi")
            for table in (valid_table, quarantine_table)
        )
        if skipped_count := quarantined_df.count():
            log.warning(
                "Skipped %d broken answers, which are kept in %s",
                skipped_count,
                quarantine_table.path,
            )
        response_store.add(
            drop_missing(responses_to_details(valid_df), "id"), from_json=True
        )

    for df, upsert_fn, timestamp_col, id_col in (
        (inputs.flight_details, upsert_details, "fetched_at", "response_id"),
        (inputs.details_json_lines, upsert_json_lines, "landed_at", "line_id"),
    ):
        checkpoint_path = f"{response_store.table.path}/_merged_by_{id_col}"
        merge_backlog(
            df, upsert_fn, checkpoint_path, instant=timestamp_col, identity=[id_col]
        )
    return response_store


def _upsert_airports(inputs: ScheduledExtractInputs, store_dir: str) -> DataFrame:
    path = f"{store_dir}/airports"
    merge_backlog(
        inputs.airport_lookups,
        lambda lookups: upsert_airports(path, lookups, inputs.airports),
        f"{path}/_merged",
        instant="fetched_at",
        identity=["lookup_id"],
    )
    published_df = read_published(inputs.airports.sparkSession, path)
    return inputs.airports if published_df is None else published_df


def run_scheduled_extract(
    inputs: ScheduledExtractInputs,
    store_dir: str,
    tables: Collection[ExtractTableConfig],
    polls: Collection[Snapshot] | None = None,
    limit: int | None = None,
) -> None:
    """Upsert new responses and lookups into the tables under `store_dir`, then extract from them.

    By default, each of `tables` receives only its unprocessed polls; other snapshots are unchanged.
    Each step checkpoints its progress on completion, so an interrupted run is safe to retry.
    """
    feed = inputs.flight_feed
    response_store = _upsert_responses(inputs, store_dir)
    airports = _upsert_airports(inputs, store_dir)
    candidate_polls = (
        snapshots_of(with_snapshot_columns(feed, "observed_at"))
        if polls is None
        else set(polls)
    )
    for table in tables:
        extracted_polls = (
            get_extracted_polls(feed.sparkSession, table) if polls is None else set()
        )
        for batch in batch_snapshots_by_date(
            candidate_polls - extracted_polls, DATES_PER_BATCH
        ):
            listings = feed.filter(in_snapshot_hours("observed_at", batch))
            run_extract(
                ExtractInputs(listings, response_store.about(listings), airports),
                table,
                limit,
            )


def extract_new_polls(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the stored flight details and airports, then extract the unprocessed polls."""
    output = output or new_scratch_path(spark, "extract")
    table = EtlConfig.under(output).flights
    run_scheduled_extract(read_arrivals(spark, data_dir), output, [table])
    return read_stored_flights(spark, table)
