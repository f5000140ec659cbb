"""Replay of listings that the extract skipped because their details were missing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from skytally.ingest.details_json import responses_to_details, parse_responses
from skytally.operators.joins import find_hot_keys, skew_aware_lookup
from skytally.operators.snapshots import in_snapshot_hours, snapshots_of
from skytally.plans.config import EtlConfig, ExtractTableConfig
from skytally.plans.enrich import ACCEPTED, NO_DETAILS, enrich_listings
from skytally.plans.extract import filter_polls, get_extracted_polls, store_polls
from skytally.schemas import AIRLINE, DESTINATION, DISTANCE, LISTING_FIELDS, ORIGIN
from skytally.sources.folders import new_scratch_path
from skytally.sources.landed import ExtractInputs, read_polls, read_table
from skytally.sources.scratch import materialize


def retry_unmatched_listings(
    polls: ExtractInputs, late_lines: DataFrame, table: ExtractTableConfig
) -> DataFrame:
    """Deduplicate listings without details and enrich them from late-arriving JSON responses."""
    columns = [
        name for name in polls.feed.columns if name in (*LISTING_FIELDS, *table.columns)
    ]
    listings = polls.feed.filter(isnotnull("id")).select(*columns)
    detail_ids = polls.details.select("id").distinct()
    unmatched = skew_aware_lookup(
        listings, detail_ids, "id", find_hot_keys(listings, "id"), "left_anti"
    )
    late_details = responses_to_details(parse_responses(late_lines))
    return enrich_listings(
        polls._replace(details=late_details), table.columns, unmatched.distinct()
    )


def run_replay(
    polls: ExtractInputs,
    late_lines: DataFrame,
    table: ExtractTableConfig,
    limit: int | None = None,
) -> DataFrame:
    """Move recovered listings from quarantine to the extract table; return all retried listings.

    Stored rows have no key back to their source listing. Each poll affected by a late response is
    therefore re-extracted, subject to the extract's `limit`, with its retried listings replacing
    the unmatched ones. Polls that were never extracted are handled the same way. This keeps each
    listing exactly once in either the store or the quarantine, however often the responses change.
    """
    retried = materialize(retry_unmatched_listings(polls, late_lines, table))
    has_details = col("verdict") != NO_DETAILS
    missing_polls = snapshots_of(retried) - get_extracted_polls(
        retried.sparkSession, table
    )
    affected = snapshots_of(retried.filter(has_details)) | missing_polls
    enriched = enrich_listings(
        filter_polls(polls, in_snapshot_hours("observed_at", affected)), table.columns
    )
    not_retried = enriched.filter(has_details | isnull("id"))
    rebuilt = not_retried.unionByName(
        retried.filter(in_snapshot_hours("observed_at", affected))
    )
    store_polls(rebuilt, table, affected, limit)
    return retried


def rejected_rows_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retry the listings that had no details, and return the outcome for each.

    Pass the extract's `output` to update its flight store and its quarantine in place.
    """
    table = EtlConfig.under(output or new_scratch_path(spark, "replay")).flights
    late_lines = read_table(spark, data_dir, "details_json_lines")
    retried = run_replay(read_polls(spark, data_dir, output), late_lines, table)
    is_recovered = col("verdict") == ACCEPTED
    return retried.select(
        "feed_seq",
        "id",
        when(is_recovered, "recovered").otherwise(col("verdict")).alias("outcome"),
        *(
            when(is_recovered, col(name)).alias(name)
            for name in (AIRLINE, ORIGIN, DESTINATION)
        ),
        when(is_recovered, col(DISTANCE)).alias("distance_km"),
    )
