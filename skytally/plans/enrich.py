"""Enrich feed listings with flight details, and validate them as accepted or rejected."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, shiftright, when

from skytally.functions.text import extract_continent
from skytally.operators.airports import with_distance
from skytally.operators.cleaning import has_sentinel
from skytally.operators.joins import find_hot_keys, skew_aware_lookup
from skytally.operators.ranking import latest_per_key, top_n_per_group, with_running_sum
from skytally.operators.snapshots import with_snapshot_columns
from skytally.schemas import (
    DESTINATION_CONTINENT,
    DESTINATION_TIMEZONE,
    DISTANCE,
    FLIGHT_COLUMNS,
    LISTING_FIELDS,
    ORIGIN_CONTINENT,
    ORIGIN_TIMEZONE,
    SNAPSHOT_COLUMNS,
    STRING,
    build_snapshot_schema,
)
from skytally.sources.landed import ExtractInputs

# Validation outcomes for a listing, in order of precedence.
VERDICTS = ("no_details", "sentinel", "unknown_airport", "null_timezone", "accepted")
NO_DETAILS, HAS_SENTINEL, UNKNOWN_AIRPORT, NULL_TIMEZONE, ACCEPTED = VERDICTS

REJECTED_SCHEMA = build_snapshot_schema(**LISTING_FIELDS, reason=STRING)

_MAX_MAP_SIDE_LIMIT = 1000
_FEED_BLOCK_BITS = 20


def newest_answers(details: DataFrame) -> DataFrame:
    """Return the latest details response for each flight."""
    return latest_per_key(details, "id", "fetched_at", "response_id")


def build_flight_attributes(
    details: DataFrame, airports: DataFrame, columns: Sequence[str] = FLIGHT_COLUMNS
) -> DataFrame:
    """Return each flight's latest details, with continents, distance and a validation `verdict`.

    Only `columns` are checked for sentinel values. Attributes are computed once per flight, not
    per listing, and a job that needs only the verdict does not shuffle the name columns.
    """
    flagged = details.withColumns(
        {
            "incomplete": has_sentinel(details, columns),
            "zoneless": isnull(ORIGIN_TIMEZONE) | isnull(DESTINATION_TIMEZONE),
            ORIGIN_CONTINENT: extract_continent(ORIGIN_TIMEZONE),
            DESTINATION_CONTINENT: extract_continent(DESTINATION_TIMEZONE),
        }
    )
    verdict = (
        when(col("incomplete"), HAS_SENTINEL)
        .when(isnull(DISTANCE), UNKNOWN_AIRPORT)
        .when(col("zoneless"), NULL_TIMEZONE)
        .otherwise(ACCEPTED)
    )
    return (
        with_distance(newest_answers(flagged), airports, DISTANCE)
        .withColumns({"verdict": verdict, DISTANCE: F.round(DISTANCE, 2)})
        .drop("incomplete", "zoneless")
    )


def enrich_listings(
    polls: ExtractInputs,
    columns: Sequence[str] = FLIGHT_COLUMNS,
    listings: DataFrame | None = None,
) -> DataFrame:
    """Return each feed row's identifiers and snapshot, with its flight's `columns` and `verdict`.

    To enrich only a subset of the feed, pass it as `listings`.
    """
    flights = build_flight_attributes(polls.details, polls.airports, columns)
    snapshot_listings = with_snapshot_columns(
        polls.feed if listings is None else listings, "observed_at"
    )
    return (
        skew_aware_lookup(
            snapshot_listings, flights, "id", find_hot_keys(polls.feed, "id")
        )
        .fillna({"verdict": NO_DETAILS})
        .select(
            *dict.fromkeys([*LISTING_FIELDS, *columns]), "verdict", *SNAPSHOT_COLUMNS
        )
    )


def get_rejected_listings(enriched: DataFrame) -> DataFrame:
    """Return the listings that failed validation, each with its rejection reason."""
    rejected_df = enriched.filter(col("verdict") != ACCEPTED)
    return rejected_df.withColumnRenamed("verdict", "reason").select(
        *REJECTED_SCHEMA.names
    )


def accepted(enriched: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the accepted listings. A positive `limit` caps the rows per poll, in feed order."""
    accepted_df = enriched.filter(col("verdict") == ACCEPTED).drop("verdict")
    if limit is None or limit <= 0:
        return accepted_df
    if limit <= _MAX_MAP_SIDE_LIMIT:
        return top_n_per_group(accepted_df, SNAPSHOT_COLUMNS, ["feed_seq"], limit).drop(
            "place"
        )
    block = shiftright("feed_seq", _FEED_BLOCK_BITS)
    numbered = with_running_sum(
        accepted_df, SNAPSHOT_COLUMNS, block, ["feed_seq"], lit(1)
    )
    return numbered.filter(col("position") <= limit).drop("position", "total")
