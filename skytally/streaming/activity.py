"""Flight counts per airline over six-hour sliding windows that start at every even UTC hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skytally.functions.aggregates import flights_number
from skytally.functions.clock import (
    SECONDS_PER_HOUR,
    snapshot_tick,
    tick_to_timestamp,
    time_slot,
)
from skytally.maintenance.details import LatestResponseStore
from skytally.operators.cleaning import drop_missing
from skytally.operators.joins import find_hot_keys, skew_aware_lookup
from skytally.operators.snapshots import (
    Snapshot,
    in_snapshots,
    shift_snapshots,
    snapshots_of,
    with_snapshot_columns,
)
from skytally.plans.enrich import newest_answers
from skytally.schemas import (
    AIRLINE,
    LONG,
    SNAPSHOT_COLUMNS,
    STRING,
    TIMESTAMP,
    build_snapshot_schema,
)
from skytally.sources.folders import new_scratch_path
from skytally.sources.landed import get_landed_table
from skytally.sources.tables import SnapshotTable
from skytally.streaming.runner import run_stream

WINDOW_HOURS = 6
SLIDE_HOURS = 2

_SIGHTINGS_SCHEMA = build_snapshot_schema(airline_icao=STRING, id=STRING)
_COUNTS_SCHEMA = build_snapshot_schema(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    airline_icao=STRING,
    flights_number=LONG,
)


class AirlineActivity:
    """Persisted flight counts per airline, partitioned by window start.

    A second table stores the distinct flights of each two-hour slide interval. Each micro-batch
    appends to it and recomputes only the overlapping windows, which keeps the counts exact.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._sightings = SnapshotTable(
            spark, f"{output_dir}/airline_sightings", _SIGHTINGS_SCHEMA
        )
        self._counts = SnapshotTable(
            spark, f"{output_dir}/airline_activity", _COUNTS_SCHEMA
        )
        self._counts.create()

    def add(self, feed_df: DataFrame, details_df: DataFrame) -> None:
        """Update the counts, taking each flight's airline from its latest response in `details_df`."""
        slide_start_tick = (
            time_slot("observed_at", SLIDE_HOURS * SECONDS_PER_HOUR) * SLIDE_HOURS
        )
        listings_df = with_snapshot_columns(
            drop_missing(feed_df, "id"), tick_to_timestamp(slide_start_tick)
        )
        airlines_df = drop_missing(newest_answers(details_df), AIRLINE).select(
            "id", AIRLINE
        )
        sightings_df = skew_aware_lookup(
            listings_df, airlines_df, "id", find_hot_keys(listings_df, "id"), "inner"
        )
        self._sightings.append_new(
            sightings_df.select(*_SIGHTINGS_SCHEMA.names).distinct(),
            _SIGHTINGS_SCHEMA.names,
        )
        self._recount(
            shift_snapshots(
                snapshots_of(listings_df), range(0, -WINDOW_HOURS, -SLIDE_HOURS)
            )
        )

    def _recount(self, window_starts: set[Snapshot]) -> None:
        slide_snapshots = shift_snapshots(
            window_starts, range(0, WINDOW_HOURS, SLIDE_HOURS)
        )
        slide_start = tick_to_timestamp(snapshot_tick())
        window = F.window(slide_start, f"{WINDOW_HOURS} hours", f"{SLIDE_HOURS} hours")
        counts_df = (
            self._sightings.read_snapshots(slide_snapshots)
            .groupBy(window, AIRLINE)
            .agg(flights_number())
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
        )
        self._counts.replace(
            with_snapshot_columns(counts_df, "window_start").filter(
                in_snapshots(window_starts)
            )
        )

    def read(self) -> DataFrame:
        """Return one row per window and airline."""
        return self._counts.read().drop(*SNAPSHOT_COLUMNS)


def stream_airline_activity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count each airline's flights in sliding six-hour windows as the feed arrives."""
    output = output or new_scratch_path(spark, "activity")
    activity = AirlineActivity(spark, output)
    response_store = LatestResponseStore(spark, f"{output}/activity_answers")

    def process_batch(listings_df: DataFrame) -> None:
        response_store.catch_up(get_landed_table(spark, data_dir, "flight_details"))
        activity.add(listings_df, response_store.about(listings_df))

    feed_df = get_landed_table(spark, data_dir, "flight_feed").stream()
    run_stream(feed_df, process_batch, f"{output}/checkpoints/airline_activity", every)
    return activity.read()
