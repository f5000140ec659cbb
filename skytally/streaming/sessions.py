"""Sessionisation of flight sightings, where a gap of more than three hours starts a new session."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    equal_null,
    inline,
    lag,
    struct,
)
from pyspark.sql.types import ArrayType

from skytally.functions.clock import SECONDS_PER_HOUR, seconds_between, time_slot
from skytally.operators.cleaning import drop_missing
from skytally.operators.snapshots import snapshots_of, with_snapshot_columns
from skytally.schemas import (
    INT,
    LISTING_FIELDS,
    LONG,
    SNAPSHOT_COLUMNS,
    STRING,
    TIMESTAMP,
    build_schema,
    build_snapshot_schema,
)
from skytally.sources.folders import new_scratch_path
from skytally.sources.landed import get_landed_table
from skytally.sources.tables import SnapshotTable
from skytally.sources.versioned import KeyedTable
from skytally.streaming.runner import run_stream

SESSION_GAP_SECONDS = 3 * SECONDS_PER_HOUR

_SIGHTINGS_SCHEMA = build_snapshot_schema(**LISTING_FIELDS, altitude=INT)
_SUMMARY_FIELDS = {
    "first_seen": TIMESTAMP,
    "last_seen": TIMESTAMP,
    "sightings": LONG,
    "max_altitude": INT,
}
_SESSIONS_SCHEMA = build_schema(
    id=STRING, **_SUMMARY_FIELDS, hours=ArrayType(build_schema(**_SUMMARY_FIELDS))
)


def _build_hourly_sessions(sightings_df: DataFrame) -> DataFrame:
    """Build one session per flight and clock hour, as no gap within an hour can end a session."""
    return (
        sightings_df.groupBy("id", *SNAPSHOT_COLUMNS)
        .agg(
            F.min("observed_at").alias("first_seen"),
            F.max("observed_at").alias("last_seen"),
            count("*").alias("sightings"),
            F.max("altitude").alias("max_altitude"),
        )
        .select("id", *_SUMMARY_FIELDS, array(struct(*_SUMMARY_FIELDS)).alias("hours"))
    )


def _rebuild_sessions(sessions: DataFrame) -> DataFrame:
    """Rebuild sessions from the summary with the most sightings for each flight and hour."""
    hour = time_slot("first_seen")
    dedup_window = Window.partitionBy("id").orderBy(hour, desc("sightings"))
    chronological_window = Window.partitionBy("id").orderBy("first_seen")
    exceeds_session_gap = (
        seconds_between("seen_before", "first_seen") > SESSION_GAP_SECONDS
    )
    return (
        sessions.select("id", inline("hours"))
        .withColumn("outdated", equal_null(hour, lag(hour).over(dedup_window)))
        .filter(~col("outdated"))
        .withColumn("seen_before", lag("last_seen").over(chronological_window))
        .withColumn("gaps", count_if(exceeds_session_gap).over(chronological_window))
        .groupBy("id", "gaps")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("sightings").alias("sightings"),
            F.max("max_altitude").alias("max_altitude"),
            collect_list(struct(*_SUMMARY_FIELDS)).alias("hours"),
        )
    )


class TrackingSessions:
    """Persisted sessions and the deduplicated sightings they are derived from.

    Each session stores one summary per hour it covers. A micro-batch recomputes the summaries for
    its hours and rebuilds the affected flights' sessions from hourly summaries. A late sighting can
    therefore merge two sessions, and the work per flight is bounded by its hours, not its row count.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._sightings = SnapshotTable(
            spark, f"{output_dir}/sightings", _SIGHTINGS_SCHEMA
        )
        path = f"{output_dir}/tracking_sessions"
        self.table = KeyedTable(
            spark, path, _SESSIONS_SCHEMA, "id", recency="last_seen"
        )

    def add(self, feed_df: DataFrame) -> None:
        """Merge a micro-batch into the stored sessions."""
        incoming_df = with_snapshot_columns(
            drop_missing(feed_df, "id"), "observed_at"
        ).select(*_SIGHTINGS_SCHEMA.names)
        self._sightings.append_new(incoming_df.distinct(), ["feed_seq"])
        affected_sightings_df = self._sightings.read_snapshots(
            snapshots_of(incoming_df)
        )
        self.table.merge(
            _build_hourly_sessions(affected_sightings_df), _rebuild_sessions
        )

    def read(self) -> DataFrame:
        """Return one row per session, including sessions that are still open."""
        return self.table.read().drop("hours")


def stream_flight_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Group each flight's sightings into sessions to show gaps in tracking."""
    output = output or new_scratch_path(spark, "sessions")
    sessions = TrackingSessions(spark, output)
    feed_df = get_landed_table(spark, data_dir, "flight_feed").stream()
    run_stream(feed_df, sessions.add, f"{output}/checkpoints/tracking_sessions", every)
    return sessions.read()
