"""Live board that tracks each flight's last known position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from skytally.functions.clock import time_slot
from skytally.functions.geo import is_valid_position, position
from skytally.functions.text import SENTINEL, null_if_missing
from skytally.operators.cleaning import drop_missing
from skytally.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, build_schema
from skytally.sources.folders import new_scratch_path
from skytally.sources.landed import get_landed_table
from skytally.sources.versioned import KeyedTable
from skytally.streaming.runner import run_stream

_MOTION_FIELDS = {
    "latitude": DOUBLE,
    "longitude": DOUBLE,
    "altitude": INT,
    "ground_speed": INT,
}
# These structs sort by `observed_at`, then `feed_seq`, so the maximum is the latest position fix.
_POSITION_FIX_SCHEMA = build_schema(
    observed_at=TIMESTAMP, feed_seq=LONG, **_MOTION_FIELDS
)
_BOARD_SCHEMA = build_schema(
    id=STRING, first_seen=TIMESTAMP, last_seen=TIMESTAMP, fix=_POSITION_FIX_SCHEMA
)


def _merge_board_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max("fix").alias("fix"),
    )


class LiveBoard:
    """Persisted live board with one row per flight.

    Listings without an id still count towards the latest poll time, so they are merged into one
    sentinel row that `read` filters out.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.table = KeyedTable(
            spark, f"{output_dir}/live_board", _BOARD_SCHEMA, "id", recency="last_seen"
        )

    def add(self, feed_df: DataFrame) -> None:
        """Upsert a micro-batch. A late-arriving listing never overwrites a newer position."""
        entries_df = feed_df.select(
            coalesce(null_if_missing("id"), lit(SENTINEL)).alias("id"),
            col("observed_at").alias("first_seen"),
            col("observed_at").alias("last_seen"),
            when(
                is_valid_position(position()), struct(*_POSITION_FIX_SCHEMA.names)
            ).alias("fix"),
        )
        self.table.merge(entries_df, _merge_board_entries)

    def read(self) -> DataFrame:
        """Return the board. A flight is `active` if it was seen in the hour of the latest poll."""
        board_df = self.table.read()
        latest_poll_hour = board_df.agg(time_slot(F.max("last_seen"))).scalar()
        return drop_missing(board_df, "id").select(
            "id",
            "first_seen",
            "last_seen",
            *(f"fix.{name}" for name in _MOTION_FIELDS),
            (time_slot("last_seen") == latest_poll_hour).alias("active"),
        )


def stream_live_flights(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the live board from the feed stream and return it."""
    output = output or new_scratch_path(spark, "live-board")
    board = LiveBoard(spark, output)
    feed_df = get_landed_table(spark, data_dir, "flight_feed").stream()
    run_stream(feed_df, board.add, f"{output}/checkpoints/live_board", every)
    return board.read()
