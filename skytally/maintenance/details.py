"""Maintain the current details table: one row per flight, regardless of response arrival order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct

from skytally.maintenance.batches import merge_backlog
from skytally.operators.cleaning import drop_missing
from skytally.operators.joins import prefilter_by_batch_keys
from skytally.operators.ranking import latest_per_key
from skytally.schemas import (
    BOOLEAN,
    DETAILS_COLUMNS,
    LONG,
    TIMESTAMP,
    build_schema,
    string_columns,
)
from skytally.sources.folders import new_scratch_path
from skytally.sources.landed import CURRENT_DETAILS, read_table
from skytally.sources.tables import Table
from skytally.sources.versioned import KeyedTable
from skytally.streaming.runner import run_stream

_RESPONSE_FIELDS = {
    **string_columns(DETAILS_COLUMNS),
    "response_id": LONG,
    "fetched_at": TIMESTAMP,
}
_CURRENT_DETAILS_SCHEMA = build_schema(**_RESPONSE_FIELDS, first_fetched_at=TIMESTAMP)


class LatestResponseStore:
    """Lookup table for extracts that stores the latest response per id at `path`.

    Responses are merged incrementally, and a lookup reads only the cohorts containing its ids. A
    small extract therefore stays cheap as the table grows and can find responses of any age.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = build_schema(**_RESPONSE_FIELDS, from_json=BOOLEAN)
        self.table = KeyedTable(spark, path, schema, "id", recency="fetched_at")

    def add(self, answers: DataFrame, from_json: bool = False) -> None:
        """Merge a batch of responses. JSON responses take precedence when timestamps are tied."""
        batch = answers.filter(isnotnull("id")).withColumn("from_json", lit(from_json))
        self.table.merge(
            batch.select(*self.table.schema.names),
            lambda df: latest_per_key(
                df, "id", "fetched_at", "from_json", "response_id"
            ),
        )

    def catch_up(self, details: Table) -> None:
        """Merge the files that have landed in `details` since the last call."""
        run_stream(details.stream(), self.add, f"{self.table.path}/_checkpoint")

    def about(self, listings: DataFrame) -> DataFrame:
        """Return stored details covering the flights in `listings`."""
        return prefilter_by_batch_keys(
            self.table.read_beside(listings), listings, "id"
        ).drop("from_json")


def get_current_details_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the current details table at `path`."""
    return KeyedTable(spark, path, _CURRENT_DETAILS_SCHEMA, "id", recency="fetched_at")


def _get_latest_responses(answers: DataFrame) -> DataFrame:
    attributes = [name for name in DETAILS_COLUMNS if name != "id"]
    return (
        answers.groupBy("id")
        .agg(
            F.max(struct("fetched_at", "response_id", *attributes)).alias("newest"),
            F.min("first_fetched_at").alias("first_fetched_at"),
        )
        .select("id", "newest.*", "first_fetched_at")
    )


def upsert_details(table: KeyedTable, answers: DataFrame) -> None:
    """Upsert responses. A flight's latest response sets all its attributes, even missing ones."""
    batch = drop_missing(answers, "id").withColumn(
        "first_fetched_at", col("fetched_at")
    )
    table.merge(batch.select(*table.schema.names), _get_latest_responses)


def details_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the landed responses into the current details table in batches and return its rows."""
    output = output or new_scratch_path(spark, "details")
    table = get_current_details_table(spark, f"{output}/{CURRENT_DETAILS}")
    responses = read_table(spark, data_dir, "flight_details")
    upsert = partial(upsert_details, table)
    merge_backlog(
        responses,
        upsert,
        f"{table.path}/_merged",
        batches,
        "fetched_at",
        ["response_id"],
    )
    return table.read()
