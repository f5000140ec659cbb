"""Ingestion of raw JSON responses to flight details requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_size, col, explode, isnull, when

from skytally.functions.json import (
    json_string,
    parse_json_envelope,
    unwrap_json_envelope,
)
from skytally.operators.snapshots import with_snapshot_columns
from skytally.schemas import (
    AIRLINE,
    DATE,
    DESTINATION,
    DESTINATION_TIMEZONE,
    DETAILS_COLUMNS,
    INT,
    LANDED_SCHEMAS,
    LONG,
    ORIGIN,
    ORIGIN_TIMEZONE,
    STRING,
    TIMESTAMP,
    build_schema,
    string_columns,
)
from skytally.session import cached, run_concurrently
from skytally.sources.folders import new_scratch_path
from skytally.sources.landed import read_table
from skytally.sources.tables import DailyTable

# Leaf fields are variants, so a value of the wrong JSON type only nulls its own column.
RESPONSE_SCHEMA = """struct<
    id: variant,
    aircraft: struct<model: variant>,
    airline: struct<icao: variant, name: variant>,
    origin: struct<iata: variant, name: variant, timezone: variant>,
    destination: struct<iata: variant, name: variant, timezone: variant>,
    trail: array<variant>
>"""

_JSON_FIELD_PATHS = {
    "id": "id",
    "aircraft_model": "aircraft.model",
    AIRLINE: "airline.icao",
    "airline_name": "airline.name",
    ORIGIN: "origin.iata",
    "origin_airport_name": "origin.name",
    DESTINATION: "destination.iata",
    "destination_airport_name": "destination.name",
    ORIGIN_TIMEZONE: "origin.timezone",
    DESTINATION_TIMEZONE: "destination.timezone",
}

_LINE_FIELDS = {"line_id": LONG, "landed_at": TIMESTAMP, "status": STRING}
_LOADED_SCHEMA = build_schema(
    **_LINE_FIELDS, **string_columns(DETAILS_COLUMNS), trail_points=INT, date=DATE
)
_QUARANTINE_SCHEMA = build_schema(**_LINE_FIELDS, payload=STRING, date=DATE)


def parse_responses(lines: DataFrame) -> DataFrame:
    """Parse each landed line, adding `status`, the flattened details columns and `trail`.

    The status is `malformed` if the payload is not one complete JSON object, `no_id` if the object
    has no string id, and `ok` otherwise. Details fields that are not JSON strings become null.
    """
    flat_cols = {
        name: json_string(col(f"answer.{path}"))
        for name, path in _JSON_FIELD_PATHS.items()
    }
    status = (
        when(isnull("answer"), "malformed").when(isnull("id"), "no_id").otherwise("ok")
    )
    # The explode blocks predicate pushdown, so downstream filters do not re-parse the payload.
    return (
        lines.withColumn("envelope", parse_json_envelope("payload"))
        .withColumn(
            "answer", unwrap_json_envelope("envelope", "payload", RESPONSE_SCHEMA)
        )
        .withColumn("answer", explode(array("answer")))
        .withColumns(flat_cols)
        .withColumns({"status": status, "trail": col("answer.trail")})
        .drop("envelope", "answer")
    )


def responses_to_details(responses: DataFrame) -> DataFrame:
    """Map parsed or loaded responses to the details schema, using `landed_at` as `fetched_at`."""
    renamed = responses.withColumnsRenamed(
        {"line_id": "response_id", "landed_at": "fetched_at"}
    )
    return renamed.select(*LANDED_SCHEMAS["flight_details"].names)


def get_response_tables(
    spark: SparkSession, base_dir: str
) -> tuple[DailyTable, DailyTable]:
    """Return the details and quarantine tables under `base_dir`."""
    return (
        DailyTable(spark, f"{base_dir}/loaded_details", _LOADED_SCHEMA),
        DailyTable(spark, f"{base_dir}/broken_answers", _QUARANTINE_SCHEMA),
    )


def load_responses(
    lines: DataFrame, details: DailyTable, quarantine: DailyTable
) -> None:
    """Idempotently append valid responses to `details` and invalid ones to `quarantine`."""
    is_valid = col("status") == "ok"
    parsed = (
        with_snapshot_columns(parse_responses(lines), "landed_at")
        .withColumn("trail_points", array_size("trail"))
        .withColumn("payload", when(~is_valid, col("payload")))
        .drop("trail", "hour")
    )
    with cached(parsed):
        writes = [
            partial(details.append_new, parsed.filter(is_valid), ["line_id"]),
            partial(quarantine.append_new, parsed.filter(~is_valid), ["line_id"]),
        ]
        run_concurrently(lines.sparkSession, writes)


def details_json_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten and load landed JSON responses, quarantine invalid ones, and return all rows."""
    details, quarantine = get_response_tables(
        spark, output or new_scratch_path(spark, "answers")
    )
    load_responses(
        read_table(spark, data_dir, "details_json_lines"), details, quarantine
    )
    return (
        details.read()
        .unionByName(quarantine.read(), allowMissingColumns=True)
        .select("line_id", "status", *DETAILS_COLUMNS, "trail_points")
    )
