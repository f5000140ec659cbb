"""Builders for landed table rows. All flights, airlines and airports are synthetic test data."""

import datetime as dt
import json
import os
import time
import uuid
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.schemas import DISTANCE, LANDED_SCHEMAS
from skytally.sources.landed import ExtractInputs

BASE_DATE = dt.date(2024, 2, 29)

_DEFAULT_FLIGHT_ATTRIBUTES = {
    "aircraft_model": "Kestrel K20",
    "airline_icao": "ALP",
    "airline_name": "Alpha Air",
    "origin_airport_iata": "AAA",
    "origin_airport_name": "Ayton",
    "destination_airport_iata": "BBB",
    "destination_airport_name": "Beeville",
}


def at(hours: float = 0, **timedelta_kwargs: float) -> dt.datetime:
    """Return the UTC timestamp at the given offset from the start of `BASE_DATE`."""
    midnight = dt.datetime.combine(BASE_DATE, dt.time(), dt.timezone.utc)
    return midnight + dt.timedelta(hours=hours, **timedelta_kwargs)


def day(offset: int) -> dt.date:
    return BASE_DATE + dt.timedelta(offset)


def flight(id, km="111.19", continent="Europe", **overrides) -> dict:
    continents = {
        "origin_airport_continent": continent,
        "destination_airport_continent": continent,
    }
    return {
        "id": id,
        **_DEFAULT_FLIGHT_ATTRIBUTES,
        **continents,
        DISTANCE: km,
        "date": BASE_DATE,
        "hour": 8,
        **overrides,
    }


def leg(id, origin, destination, **overrides) -> dict:
    return flight(
        id,
        origin_airport_iata=origin,
        destination_airport_iata=destination,
        **overrides,
    )


def listing(feed_seq, id, observed_at=None, **overrides) -> dict:
    timestamps = dict.fromkeys(["observed_at", "received_at"], observed_at or at(8))
    telemetry = {
        "latitude": 0.0,
        "longitude": 0.5,
        "altitude": 30000,
        "ground_speed": 450,
    }
    return {"feed_seq": feed_seq, "id": id, **timestamps, **telemetry, **overrides}


def answer(response_id, id, fetched_at=None, **overrides) -> dict:
    return {
        "response_id": response_id,
        "id": id,
        "fetched_at": fetched_at or at(8),
        **_DEFAULT_FLIGHT_ATTRIBUTES,
        "origin_airport_timezone_name": "Europe/Ayton",
        "destination_airport_timezone_name": "Europe/Beeville",
        **overrides,
    }


def json_line(line_id, id, landed_at=None, destination="BBB", **payload_fields) -> dict:
    airports = {
        "origin": {"iata": "AAA", "timezone": "Europe/Ayton"},
        "destination": {"iata": destination, "timezone": "UTC"},
    }
    payload = json.dumps({"id": id, **airports, **payload_fields})
    return {"line_id": line_id, "landed_at": landed_at or at(20), "payload": payload}


def airport(iata, latitude=0.0, longitude=0.0, **overrides) -> dict:
    location = {
        "latitude": latitude,
        "longitude": longitude,
        "timezone_name": "Europe/Ayton",
    }
    return {"iata": iata, "airport_name": f"{iata} Airport", **location, **overrides}


def airport_lookup(lookup_id, iata, fetched_at, **overrides) -> dict:
    return {
        "lookup_id": lookup_id,
        "fetched_at": fetched_at,
        **airport(iata, **overrides),
    }


AIRPORTS = [airport("AAA"), airport("BBB", longitude=1.0)]


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(LANDED_SCHEMAS[table_name]))


def make_landed_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from `rows` using the named landed table's schema."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def make_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def polls(spark: SparkSession, feed: list[dict], details: list[dict]) -> ExtractInputs:
    return ExtractInputs(
        make_landed_df(spark, "flight_feed", feed),
        make_landed_df(spark, "flight_details", details),
        make_landed_df(spark, "airports", AIRPORTS),
    )


def write_landed_tables(data_dir: Path | str, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table and return the data directory."""
    for table_name, rows in tables.items():
        table_dir = Path(data_dir, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(table_name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
        )
    return str(data_dir)


def backdate_files(directory: Path | str, days: int = 30) -> None:
    """Backdate the files under a directory to simulate a restore or timestamp-preserving copy."""
    timestamp = time.time() - days * 86_400
    for path in Path(directory).rglob("*"):
        os.utime(path, (timestamp, timestamp))


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of row tuples."""
    return Counter(map(tuple, df.select(*(columns or ["*"])).collect()))


def values(df: DataFrame, column: str) -> list:
    """Return the sorted values of one column."""
    return sorted(row[0] for row in df.select(column).collect())


def list_data_files(directory: Path | str) -> set[str]:
    """Return the relative paths of the data files under a directory."""
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("part-*")
    }
