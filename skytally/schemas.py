"""Column names and the declared schemas of the landed tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()

AIRLINE = "airline_icao"
ORIGIN = "origin_airport_iata"
DESTINATION = "destination_airport_iata"
ORIGIN_CONTINENT = "origin_airport_continent"
DESTINATION_CONTINENT = "destination_airport_continent"
ORIGIN_TIMEZONE = "origin_airport_timezone_name"
DESTINATION_TIMEZONE = "destination_airport_timezone_name"
DISTANCE = "distance_origine_destination_airports_km"

# The snapshot key, also used as the partition columns of stored tables.
SNAPSHOT_COLUMNS = ("date", "hour")

# Stored flight columns in file order: flight attributes, then computed columns.
ATTRIBUTE_COLUMNS = (
    "id",
    "aircraft_model",
    AIRLINE,
    "airline_name",
    ORIGIN,
    "origin_airport_name",
    DESTINATION,
    "destination_airport_name",
)
COMPUTED_COLUMNS = (ORIGIN_CONTINENT, DESTINATION_CONTINENT, DISTANCE)
FLIGHT_COLUMNS = ATTRIBUTE_COLUMNS + COMPUTED_COLUMNS

DETAILS_COLUMNS = (*ATTRIBUTE_COLUMNS, ORIGIN_TIMEZONE, DESTINATION_TIMEZONE)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def build_snapshot_schema(**columns: DataType) -> StructType:
    """Build a schema like `build_schema`, appending the snapshot date and hour columns."""
    return build_schema(**columns, date=DATE, hour=INT)


def string_columns(names: tuple[str, ...]) -> dict[str, DataType]:
    """Return `build_schema` keyword arguments that declare each name as a string column."""
    return dict.fromkeys(names, STRING)


AIRPORT_VALUE_FIELDS = {
    "airport_name": STRING,
    "latitude": DOUBLE,
    "longitude": DOUBLE,
    "timezone_name": STRING,
}

# The composite key of a feed row.
LISTING_FIELDS = {"feed_seq": LONG, "id": STRING, "observed_at": TIMESTAMP}

TYPED_FLIGHT_FIELDS = {**string_columns(FLIGHT_COLUMNS), DISTANCE: DOUBLE}
COMPACTED_SCHEMA = build_snapshot_schema(**TYPED_FLIGHT_FIELDS, copies=LONG)

LANDED_SCHEMAS = {
    "flight": build_snapshot_schema(**string_columns(FLIGHT_COLUMNS)),
    "flight_feed": build_schema(
        **LISTING_FIELDS,
        received_at=TIMESTAMP,
        latitude=DOUBLE,
        longitude=DOUBLE,
        altitude=INT,
        ground_speed=INT,
    ),
    "flight_details": build_schema(
        response_id=LONG, fetched_at=TIMESTAMP, **string_columns(DETAILS_COLUMNS)
    ),
    "airports": build_schema(iata=STRING, **AIRPORT_VALUE_FIELDS),
    "airport_lookups": build_schema(
        lookup_id=LONG, iata=STRING, fetched_at=TIMESTAMP, **AIRPORT_VALUE_FIELDS
    ),
    "details_json_lines": build_schema(
        line_id=LONG, landed_at=TIMESTAMP, payload=STRING
    ),
    "flight_csv_lines": build_schema(file_path=STRING, line_no=LONG, line_text=STRING),
}
