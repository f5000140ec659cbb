"""Strict JSON parsing built on Spark's variant type, which preserves each value's JSON type."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)


def _checksum(col_name: str) -> Column:
    return F.hex(xxhash64(col_name))


def parse_json_envelope(raw_col: str) -> Column:
    """Parse a string column into an envelope for `unwrap_json_envelope`.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is wrapped in an array that ends with its checksum. The checksum is the second element
    only if the text is exactly one JSON value.
    """
    return try_parse_json(
        concat(lit("["), raw_col, lit(',"'), _checksum(raw_col), lit('"]'))
    )


def unwrap_json_envelope(envelope_col: str, raw_col: str, schema: str) -> Column:
    """Return the payload as a `schema` struct, or null unless it is one complete JSON object."""
    checksum_matches = try_variant_get(envelope_col, "$[1]", "string") == _checksum(
        raw_col
    )
    return when(checksum_matches, try_variant_get(envelope_col, "$[0]", schema))


def json_string(value: Column) -> Column:
    """Return a variant's decoded text if it is a JSON string, otherwise null."""
    return when(
        schema_of_variant(value) == "STRING", try_variant_get(value, "$", "string")
    )


def json_number(parent: Column, field: str) -> Column:
    """Return a variant's `field` as a double if it is a JSON number, otherwise null."""
    value = try_variant_get(parent, f"$.{field}", "variant")
    castable_non_number = schema_of_variant(value).isin("STRING", "BOOLEAN")
    return when(~castable_non_number, try_variant_get(parent, f"$.{field}", "double"))
