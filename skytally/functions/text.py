"""String parsing for source data: missing values, distances, continents and manufacturers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    least,
    length,
    lit,
    nullif,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    rtrim,
    substring,
    substring_index,
    when,
)

# The source's placeholder for a missing value.
SENTINEL = "N/A"
MISSING_TEXT_VALUES = (SENTINEL, "")

PLAIN_DECIMAL_PATTERN = r"\A[0-9]+(?:\.[0-9]+)?\z"
_TRIM_CHARS = "".join(map(chr, range(ord(" ") + 1)))


def is_present(col_name: str) -> Column:
    """Match values that are not null, empty or the sentinel. Supports predicate pushdown."""
    return ~col(col_name).isin(*MISSING_TEXT_VALUES)


def null_if_missing(col_name: str) -> Column:
    """Replace empty strings and the sentinel with null."""
    return when(is_present(col_name), col(col_name))


def parse_plain_decimal(col_name: str) -> Column:
    """Parse text like `12` or `12.5` as a double; null for signs, units, commas and `NaN`."""
    text = col(col_name)
    return when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def decimal_text(number: Column) -> Column:
    """Format a float with the fewest digits that round-trip, without scientific notation."""
    text, zero = number.cast("string"), lit("0")
    digits = rtrim(regexp_replace(text, r"^-|\.|E.*", ""), zero)
    dot_pos = regexp_extract(text, "E(.*)", 1).try_cast("int") + 1
    fraction = concat(lit("0."), repeat(zero, -dot_pos), digits)
    padded = concat(digits, repeat(zero, dot_pos + 1 - length(digits)))
    plain = when(dot_pos <= 0, fraction).otherwise(
        overlay(padded, lit("."), dot_pos + 1, 0)
    )
    return coalesce(concat(when(number < 0, "-").otherwise(""), plain), text)


def normalise_text(col_name: str) -> Column:
    """Normalise text for the flight store: trim spaces and control characters; null if empty."""
    text = col(col_name)
    # Trimming a character set is slow, so skip it when the first and last bytes need no trimming.
    raw_bytes = text.cast("binary")
    space = lit(b" ")
    is_trimmed = least(substring(raw_bytes, 1, 1), substring(raw_bytes, -1, 1)) > space
    return when(is_trimmed, text).otherwise(
        nullif(btrim(text, lit(_TRIM_CHARS)), lit(""))
    )


def extract_continent(timezone_col: str) -> Column:
    """Extract the time zone area: `America` for `America/Argentina/Salta`, `UTC` for `UTC`."""
    return substring_index(null_if_missing(timezone_col), "/", 1)


def extract_manufacturer(model: Column | str) -> Column:
    """Extract the part of an aircraft model before the first space."""
    return substring_index(model, " ", 1)
