"""Strict parsing of individual pipe-delimited lines.

`from_csv` silently repairs unclosed quotes and pads short records, which is fine for reading but
not for validation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_FIELD_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_UNQUOTED_FIELD_PATTERN = r'(?!")[^|]*+'
_FIELD_PATTERN = f"(?:{_QUOTED_FIELD_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"
_RECORD_PATTERN = rf"(?s)\A{_FIELD_PATTERN}(?:\|{_FIELD_PATTERN})*+\z"
_NEXT_FIELD_PATTERN = rf"(?s)\G({_FIELD_PATTERN})\|"


def split_on_pipes(line: Column | str) -> Column:
    """Split a line on every pipe, including those inside quotes."""
    return split(line, r"\|")


def split_record(col_name: str) -> Column:
    """Split a line into fields, preserving quotes. Return null if any field is malformed.

    A field that starts with a double quote ends at the closing quote, and inside it a backslash
    escapes a quote or a backslash. In unquoted fields, both are literal characters.
    """
    line = col(col_name)
    fields = regexp_extract_all(concat(line, lit("|")), lit(_NEXT_FIELD_PATTERN), 1)
    return when(~line.contains('"'), split_on_pipes(line)).when(
        line.rlike(_RECORD_PATTERN), fields
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a well-formed field. Unquoted fields are returned unchanged."""
    content = substring(field, 2, length(field) - 2)
    unescaped = regexp_replace(content, r'\\(["\\])', "$1")
    return when(field.startswith('"'), unescaped).otherwise(field)
