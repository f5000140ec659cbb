"""Column expressions shared by the operators, and a helper to join results back to input rows."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

MAX_ID = 2**63 - 1


def null_to_empty(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings."""
    return coalesce(col(column), lit(""))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it in a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def document_keys(
    id_column: str = "doc_id", text_column: str = "text"
) -> dict[str, Column]:
    """Return the document keys: `doc` for ordering, and a `tag` hash to disambiguate shared ids."""
    doc = coalesce(col(id_column).cast("long"), lit(MAX_ID))
    return {"doc": doc, "tag": xxhash64(doc, null_to_empty(text_column))}


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its mapping key, for use in `select`."""
    return [column.alias(name) for name, column in columns.items()]


def select_keyed_bytes(documents: DataFrame) -> DataFrame:
    """Select the `doc` and `tag` keys, and `text` as UTF-8 bytes."""
    return documents.select(
        *named(document_keys()), null_to_empty().cast("binary").alias("text")
    )


def temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"_{uuid.uuid4().int}"


def annotate(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add columns to `df` by left joining `lookup_df`, which must have at most one row per key.

    `join_keys` maps columns of `lookup_df` to expressions over `df`, and the join is null-safe.
    `build_columns` receives the matching row as a struct, or null if there is no match. Column
    names from the two DataFrames cannot collide in the join.
    """
    key_col = temp_column_name()
    match_col = temp_column_name()
    keyed = df.withColumn(key_col, struct(*named(join_keys)))
    conditions = [
        col(key_col)[name].eqNullSafe(col(match_col)[name]) for name in join_keys
    ]
    joined = keyed.join(
        lookup_df.select(struct("*").alias(match_col)), conditions, "left"
    )
    return joined.withColumns(dict(build_columns(col(match_col)))).drop(
        key_col, match_col
    )
