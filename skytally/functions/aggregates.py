"""Aggregate expressions shared by the indicators and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, try_avg, when

_EXACT_TYPE = "decimal(24, 12)"
_EXACT_LIMIT = 1e12


def flights_number() -> Column:
    """Return the exact count of distinct non-null flight ids in a group.

    Spark shuffles a distinct count by group and id, so a large group is spread across all tasks.
    """
    return count_distinct("id").alias("flights_number")


def mean_to_two_decimals(col_name: str) -> Column:
    """Return the mean, rounded half up to two decimal places.

    Decimal sums make the result independent of the order in which partitions are merged. Groups
    with a value that overflows the decimal type fall back to floating point.
    """
    decimal_mean = F.round(try_avg(col(col_name).try_cast(_EXACT_TYPE)), 2).cast(
        "double"
    )
    fits_decimal = F.max(F.abs(col_name)) < _EXACT_LIMIT
    return when(fits_decimal, decimal_mean).otherwise(F.round(avg(col_name), 2))
