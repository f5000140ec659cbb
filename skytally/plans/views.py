"""SQL access to the flights and their indicators."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skytally.operators.cleaning import clean_flights
from skytally.plans.indicators import compute_indicators
from skytally.sources.landed import read_flights

TOP_AIRLINE_DOMINANCE_SQL = """
    SELECT date, hour, airline_icao, airline_name, flights_number, total_flights,
           try_divide(flights_number, total_flights) AS share
    FROM airline_with_most_flights
    JOIN (SELECT date, hour, count(DISTINCT id) AS total_flights FROM flight GROUP BY date, hour)
    USING (date, hour)
"""

DAILY_OVERVIEW_SQL = """
    SELECT date, flights_number, longest_km
    FROM (SELECT date, count(DISTINCT id) AS flights_number FROM flight GROUP BY date)
    JOIN (
        SELECT date, max(distance_origine_destination_airports_km) AS longest_km
        FROM longest_flight
        GROUP BY date
    ) USING (date)
"""


def register_views(
    flights: DataFrame, indicators: Mapping[str, DataFrame] | None = None
) -> None:
    """Register temp views for the cleaned flights (`flight`) and for each indicator by name.

    Pass precomputed indicators in `indicators`. The rest are computed lazily at query time, and a
    filter on `date` or `hour` limits that computation to the matching snapshots.
    """
    clean_flights(flights).createOrReplaceTempView("flight")
    for name, df in {**compute_indicators(flights), **(indicators or {})}.items():
        df.createOrReplaceTempView(name)


def run_query(
    spark: SparkSession, statement: str, parameters: dict[str, Any] | None = None
) -> DataFrame:
    """Run a query, binding `parameters` to its `:name` markers.

    To prevent accidental changes, commands such as DROP or INSERT fail to parse before they can run.
    """
    spark.sql(f"DESCRIBE QUERY (\n{statement.strip().rstrip(';')}\n)", parameters)
    return spark.sql(statement, parameters)


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = DAILY_OVERVIEW_SQL,
    parameters: dict[str, Any] | None = None,
) -> DataFrame:
    """Run an ad hoc query over the flights and indicators. Defaults to a daily overview."""
    register_views(read_flights(spark, data_dir))
    return run_query(spark, statement, parameters)


def sql_over_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the SQL views for the top airline's share of flights in each snapshot."""
    register_views(read_flights(spark, data_dir))
    return spark.sql(TOP_AIRLINE_DOMINANCE_SQL)
