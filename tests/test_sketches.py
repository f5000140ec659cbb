"""Compare the approximate reports with exact results."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, expr, length, lit

from skytally.reports.sketches import (
    approx_distance_quantiles,
    approx_flights_by_airline,
    build_daily_sketches,
    find_frequent_routes,
    estimate_trailing_flights,
)
from skytally.schemas import AIRLINE, DESTINATION, DISTANCE, ORIGIN
from skytally.statements import statement
from tests.builders import BASE_DATE, day, flight, write_landed_tables
from tests.comparison import run_sql


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_flight_estimates_are_within_tolerance(spark, data_dir):
    exact_rows = run_sql(statement("exact_trailing_flights"), data_dir).to_pylist()
    exact_counts = {(row[AIRLINE], row["date"]): row["flights"] for row in exact_rows}
    result_rows = approx_flights_by_airline(spark, data_dir).collect()
    assert {row[:2]: row.flights_estimate for row in result_rows} == pytest.approx(
        exact_counts, 0.05, 2
    )


def test_sketches_have_bounded_size_and_deduplicate_flights_across_dates(spark):
    flights_df = spark.range(600_000).select(
        expr("CAST(id % 400000 AS STRING) AS id"),
        lit("ALP").alias(AIRLINE),
        date_add(lit(BASE_DATE), expr("CAST(id / 300000 AS INT)")).alias("date"),
    )
    sketches_df = build_daily_sketches(flights_df)
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 17_000
    estimates = dict(estimate_trailing_flights(sketches_df).drop(AIRLINE).collect())
    assert estimates == pytest.approx({BASE_DATE: 300_000, day(1): 400_000}, rel=0.03)


def test_sketches_persist_after_source_rows_are_purged(spark, tmp_path, output):
    approx_flights_by_airline(
        spark, write_landed_tables(tmp_path / "old", flight=[flight("a")]), output
    )
    new_dir = write_landed_tables(tmp_path / "new", flight=[flight("b", date=day(2))])
    estimates_df = approx_flights_by_airline(spark, new_dir, output).drop(AIRLINE)
    assert dict(estimates_df.collect()) == {BASE_DATE: 1, day(2): 2}


def test_late_row_for_purged_date_does_not_lower_estimates(spark, tmp_path, output):
    rows = [*(flight(str(i)) for i in range(50)), flight("other", airline_icao="BRV")]
    approx_flights_by_airline(
        spark, write_landed_tables(tmp_path / "old", flight=rows), output
    )
    purged_dir = write_landed_tables(
        tmp_path / "new", flight=[flight("0"), flight("late")]
    )
    estimates_df = approx_flights_by_airline(spark, purged_dir, output).drop("date")
    assert dict(estimates_df.collect()) == {"ALP": 51, "BRV": 1}


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    flights_pdf = run_sql(statement("clean_flights"), data_dir).to_pandas()
    distances = (
        flights_pdf.dropna(subset=DISTANCE).groupby(AIRLINE)[DISTANCE].apply(sorted)
    )
    result_rows = approx_distance_quantiles(spark, data_dir).collect()
    assert len(result_rows) == len(distances)
    for airline, count, *estimates in result_rows:
        assert count == len(distances[airline])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            assert (
                estimate
                in distances[airline][
                    min_rank - 1 : math.ceil((quantile + 0.005) * count)
                ]
            )


def test_finds_frequent_routes_when_cardinality_far_exceeds_counters(spark):
    destination_expr = """
        CASE WHEN id % 3 = 0 THEN 'HOT' WHEN id % 300 IN (1, 2, 4) THEN 'EDGE' ELSE hex(id) END
    """
    flights_df = spark.range(90_000, numPartitions=5).select(
        lit("AAA").alias(ORIGIN), expr(destination_expr).alias(DESTINATION)
    )
    result_df = find_frequent_routes(flights_df, one_in=100).drop(ORIGIN)
    assert dict(result_df.collect()) == {"HOT": 30_000, "EDGE": 900}
