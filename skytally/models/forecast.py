"""Forecast each airline's active flights from its daily seasonality.

A forecast is the product of five factors, estimated from all training snapshots:

* the airline's share of all flights;
* the airline's hour-of-day factor, shrunk towards 1 when it has few flights;
* the typical traffic for the hour across all airlines;
* the last week's traffic level relative to typical traffic, which tracks the trend;
* the day-of-week factor, shrunk towards 1 when few weeks have been observed.

The last three use medians, so they are robust to faulty polls. The model is backtested on the last
training day, and the forecast falls back to the baseline if the model performs worse there.
"""

import logging
from collections import defaultdict
from statistics import fmean, median

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    inline,
    isnotnull,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from skytally.functions.aggregates import flights_number
from skytally.operators.cleaning import clean_flights
from skytally.operators.snapshots import Snapshot
from skytally.schemas import (
    AIRLINE,
    DATE,
    DOUBLE,
    INT,
    LONG,
    SNAPSHOT_COLUMNS,
    STRING,
    build_schema,
)
from skytally.sources.folders import new_scratch_path
from skytally.sources.landed import read_flights
from skytally.sources.scratch import materialize
from skytally.sources.tables import empty_dataframe
from skytally.sources.versioned import publish

log = logging.getLogger(__name__)

_FORECAST_SCHEMA = build_schema(
    airline_icao=STRING,
    date=DATE,
    hour=INT,
    flights_number=LONG,
    forecast=DOUBLE,
    baseline=DOUBLE,
)

# Pseudo-count, in flights, that shrinks an airline's hour-of-day factor towards 1.
_SEASONALITY_PRIOR_FLIGHTS = 10.0
_RECENT_DATES = 7


def count_snapshot_flights(flights: DataFrame) -> DataFrame:
    """Count flights per snapshot and airline. Null airlines are kept so no snapshot is lost."""
    return (
        clean_flights(flights).groupBy(*SNAPSHOT_COLUMNS, AIRLINE).agg(flights_number())
    )


class _Seasonality:
    """Hourly and weekday seasonality and recent level, estimated from training snapshot totals."""

    def __init__(self, totals: dict[Snapshot, int]) -> None:
        self._totals = totals
        self._by_hour = defaultdict(list)
        for snapshot in sorted(totals):
            self._by_hour[snapshot.hour].append(totals[snapshot])
        medians = {
            hour: max(median(hour_totals), 1)
            for hour, hour_totals in self._by_hour.items()
        }
        self._busyness = {
            snap: total / medians[snap.hour] for snap, total in totals.items()
        }
        recent_dates = sorted({snapshot.date for snapshot in totals})[-_RECENT_DATES:]
        recent_ratios = [
            self._busyness[snap] for snap in totals if snap.date in recent_dates
        ]
        self._level = median(recent_ratios or [1])

    def _weekday_factor(self, weekday: int) -> float:
        """Return the day-of-week factor, shrunk towards 1 by a one-week prior.

        The median is padded with two neutral values so a single outlier cannot determine it.
        """
        snapshots = [snap for snap in self._totals if snap.date.weekday() == weekday]
        weeks = len({snap.date for snap in snapshots})
        return (1 + weeks * median([1, 1, *map(self._busyness.get, snapshots)])) / (
            1 + weeks
        )

    def outlook(self, target: Snapshot) -> Column:
        """Return a literal struct of forecast inputs for the target snapshot.

        `past_part` is the fraction of all training flights observed in the target's `hour`, and
        `expected_part` is the target's expected traffic as a fraction of the same total.
        `snapshots` is the number of training snapshots for that hour.
        """
        hour_totals = self._by_hour.get(target.hour, [])
        history = hour_totals or list(self._totals.values()) or [0]
        estimate = (
            median(history) * self._level * self._weekday_factor(target.date.weekday())
        )
        # Faulty polls undercount, so an increase not yet reflected in the medians is real.
        expected = max(estimate, min(fmean(history), history[-1]))
        total_flights = max(sum(self._totals.values()), 1)
        return struct(
            lit(target.hour).alias("hour"),
            lit(sum(hour_totals) / total_flights).alias("past_part"),
            lit(expected / total_flights).alias("expected_part"),
            lit(len(hour_totals)).alias("snapshots"),
        )


def _fit_and_predict_last_day(
    counts: DataFrame, totals: dict[Snapshot, int]
) -> DataFrame:
    """Forecast the latest date in `totals` with a model fitted on the earlier dates."""
    day = max(totals).date
    seasonality = _Seasonality(
        {snap: total for snap, total in totals.items() if snap.date < day}
    )
    forecast_inputs = [
        seasonality.outlook(snapshot) for snapshot in totals if snapshot.date == day
    ]

    def sum_flights_if(condition: Column) -> Column:
        return F.sum(when(condition, col("flights_number")))

    is_training = col("date") < day
    airline_totals = (
        counts.filter(is_training & isnotnull(AIRLINE))
        .groupBy(AIRLINE)
        .agg(F.sum("flights_number").alias("size"))
    )
    hourly_counts = counts.groupBy(AIRLINE, "hour").agg(
        sum_flights_if(is_training).alias("past_flights"),
        sum_flights_if(col("date") == day).alias("flights_number"),
    )
    expected = col("size") * col("past_part")
    hour_factor = (col("past_flights") + _SEASONALITY_PRIOR_FLIGHTS) / (
        expected + _SEASONALITY_PRIOR_FLIGHTS
    )
    forecast = col("size") * col("expected_part") * hour_factor
    return (
        airline_totals.select("*", inline(array(*forecast_inputs)))
        .join(hourly_counts, [AIRLINE, "hour"], "left")
        .withColumn("baseline", try_divide("past_flights", "snapshots"))
        .fillna(0)
        .withColumns({"date": lit(day), "forecast": forecast})
        .select(*_FORECAST_SCHEMA.names)
    )


def forecast_last_day(counts: DataFrame) -> DataFrame:
    """Forecast the snapshots of the latest date from all earlier dates.

    Each row has the actual `flights_number`, the `forecast` and a `baseline`, which is the
    airline's mean over earlier snapshots of the same hour.
    """
    per_snapshot = counts.groupBy(*SNAPSHOT_COLUMNS).sum("flights_number").collect()
    totals = {Snapshot(date, hour): total for date, hour, total in sorted(per_snapshot)}
    if not totals:
        return empty_dataframe(counts.sparkSession, _FORECAST_SCHEMA)
    forecasts = _fit_and_predict_last_day(counts, totals)
    day = max(totals).date
    if train_totals := {
        snap: total for snap, total in totals.items() if snap.date < day
    }:
        metrics = (
            compute_rmse(_fit_and_predict_last_day(counts, train_totals))
            .fillna(0)
            .first()
        )
        if round(metrics.rmse, 9) > round(metrics.baseline_rmse, 9):
            log.info(
                "The model lost to the baseline on the last training day: %s",
                metrics.asDict(),
            )
            return forecasts.withColumn("forecast", col("baseline"))
    return forecasts


def compute_rmse(forecasts: DataFrame) -> DataFrame:
    """Return one row with the root mean squared error of the forecast and of the baseline."""

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg(F.pow(col(prediction_col) - col("flights_number"), 2)))

    return forecasts.agg(
        rmse("forecast").alias("rmse"), rmse("baseline").alias("baseline_rmse")
    )


def airline_traffic_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each airline's active flights for the snapshots of the last day.

    The held-out RMSE of both the forecast and the baseline is logged and published.
    """
    output = output or new_scratch_path(spark, "forecast")
    counts = materialize(count_snapshot_flights(read_flights(spark, data_dir)))
    forecasts = publish(forecast_last_day(counts), f"{output}/airline_forecasts")
    metrics = publish(compute_rmse(forecasts), f"{output}/forecast_error")
    log.info("Traffic forecast on the held-out day: %s", metrics.first().asDict())
    return forecasts.drop("baseline")
