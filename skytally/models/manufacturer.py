"""Predict a flight's aircraft manufacturer from its airline and route distance.

Airlines use different aircraft on routes of different lengths. The model counts manufacturers per
airline and distance band. Sparse counts are smoothed with a naive Bayes prior: the airline's
overall manufacturer counts, weighted by each manufacturer's lift in the band.
Training is a single aggregation, and inference joins flights to the resulting count table.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    log1p,
    min_by,
    struct,
)

from skytally.functions.text import extract_manufacturer
from skytally.operators.cleaning import clean_flights
from skytally.operators.joins import lookup
from skytally.operators.snapshots import last_date
from skytally.schemas import AIRLINE, DISTANCE
from skytally.sources.folders import new_scratch_path
from skytally.sources.landed import read_flights
from skytally.sources.scratch import materialize
from skytally.sources.versioned import publish

log = logging.getLogger(__name__)

# Each band is about 28% wider than the previous one. Null distances get a separate band.
_BANDS_PER_LOG_UNIT = 4
_NO_DISTANCE = -1
# Weight of the naive Bayes prior, as an equivalent number of flights.
_PRIOR_FLIGHTS = 3.0
# Additive smoothing for a manufacturer's observed and expected flight counts in a band.
_SMOOTHING_FLIGHTS = 1.0


def build_examples(flights: DataFrame) -> DataFrame:
    """Return one row per flight with its airline, `band`, `label` and `training` flag.

    Labelled flights first seen before the last date form the training set; the rest are held out.
    """
    band = floor(log1p(F.min(DISTANCE)) * _BANDS_PER_LOG_UNIT)
    label = extract_manufacturer(F.min("aircraft_model"))
    return (
        clean_flights(flights, "id")
        .groupBy("id")
        .agg(
            F.min(AIRLINE).alias(AIRLINE),
            coalesce(band, lit(_NO_DISTANCE)).alias("band"),
            label.alias("label"),
            (label.isNotNull() & (F.min("date") < last_date(flights))).alias(
                "training"
            ),
        )
    )


def train(examples: DataFrame) -> DataFrame:
    """Fit the model by counting training examples per airline, band and label."""
    return materialize(examples.groupBy(AIRLINE, "band", "label").count())


def _label_counts(model: DataFrame, *keys: str) -> DataFrame:
    return model.groupBy(*keys, "label").agg(F.sum("count").alias("count"))


def _argmax_label(weight: Column) -> Column:
    return min_by("label", struct(-weight, "label"))


def _most_frequent_label(model: DataFrame, alias: str, *keys: str) -> DataFrame:
    return (
        _label_counts(model, *keys)
        .groupBy(*keys)
        .agg(_argmax_label(col("count")).alias(alias))
    )


def _predict_by_airline_and_band(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Predict the most likely manufacturer in the fleet for each airline and band in `examples`."""
    label_totals = _label_counts(model).toDF("label", "overall")
    band_label_counts = _label_counts(model, "band").toDF("band", "label", "in_band")
    band_totals = model.groupBy("band").agg(F.sum("count").alias("band_flights"))
    expected_in_band = (
        col("overall") / model.agg(F.sum("count")).scalar() * col("band_flights")
    )
    lift = (col("in_band") + _SMOOTHING_FLIGHTS) / (
        expected_in_band + _SMOOTHING_FLIGHTS
    )
    prior = col("prior") / F.sum("prior").over(Window.partitionBy(AIRLINE, "band"))
    return (
        examples.select(AIRLINE, "band")
        .distinct()
        .join(_label_counts(model, AIRLINE).toDF(AIRLINE, "label", "fleet"), AIRLINE)
        .join(label_totals, "label")
        .join(band_totals, "band", "left")
        .join(band_label_counts, ["band", "label"], "left")
        .join(model, [AIRLINE, "band", "label"], "left")
        .fillna(0, ["band_flights", "in_band", "count"])
        .withColumn("prior", col("fleet") * lift)
        .withColumn("evidence", col("count") + _PRIOR_FLIGHTS * prior)
        .groupBy(AIRLINE, "band")
        .agg(_argmax_label(col("evidence")).alias("by_airline_and_band"))
    )


def predict(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Add the `predicted` manufacturer and a `baseline` prediction based on the airline alone.

    For airlines not seen in training, the prediction falls back to the distance band alone.
    """
    majority_label = _most_frequent_label(model, "label").scalar()
    scored = lookup(
        examples, _predict_by_airline_and_band(model, examples), [AIRLINE, "band"]
    )
    scored = lookup(scored, _most_frequent_label(model, "by_band", "band"), ["band"])
    scored = lookup(
        scored, _most_frequent_label(model, "by_airline", AIRLINE), [AIRLINE]
    )
    return scored.select(
        *examples.columns,
        coalesce("by_airline_and_band", "by_band", majority_label).alias("predicted"),
        coalesce("by_airline", majority_label).alias("baseline"),
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the labelled flight count and the model and baseline accuracy."""

    def fraction_correct(prediction_col: str) -> Column:
        return avg((col(prediction_col) == col("label")).cast("int"))

    return predictions.agg(
        count("label").alias("labelled_flights"),
        fraction_correct("predicted").alias("accuracy"),
        fraction_correct("baseline").alias("baseline_accuracy"),
    )


def manufacturer_prediction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the manufacturer for the last day's flights and all flights with no aircraft model.

    The held-out accuracy of both the model and the baseline is logged and published.
    """
    output = output or new_scratch_path(spark, "manufacturers")
    examples = materialize(build_examples(read_flights(spark, data_dir)))
    model = train(examples.filter("training"))
    held_out = examples.filter("NOT training").drop("training")
    predictions = publish(
        predict(model, held_out), f"{output}/manufacturer_predictions"
    )
    metrics = publish(accuracy(predictions), f"{output}/manufacturer_accuracy")
    log.info("Manufacturer model on held-out flights: %s", metrics.first().asDict())
    return predictions.select("id", "label", "predicted").toDF(
        "id", "actual_manufacturer", "predicted_manufacturer"
    )
