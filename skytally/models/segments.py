"""Cluster airlines into peer groups with k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
)

from skytally.functions.aggregates import flights_number
from skytally.operators.cleaning import clean_flights, is_regional
from skytally.schemas import AIRLINE, DISTANCE
from skytally.sources.landed import read_flights
from skytally.sources.scratch import materialize

# Relative tolerance for constant features, so scaling does not amplify floating-point error.
_EPSILON = 1e-12
_MAX_ITERATIONS = 200
_SEEDS = range(1, 11)
# Each initialisation step almost certainly adds a new centre, so this many steps populate every
# cluster even with only a few airlines.
_INIT_STEPS = 5


def airline_profiles(flights: DataFrame) -> DataFrame:
    """Return each airline's flight count, and its mean distance and regional share across rows."""
    return (
        clean_flights(flights, "id", AIRLINE, DISTANCE)
        .groupBy(AIRLINE)
        .agg(
            flights_number(),
            avg(DISTANCE).alias("average_km"),
            (count_if(is_regional()) / count("*")).alias("regional_share"),
        )
    )


def _standardise_features(profiles: DataFrame) -> Column:
    """Build a feature vector scaled to zero mean and unit variance. Constant features become 0."""
    features = [log("flights_number"), col("average_km"), col("regional_share")]
    moments = profiles.agg(*(struct(avg(x), stddev_pop(x)) for x in features)).first()
    scaled = [
        (feature - mean) / stddev if stddev > _EPSILON * abs(mean) else lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]
    return array_to_vector(array(*scaled))


def _fit_kmeans(points: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means, retrying with new seeds until it converges with no empty clusters."""
    kmeans = KMeans(
        k=num_segments,
        initSteps=_INIT_STEPS,
        maxIter=_MAX_ITERATIONS,
        predictionCol="segment",
    )
    for seed in _SEEDS:
        model = kmeans.setSeed(seed).fit(points)
        cluster_sizes = model.summary.clusterSizes[: len(model.clusterCenters())]
        if model.summary.numIter < _MAX_ITERATIONS and all(cluster_sizes):
            return model
    raise RuntimeError(
        f"k-means did not settle on {num_segments} segments from {len(_SEEDS)} seeds"
    )


def with_segment(profiles: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add each airline's zero-based `segment` using k-means on its standardised features."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    points = profiles.withColumn("features", _standardise_features(profiles))
    return _fit_kmeans(points, num_segments).transform(points).drop("features")


def airline_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airlines into peer groups by flight count, mean distance and regional share."""
    return with_segment(airline_profiles(read_flights(spark, data_dir)))
