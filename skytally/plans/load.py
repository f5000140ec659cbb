"""Load step: read the latest stored snapshot of each indicator."""

import logging
from collections.abc import Collection
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from skytally.operators.snapshots import Snapshot
from skytally.plans.indicators import INDICATORS, get_indicator_table
from skytally.session import run_concurrently

log = logging.getLogger(__name__)


def _load(
    spark: SparkSession, folder: str, name: str, snapshots: Collection[Snapshot] | None
) -> DataFrame | None:
    try:
        table = get_indicator_table(spark, folder, name)
        df = (
            table.read_newest()
            if snapshots is None
            else table.read_snapshots(snapshots)
        )
        # Parse every field eagerly, so a corrupt file fails here rather than downstream.
        df.write.format("noop").mode("append").save()
    except (FileNotFoundError, PySparkException, Py4JJavaError) as error:
        log.warning("Skipping indicator %s, which cannot be read: %s", name, error)
        return None
    return df


def run_load(
    spark: SparkSession, folder: str, snapshots: Collection[Snapshot] | None = None
) -> dict[str, DataFrame]:
    """Load each indicator's own latest snapshot, or only the given `snapshots`.

    Results include `date` and `hour`, so stale indicators can be identified. Missing or unreadable
    indicators are logged and skipped without affecting the others.
    """
    tasks = [partial(_load, spark, folder, name, snapshots) for name in INDICATORS]
    results = run_concurrently(spark, tasks)
    return {name: df for name, df in zip(INDICATORS, results) if df is not None}
