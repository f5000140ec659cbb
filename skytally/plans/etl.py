"""Extract, transform and load in one run."""

from pyspark.sql import DataFrame, SparkSession

from skytally.plans.config import EtlConfig
from skytally.plans.extract import run_extract
from skytally.plans.indicators import union_as_readings
from skytally.plans.load import run_load
from skytally.plans.transform import run_transform
from skytally.sources.folders import new_scratch_path
from skytally.sources.landed import ExtractInputs, get_landed_table, read_polls


def run_etl(
    polls: ExtractInputs,
    config: EtlConfig,
    limit: int | None = None,
    require_airline: bool = False,
) -> dict[str, DataFrame]:
    """Run extract, transform and load, and return the latest snapshot's indicators by name.

    The steps exchange data through stored tables, and each overwrites only its own snapshots.
    The run is therefore idempotent: a rerun after any interruption produces the same tables.
    """
    spark = polls.feed.sparkSession
    for table in config.tables:
        run_extract(polls, table, limit)
    latest_snapshots = run_transform(
        config.flights.open(spark), config.transform_output, require_airline
    )
    return run_load(spark, config.load_input, latest_snapshots)


def etl_run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run the ETL on the landed polls and return the five latest indicators as one readings table."""
    config = EtlConfig.under(output or new_scratch_path(spark, "etl"))
    return union_as_readings(run_etl(read_polls(spark, data_dir, output), config))


def latest_indicators(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run only transform and load on the stored history, and return the latest readings."""
    config = EtlConfig.under(output or new_scratch_path(spark, "etl"))
    run_transform(get_landed_table(spark, data_dir, "flight"), config.transform_output)
    return union_as_readings(run_load(spark, config.load_input))
