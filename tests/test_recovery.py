"""Test that jobs that write tables recover from lost shuffle output."""

import time

import pytest
from pyspark.sql.functions import udf

from skytally.maintenance.details import details_upsert
from skytally.plans.extract import extract_job
from skytally.plans.transform import indicator_backfill
from tests.outages import assert_survives_outages, losing_shuffles


def test_shuffle_loss_triggers_recomputation(spark):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda _: call_count.add(1), "int")
    shuffled_df = spark.range(6).select("id", counting_udf("id")).repartition(2, "id")
    assert shuffled_df.collect() == shuffled_df.collect()
    assert call_count.value == 6
    with losing_shuffles(spark):
        time.sleep(2)
    shuffled_df.collect()
    assert call_count.value == 12


@pytest.mark.parametrize("job", [extract_job, indicator_backfill, details_upsert])
def test_shuffle_loss_does_not_change_job_output(spark, small_dir, job):
    assert_survives_outages(spark, job, small_dir)
