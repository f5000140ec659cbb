"""Test materialisation of intermediate results and the broadcast size limit."""

from pyspark.sql.functions import array_repeat, lit

from skytally.llm.runtime import interim_steps, keep, materialise_lookup
from skytally.sources.folders import exists
from tests.builders import values


def test_intermediate_files_are_deleted_and_persisted_results_remain(spark):
    with interim_steps(spark) as materialise:
        intermediate_df = materialise(spark.range(3))
        files = intermediate_df.inputFiles()
        persisted_df = keep(intermediate_df.filter("id > 0"))
    assert files and not any(exists(spark, path) for path in files)
    assert values(persisted_df, "id") == [1, 2]


def test_lookup_is_broadcast_only_if_rows_and_array_elements_fit_limit(
    spark, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for array_size, expect_broadcast in ((10, True), (1000, False)):
        lookup_df = spark.range(1000).withColumn(
            "items", array_repeat("id", array_size)
        )
        spark.range(5).join(materialise_lookup(lookup_df), "id", "left").explain()
        assert ("Broadcast" in capsys.readouterr().out) == expect_broadcast


def test_rows_with_null_arrays_count_towards_broadcast_limit(spark, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = spark.range(1_000_001).withColumn("items", lit(None).cast("array<int>"))
    spark.range(5).join(materialise_lookup(lookup_df), "id", "left").explain()
    assert "Broadcast" not in capsys.readouterr().out
