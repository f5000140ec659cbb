"""Test the physical plan properties that performance at scale depends on."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from skytally.maintenance.compaction import compact
from skytally.maintenance.repair import repair_store
from skytally.maintenance.retention import purge
from skytally.operators.dealing import preaggregate_hot_keys
from skytally.operators.joins import lookup
from skytally.operators.snapshots import Snapshot, between_hours
from skytally.plans.enrich import accepted, enrich_listings
from skytally.plans.extract import filter_polls, import_history
from skytally.plans.indicators import airline_with_most_flights, longest_flight
from skytally.reports.airlines import top_models_per_airline
from skytally.reports.traffic import compute_subtotals
from skytally.schemas import (
    COMPACTED_SCHEMA,
    DISTANCE,
    LANDED_SCHEMAS,
    STRING,
    build_snapshot_schema,
)
from skytally.sources.landed import read_polls
from skytally.sources.scratch import materialize_concurrently
from skytally.sources.tables import SnapshotTable, Table
from skytally.streaming.matching import join_responses_within_window
from skytally.streaming.runner import run_stream
from tests.builders import (
    BASE_DATE,
    airport,
    answer,
    at,
    to_multiset,
    list_data_files,
    flight,
    make_landed_df,
    polls,
)

LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}
NUM_ROWS = 240_000


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark, settings):
    """Return a DataFrame with one id in a third of its rows, and configure Spark to treat it as large."""
    settings(LARGE_SCALE_SETTINGS)
    sequence_df = spark.range(NUM_ROWS, numPartitions=8).toDF("feed_seq")
    return sequence_df.withColumn(
        "id", expr("IF(feed_seq % 3 = 0, 'hot', hex(feed_seq))")
    )


def largest_task_share(df) -> float:
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
    )
    assert len(partition_ids) == NUM_ROWS
    return partition_ids.value_counts(normalize=True).max()


def make_flights_df(ids_df):
    """Build one flight per input `id`, all in the same snapshot and identical in every other column."""
    constant_columns = {
        name: lit(value) for name, value in flight(None).items() if name != "id"
    }
    return ids_df.select(col("id").cast("string")).withColumns(constant_columns)


@pytest.fixture
def history(spark, settings, tmp_path):
    """Write one snapshot as four files, read by four tasks. A shuffle would merge them into one partition."""
    settings(
        {"spark.sql.shuffle.partitions": "1", "spark.sql.files.openCostInBytes": "128m"}
    )
    table = SnapshotTable(spark, str(tmp_path / "history"), LANDED_SCHEMAS["flight"])
    flights_df = make_flights_df(spark.range(80_000, numPartitions=4)).drop(
        "date", "hour"
    )
    flights_df.write.parquet(f"{table.path}/date={BASE_DATE}/hour=08")
    return table


def test_indicator_pushes_down_snapshot_filter_and_prunes_columns(
    spark, small_dir, plan_of
):
    plan = plan_of(airline_with_most_flights(spark, small_dir))
    assert re.search(r"PushedFilters: .*\(date,\d{4}-.*EqualTo\(hour,", plan)
    assert (
        "struct<id:string,airline_icao:string,airline_name:string,date:date,hour:int>"
        in plan
    )


def test_required_column_filters_are_pushed_down(spark, small_dir, plan_of):
    plan = plan_of(top_models_per_airline(spark, small_dir))
    assert re.search(r"PushedFilters: .*Not\(In\(aircraft_model", plan)


def test_poll_range_filter_is_pushed_down_to_feed_scan(spark, small_dir, plan_of):
    snapshot = Snapshot(BASE_DATE, 8)
    filtered_polls = filter_polls(
        read_polls(spark, small_dir), between_hours("observed_at", snapshot, snapshot)
    )
    pushdown_pattern = (
        r"PushedFilters: .*GreaterThanOrEqual\(observed_at.*LessThan\(observed_at"
    )
    assert re.search(pushdown_pattern, plan_of(enrich_listings(filtered_polls)))


def test_top_n_applies_partial_limit_before_shuffle(spark, small_dir, plan_of):
    assert "row_number(), 1, Partial" in plan_of(longest_flight(spark, small_dir))
    capped_df = accepted(enrich_listings(read_polls(spark, small_dir)), 100)
    assert "row_number(), 100, Partial" in plan_of(capped_df)


def test_airports_are_broadcast_only_below_threshold(
    spark, small_dir, plan_of, settings
):
    assert "BroadcastHashJoin" in plan_of(enrich_listings(read_polls(spark, small_dir)))
    settings(LARGE_SCALE_SETTINGS)
    assert "Broadcast" not in plan_of(enrich_listings(read_polls(spark, small_dir)))


def test_lookup_on_aggregate_avoids_skew_unlike_plain_join(skewed):
    counts_df = skewed.groupBy("id").count()
    assert largest_task_share(skewed.join(counts_df, "id", "left")) > 1 / 3
    assert largest_task_share(lookup(skewed, counts_df, ["id"])) < 0.1


def test_extract_distributes_hot_key_across_partitions(spark, skewed):
    feed_df = skewed.withColumn("observed_at", lit(at(8)))
    inputs = polls(spark, [], [answer(1, "hot"), answer(2, "1")])._replace(feed=feed_df)
    assert (
        largest_task_share(enrich_listings(inputs).select("feed_seq", "verdict")) < 0.1
    )


def test_response_join_salts_hot_key(spark, skewed, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    responses_df = make_landed_df(
        spark, "flight_details", [answer(1, "hot"), answer(2, "hot", at(9))]
    )
    joined_df = join_responses_within_window(
        skewed.withColumn("observed_at", lit(at(8))), responses_df
    )
    assert largest_task_share(joined_df) < 0.1
    assert dict(joined_df.groupBy("response_id").count().collect())[1] == NUM_ROWS // 3


def test_response_join_avoids_skew_with_few_listings_and_many_responses(
    spark, settings
):
    settings({"spark.sql.shuffle.partitions": "32"})
    constant_columns = {
        "id": lit("hot"),
        "observed_at": lit(at(8)),
        "airline_icao": lit("ALP"),
    }
    listings_df = (
        spark.range(200)
        .toDF("feed_seq")
        .withColumns(constant_columns)
        .drop("airline_icao")
    )
    responses_df = (
        spark.range(NUM_ROWS // 200).toDF("response_id").withColumns(constant_columns)
    )
    materialized_dfs = materialize_concurrently(
        listings_df, responses_df.withColumnRenamed("observed_at", "fetched_at")
    )
    assert largest_task_share(join_responses_within_window(*materialized_dfs)) < 0.15


def test_large_snapshot_is_written_by_multiple_tasks(spark, skewed, output):
    table = SnapshotTable(spark, output, build_snapshot_schema(id=STRING), "csv")
    table.replace(skewed.withColumns({"date": lit(BASE_DATE), "hour": lit(8)}))
    assert len(list_data_files(output)) >= 4
    assert table.read().count() == NUM_ROWS


def test_lookup_avoids_skew_in_micro_batch(spark, skewed, tmp_path, output):
    def process_batch(batch_df):
        task_shares.append(
            largest_task_share(lookup(batch_df, batch_df.groupBy("id").count(), ["id"]))
        )

    task_shares = []
    skewed.write.parquet(output)
    run_stream(
        Table(spark, output, skewed.schema).stream(),
        process_batch,
        str(tmp_path / "checkpoint"),
    )
    assert len(task_shares) == 1 and task_shares[0] < 0.1


def test_compaction_bounds_task_size_regardless_of_input_and_shuffle_partitions(
    spark, settings, output
):
    settings({"spark.sql.shuffle.partitions": "1"})
    flights_df = make_flights_df(spark.range(600_000, numPartitions=1))
    compact(flights_df, SnapshotTable(spark, output, COMPACTED_SCHEMA))
    rows_per_file = [
        pq.read_metadata(f"{output}/{name}").num_rows
        for name in list_data_files(output)
    ]
    assert sum(rows_per_file) == 600_000 and max(rows_per_file) < 300_000


def test_hot_key_duplicates_are_preaggregated_before_repartitioning(
    spark, skewed, output
):
    preaggregated_df = preaggregate_hot_keys(
        skewed.select("id", lit(1).alias("copies")), "id", ["copies"]
    )
    table = SnapshotTable(spark, output, COMPACTED_SCHEMA)
    compact(make_flights_df(skewed), table)
    for df in (preaggregated_df, table.read()):
        assert to_multiset(df.groupBy("copies").count()) == {
            (NUM_ROWS // 3, 1): 1,
            (1, 2 * NUM_ROWS // 3): 1,
        }


def test_subtotals_do_not_use_flight_id_as_aggregation_key(spark, plan_of):
    plan = plan_of(
        compute_subtotals(make_landed_df(spark, "flight", [flight("a"), flight("b")]))
    )
    grouping_keys = re.findall(r"Aggregate\(keys?=\[(.*?)\]", plan)
    assert grouping_keys and not re.search(r"\bid#", " ".join(grouping_keys))


@pytest.mark.parametrize("hot_id", ["hot", "N/A"])
def test_subtotals_count_hot_id_once_and_exclude_unknown_id(skewed, hot_id):
    flights_df = make_flights_df(skewed.replace("hot", hot_id))
    unknown_continent_df = flights_df.withColumn("origin_airport_continent", lit("N/A"))
    result_df = compute_subtotals(flights_df.union(unknown_continent_df)).withColumn(
        "km", F.round("average_km", 6)
    )
    distinct_count = 2 * NUM_ROWS // 3 + (hot_id == "hot")
    assert to_multiset(result_df, "depth", "flights_number", "row_count", "km") == {
        **{(depth, distinct_count, 2 * NUM_ROWS, 111.19): 1 for depth in (0, 1)},
        **{(depth, distinct_count, NUM_ROWS, 111.19): 2 for depth in (2, 3)},
    }


def test_purge_copies_rows_without_shuffle(history, output):
    assert purge(history, output).read().count() == history.read().count()
    assert len(list_data_files(output)) == 4


def test_copy_consolidates_snapshots_spread_across_partitions(spark, output):
    ids_df = spark.range(240, numPartitions=8)
    flights_df = make_flights_df(ids_df).withColumn("hour", col("id").cast("int") % 3)
    table = SnapshotTable(spark, output, LANDED_SCHEMAS["flight"], "csv")
    table.copy_in(flights_df)
    assert len(list_data_files(output)) == 3
    assert to_multiset(table.read(), "id", "hour") == to_multiset(
        flights_df, "id", "hour"
    )


def test_copy_writes_interleaved_snapshots_without_shuffle_and_preserves_session_conf(
    spark, output
):
    ids_df = spark.range(240, numPartitions=1)
    flights_df = make_flights_df(ids_df).withColumn("hour", col("id").cast("int") % 3)
    table = SnapshotTable(spark, output, LANDED_SCHEMAS["flight"], "csv")
    conf_before = spark.conf.getAll
    assert not table.for_copy_of(flights_df).shuffled
    table.copy_in(flights_df)
    table.copy_in(flights_df)
    assert len(list_data_files(output)) == 3 and spark.conf.getAll == conf_before
    assert to_multiset(table.read(), "id", "hour") == to_multiset(
        flights_df, "id", "hour"
    )


def test_history_is_imported_without_shuffle(spark, history, output):
    store = SnapshotTable(spark, output, LANDED_SCHEMAS["flight"], "csv")
    import_history(history.read(), store)
    assert store.read().count() == history.read().count()
    assert len(list_data_files(output)) == 4


def test_repaired_snapshots_are_written_without_shuffle(spark, history, output):
    row_count = history.read().count()
    airports_df = make_landed_df(
        spark, "airports", [airport("AAA", 1.0), airport("BBB", 3.0)]
    )
    repair_store(history, airports_df, output)
    assert to_multiset(history.read().groupBy(DISTANCE).count()) == {
        ("222.39", row_count): 1
    }
    assert len(list_data_files(history.path)) == 4
