"""Tests for table storage. All edge-case strings and corrupt files are synthetic."""

import shutil
from collections import Counter
from dataclasses import replace
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from skytally.operators.snapshots import Snapshot
from skytally.schemas import (
    FLIGHT_COLUMNS,
    INT,
    LANDED_SCHEMAS,
    STRING,
    build_schema,
    build_snapshot_schema,
)
from skytally.sources.folders import get_shared_folder
from skytally.sources.landed import read_newest_flights, read_table
from skytally.sources.tables import FORMATS, SnapshotTable
from skytally.sources.versioned import KeyedTable, publish, read_published
from tests.builders import (
    BASE_DATE,
    at,
    to_multiset,
    list_data_files,
    day,
    flight,
    make_df,
    make_landed_df,
    listing,
    values,
)


@pytest.fixture
def store(spark, output):
    return SnapshotTable(spark, output, LANDED_SCHEMAS["flight"], "csv")


def replace_snapshots(table, *rows, snapshots=()):
    table.replace(make_landed_df(table.spark, "flight", list(rows)), snapshots)


def test_csv_layout(store):
    replace_snapshots(store, flight("007", origin_airport_name="Zürich | Nord"))
    (name,) = list_data_files(store.path)
    assert name.startswith("date=2024-02-29/hour=08/") and name.endswith(".csv")
    assert Path(store.path, name).read_text(encoding="utf-8").splitlines() == [
        "|".join(FLIGHT_COLUMNS),
        '007|Kestrel K20|ALP|Alpha Air|AAA|"Zürich | Nord"|BBB|Beeville|Europe|Europe|111.19',
    ]


def test_csv_round_trip_preserves_arbitrary_text(spark, store):
    rng = Random(1)

    def generate_text():
        return (
            "".join(rng.choices("a|\"\\\n\r \t#\0\ufeffé,'😀", k=rng.randrange(6)))
            or None
        )

    rows = [
        flight(None) | {name: generate_text() for name in FLIGHT_COLUMNS}
        for _ in range(2000)
    ]
    rows += [flight(None) | dict.fromkeys(FLIGHT_COLUMNS), flight("x" * 100_000)]
    rows += [flight(None) | {name: name for name in FLIGHT_COLUMNS}]
    replace_snapshots(store, *rows)
    assert to_multiset(store.read()) == to_multiset(
        make_landed_df(spark, "flight", rows)
    )


def test_single_column_csv_preserves_nulls(spark, output):
    table = SnapshotTable(spark, output, build_snapshot_schema(id=STRING), "csv")
    replace_snapshots(table, flight(None), flight("a"))
    assert to_multiset(table.read(), "id") == {(None,): 1, ("a",): 1}


def test_csv_header_mismatch_raises(spark, output):
    original_table = SnapshotTable(
        spark, output, build_snapshot_schema(id=STRING, airline_icao=STRING), "csv"
    )
    replace_snapshots(original_table, flight("a"))
    reordered_table = SnapshotTable(
        spark, output, build_snapshot_schema(airline_icao=STRING, id=STRING), "csv"
    )
    with pytest.raises(Exception, match="header does not conform"):
        reordered_table.read().collect()


@pytest.mark.parametrize("format", FORMATS)
def test_replace_overwrites_only_target_snapshots(spark, output, format):
    table = SnapshotTable(spark, output, LANDED_SCHEMAS["flight"], format)
    replace_snapshots(
        table, flight("kept", hour=2), flight("old", hour=4), flight("emptied", hour=6)
    )
    unchanged_files = {name for name in list_data_files(output) if "hour=02" in name}
    for _ in range(2):
        replace_snapshots(
            table,
            flight("new", hour=4),
            snapshots=[Snapshot(BASE_DATE, hour) for hour in (4, 6, 8)],
        )
        assert values(table.read(), "id") == ["kept", "new"]
    assert unchanged_files <= list_data_files(output)
    assert table.newest() == Snapshot(BASE_DATE, 4)


def test_read_newest_does_not_scan_older_snapshots(store):
    replace_snapshots(store, flight("old", hour=22), flight("new", date=day(1), hour=2))
    Path(store.path, "date=2024-02-29/hour=22/damaged.csv").write_text(
        "not|a\nsnapshot"
    )
    Path(store.path, "date=2024-13-01/hour=00").mkdir(parents=True)
    assert values(store.read_newest(), "id") == ["new"]


def test_read_newest_flights_scans_only_latest_date_partition(spark, tmp_path):
    rows = [
        flight("old", hour=22),
        *(flight(f"at {h}", date=day(1), hour=h) for h in (2, 10)),
    ]
    history_path = tmp_path / "flight.parquet"
    make_landed_df(spark, "flight", rows).write.partitionBy("date", "hour").parquet(
        str(history_path)
    )
    (history_path / "date=2024-02-29/hour=22/damaged.parquet").write_text("not Parquet")
    assert values(read_newest_flights(spark, str(tmp_path)), "id") == ["at 10"]


def test_append_new_is_idempotent(spark, store):
    for ids in ("ab", "bc", "bc"):
        store.append_new(
            make_landed_df(spark, "flight", [flight(flight_id) for flight_id in ids]),
            ["id"],
        )
    assert values(store.read(), "id") == ["a", "b", "c"]


def test_append_does_not_commit_temp_files_from_aborted_write(spark, store, tmp_path):
    flights_df = make_landed_df(spark, "flight", [flight("a")])
    SnapshotTable(spark, str(tmp_path / "task"), store.schema, "csv").append(flights_df)
    shutil.copytree(
        tmp_path / "task", Path(store.path, "_temporary/0/task_1_0001_m_000000")
    )
    store.append_new(flights_df, ["id"])
    assert values(store.read(), "id") == ["a"]


def test_read_table_supports_json_lines(spark, tmp_path):
    feed_df = make_landed_df(
        spark, "flight_feed", [listing(1, "007", at(8, seconds=1)), listing(2, None)]
    )
    feed_df.write.json(str(tmp_path / "flight_feed.json"))
    assert to_multiset(read_table(spark, str(tmp_path), "flight_feed")) == to_multiset(
        feed_df
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert get_shared_folder(configured_spark) == "hdfs:///shared"


def test_failed_publish_preserves_previous_version(spark, output):
    assert read_published(spark, output) is None
    publish(spark.range(2), output)
    with pytest.raises(Exception, match="stopped"):
        publish(spark.range(9).filter(raise_error("stopped").isNull()), output)
    assert values(read_published(spark, output), "id") == [0, 1]
    publish(spark.range(1), output)
    assert values(read_published(spark, output), "id") == [0]


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, output):
        return KeyedTable(
            spark, output, build_schema(key=STRING, best=INT), "key", cohort_bytes=1
        )

    @staticmethod
    def merge(table, **entries):
        batch_df = make_df(table.spark, "key string, best int", list(entries.items()))
        table.merge(
            batch_df, lambda df: df.groupBy("key").agg(F.max("best").alias("best"))
        )

    def test_merge_rewrites_only_affected_cohorts(self, table):
        self.merge(table, a=1, b=1)
        self.merge(table, c=1, d=5)
        self.merge(table, c=2, d=2, e=2)
        self.merge(table)
        assert to_multiset(table.read()) == Counter(
            [("a", 1), ("b", 1), ("c", 2), ("d", 5), ("e", 2)]
        )
        assert table.superseded() == [f"{table.path}/version=2/cohort=2"]

    def test_small_merges_reuse_existing_cohort(self, table):
        self.merge(table, a=1)
        self.merge(table, b=1)
        large_cohort_table = replace(table, cohort_bytes=2**20)
        self.merge(large_cohort_table, c=1)
        self.merge(large_cohort_table, a=2, d=1)
        assert to_multiset(table.read()) == Counter(
            [("a", 2), ("b", 1), ("c", 1), ("d", 1)]
        )
        assert {name.split("/")[1] for name in list_data_files(table.path)} == {
            "cohort=1",
            "cohort=2",
        }

    def test_large_batch_is_partitioned_by_recency(self, spark, table):
        table = replace(table, cohort_bytes=2400, recency="best")
        self.merge(table, **{f"k{i}": i for i in range(1000)})
        self.merge(table, k960=2000, k999=2000, new=0)
        assert spark.read.parquet(f"{table.path}/version=2").count() <= 130
        assert table.read().selectExpr("count(*)", "count_if(best = 2000)").first() == (
            1001,
            2,
        )

    def test_uncommitted_version_is_ignored(self, spark, table):
        self.merge(table, a=1, b=1)
        uncommitted_df = make_df(spark, "key string, best int", [("a", 99)])
        uncommitted_df.write.parquet(f"{table.path}/version=2/cohort=1")
        assert to_multiset(table.read()) == Counter([("a", 1), ("b", 1)])
        self.merge(table, a=2)
        assert to_multiset(table.read()) == Counter([("a", 2), ("b", 1)])
