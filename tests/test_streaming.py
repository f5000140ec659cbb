"""The streams give the batch result however their input is cut, delayed, repeated or stopped."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from skytally.operators.snapshots import Snapshot
from skytally.plans.config import EtlConfig
from skytally.plans.indicators import get_indicator_table
from skytally.sources.landed import get_landed_table
from skytally.sources.tables import SnapshotTable
from skytally.sources.versioned import KeyedTable
from skytally.statements import statement
from skytally.streaming.activity import stream_airline_activity
from skytally.streaming.extract import ListingStore, stream_extract
from skytally.streaming.live_board import stream_live_flights
from skytally.streaming.matching import stream_details_match
from skytally.streaming.refresh import incremental_refresh, refresh_indicators
from skytally.streaming.runner import run_stream
from skytally.streaming.sessions import stream_flight_sessions
from tests.builders import (
    AIRPORTS,
    BASE_DATE,
    answer,
    at,
    backdate_files,
    to_multiset,
    list_data_files,
    flight,
    write_landed_tables,
    make_landed_df,
    listing,
    values,
)
from tests.comparison import assert_matches_sql
from tests.odd_tables import generate_edge_case_tables

STREAMED_TABLES = {
    incremental_refresh: ["flight"],
    stream_extract: ["flight_feed"],
    stream_live_flights: ["flight_feed"],
    stream_airline_activity: ["flight_feed"],
    stream_flight_sessions: ["flight_feed"],
    stream_details_match: ["flight_feed", "flight_details"],
}
TABLE_WRITES = [
    (SnapshotTable, "append"),
    (SnapshotTable, "replace"),
    (KeyedTable, "merge"),
]


def fail_after_first_write(patch):
    """Let the first table write go through, and fail the job from then on."""
    writes = count()

    def failing(write):
        def wrapper(*arguments):
            if next(writes) == 0:
                write(*arguments)
            raise RuntimeError("stopped")

        return wrapper

    for kind, name in TABLE_WRITES:
        patch.setattr(kind, name, failing(getattr(kind, name)))


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_shuffled_old_files_and_a_stop_change_nothing(
    spark, tmp_path, output, monkeypatch, job
):
    tables = generate_edge_case_tables()
    streamed = STREAMED_TABLES[job]
    data_dir = write_landed_tables(
        tmp_path, **{name: tables[name] for name in tables if name not in streamed}
    )

    def arrive(third):
        write_landed_tables(
            data_dir, **{name: tables[name][third::3] for name in streamed}
        )

    arrive(0)
    job(spark, data_dir, output)
    arrive(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        fail_after_first_write(patch)
        job(spark, data_dir, output)
    arrive(2)
    for name in streamed:
        backdate_files(f"{data_dir}/{name}.parquet")
    assert_matches_sql(job(spark, data_dir, output), statement(job.__name__), data_dir)

    settled = list_data_files(output)
    job(spark, data_dir, output)
    assert list_data_files(output) == settled


def test_micro_batches_can_be_limited_by_files(spark, tmp_path, output):
    for number in range(3):
        data_dir = write_landed_tables(tmp_path, flight_feed=[listing(number, "a")])
    sizes = []
    stream = get_landed_table(spark, data_dir, "flight_feed").stream(files_per_batch=2)
    run_stream(stream, lambda batch: sizes.append(batch.count()), output)
    assert sizes == [2, 1]


def test_refresh_follows_the_csv_store_and_leaves_other_snapshots_alone(spark, output):
    config = EtlConfig.under(output)
    store = config.flights.open(spark)
    longest = get_indicator_table(spark, config.transform_output, "longest_flight")

    def refresh():
        refresh_indicators(store, config.transform_output, f"{output}/checkpoint")
        return dict(longest.read().select("hour", "id").collect())

    store.replace(
        make_landed_df(
            spark, "flight", [flight("first", hour=hour) for hour in (2, 4, 6, 8)]
        )
    )
    assert refresh() == dict.fromkeys([2, 4, 6, 8], "first")
    untouched = {
        name for name in list_data_files(config.transform_output) if "hour=02" in name
    }

    store.append(make_landed_df(spark, "flight", [flight("late", "9000", hour=4)]))
    store.replace(
        make_landed_df(spark, "flight", [flight("rerun", "1", hour=6)]),
        [Snapshot(BASE_DATE, 8)],
    )
    backdate_files(store.path)
    assert refresh() == {2: "first", 4: "late", 6: "rerun"}
    assert untouched <= list_data_files(config.transform_output)


def test_a_redelivered_listing_is_quarantined_once(spark, tmp_path, output):
    write_landed_tables(tmp_path, flight_details=[answer(1, "a")], airports=AIRPORTS)
    for _ in range(2):
        data_dir = write_landed_tables(
            tmp_path, flight_feed=[listing(1, "a"), listing(2, "b"), listing(2, "b")]
        )
        assert values(stream_extract(spark, data_dir, output), "feed_seq") == [1]
    quarantine = ListingStore(spark, output).quarantine.read()
    assert to_multiset(quarantine, "feed_seq", "reason") == {(2, "no_details"): 1}


@pytest.mark.parametrize("job", [stream_extract, stream_airline_activity])
def test_a_micro_batch_does_not_read_earlier_answer_files_again(
    spark, tmp_path, output, job
):
    answers = [answer(1, "a"), answer(2, "b", at(-900), airline_icao="OLD")]
    write_landed_tables(tmp_path, flight_details=answers, airports=AIRPORTS)
    job(spark, write_landed_tables(tmp_path, flight_feed=[listing(1, "a")]), output)
    for path in (tmp_path / "flight_details.parquet").iterdir():
        # Deliberately corrupted for the test, so that reading it would fail.
        path.write_bytes(b"spoiled")
    write_landed_tables(tmp_path, flight_details=[answer(3, "c", airline_icao="NEW")])
    found = job(
        spark,
        write_landed_tables(tmp_path, flight_feed=[listing(2, "b"), listing(3, "c")]),
        output,
    )
    assert set(values(found, "airline_icao")) == {"ALP", "OLD", "NEW"}


def test_a_late_sighting_joins_two_sessions(spark, tmp_path, output):
    data_dir = write_landed_tables(
        tmp_path, flight_feed=[listing(1, "a", at(0)), listing(3, "a", at(6))]
    )
    assert values(stream_flight_sessions(spark, data_dir, output), "sightings") == [
        1,
        1,
    ]
    write_landed_tables(
        tmp_path,
        flight_feed=[listing(2, "a", at(3)), listing(4, "a", at(9, microseconds=1))],
    )
    assert values(stream_flight_sessions(spark, data_dir, output), "sightings") == [
        1,
        3,
    ]


def test_a_poll_of_only_unknown_flights_still_ends_the_others(spark, tmp_path, output):
    data_dir = write_landed_tables(
        tmp_path, flight_feed=[listing(1, "a", at(0)), listing(2, None, at(2))]
    )
    assert to_multiset(
        stream_live_flights(spark, data_dir, output), "id", "active"
    ) == {("a", False): 1}


def test_a_late_answer_from_the_next_hour_replaces_the_unanswered_row(
    spark, tmp_path, output
):
    data_dir = write_landed_tables(
        tmp_path, flight_feed=[listing(1, "a", at(minutes=-5))], flight_details=[]
    )
    assert values(stream_details_match(spark, data_dir, output), "response_id") == [
        None
    ]
    write_landed_tables(
        tmp_path,
        flight_details=[answer(7, "a", at(minutes=10)), answer(8, "a", at(minutes=11))],
    )
    assert values(stream_details_match(spark, data_dir, output), "response_id") == [7]
