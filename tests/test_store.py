"""Integration tests for jobs that share a store across multiple polls. All flight data is synthetic."""

import datetime as dt
from collections import Counter

import pytest

from skytally.cli import main
from skytally.maintenance.airports import airport_upsert
from skytally.maintenance.compaction import history_compaction
from skytally.maintenance.details import details_upsert
from skytally.maintenance.retention import retention_purge
from skytally.plans import extract
from skytally.plans.config import EtlConfig
from skytally.plans.extract import (
    DATES_PER_BATCH,
    extract_job,
    get_extracted_polls,
    run_extract,
)
from skytally.plans.metastore import register_table
from skytally.plans.transform import transform_job
from skytally.reports.dashboard import daily_digest, dashboard_indicator_trends
from skytally.sources.landed import read_flights
from skytally.streaming.extract import stream_extract
from tests.builders import (
    AIRPORTS,
    BASE_DATE,
    airport_lookup,
    answer,
    at,
    to_multiset,
    list_data_files,
    day,
    flight,
    make_df,
    json_line,
    write_landed_tables,
    listing,
    polls,
    values,
)


def poll(directory, *hours: int) -> str:
    """Write landed data for a poll at each given hour: one flight, with ID `h<hour>`, and its details."""
    feed = [listing(hour, f"h{hour}", at(hour)) for hour in hours]
    details = [answer(hour, f"h{hour}", at(hour)) for hour in hours]
    return write_landed_tables(directory, flight_feed=feed, flight_details=details)


@pytest.fixture
def data_dir(tmp_path):
    return write_landed_tables(
        tmp_path / "data", airports=AIRPORTS, airport_lookups=[], details_json_lines=[]
    )


def test_single_poll_extract_preserves_other_polls_and_indicators(
    spark, data_dir, output
):
    main(["extract", "--data", poll(data_dir, 2, 4), "--store", output])
    main(["refresh", "--store", output])
    files_before = list_data_files(output)
    range_args = ["--first", "2024-02-29T06", "--last", "2024-02-29T06"]
    main(["extract", "--data", poll(data_dir, 6, 7), "--store", output, *range_args])
    main(["refresh", "--store", output])
    added_files = list_data_files(output) - files_before
    assert files_before <= list_data_files(output)
    assert len(added_files) == 6 and all("hour=06" in name for name in added_files)


def test_interrupted_backlog_extract_preserves_completed_dates(
    spark, output, monkeypatch
):
    day_offsets = range(DATES_PER_BATCH + 2)
    feed = [
        listing(offset, f"d{offset}", at(8) + dt.timedelta(offset))
        for offset in day_offsets
    ]
    backlog = polls(
        spark, feed, [answer(offset, f"d{offset}") for offset in day_offsets[1:-1]]
    )
    table = EtlConfig.under(output).flights
    original_store_polls = extract.store_polls

    def fail_after_first_batch(*args):
        if get_extracted_polls(spark, table):
            raise InterruptedError
        return original_store_polls(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(extract, "store_polls", fail_after_first_batch)
        run_extract(backlog, table)
    assert len(get_extracted_polls(spark, table)) == DATES_PER_BATCH

    assert run_extract(backlog, table) == {"accepted": DATES_PER_BATCH, "no_details": 2}
    assert values(table.open(spark).read(), "id") == [
        f"d{offset}" for offset in day_offsets[1:-1]
    ]


def test_scheduled_extract_processes_only_new_polls(spark, data_dir, output, caplog):
    command = ["poll", "--data", poll(data_dir, 2), "--store", output]
    main(command)
    initial_files = list_data_files(output)
    main(command)
    assert list_data_files(output) == initial_files

    tied_response = json_line(1, "h4", at(4), destination="NEW")
    lines = [
        tied_response,
        json_line(2, "h2", destination="NEW"),
        {**json_line(3, "x"), "payload": "{"},
    ]
    lookups = [airport_lookup(1, "NEW", at(4), longitude=2.0)]
    write_landed_tables(
        poll(data_dir, 4), details_json_lines=lines, airport_lookups=lookups
    )
    main(command)
    stored_df = read_flights(spark, output).select("id", "destination_airport_iata")
    assert dict(stored_df.collect()) == {"h2": "BBB", "h4": "NEW"}
    assert initial_files <= list_data_files(output)
    assert "Skipped 1 broken answers" in caplog.text
    main([*command, "--polls", "2024-02-29T02"])
    assert values(read_flights(spark, output), "destination_airport_iata") == [
        "NEW",
        "NEW",
    ]


@pytest.mark.parametrize("target", ["", "/kept"], ids=["in place", "elsewhere"])
def test_store_remains_usable_after_purge(spark, data_dir, output, target):
    target = output + target
    for hours in ([0, 24, 48, 72], [96]):
        range_args = ["--first", f"{at(hours[0]):%Y-%m-%dT%H}"]
        main(
            [
                "extract",
                "--data",
                poll(data_dir, *hours),
                "--store",
                output,
                *range_args,
            ]
        )
        main(["purge", "--store", output, "--target", target])
    main(["transform", "--store", target])
    query = "SELECT id FROM flight UNION ALL SELECT id FROM longest_flight"
    main(["sql", query, "--store", target, "--save", f"{output}/found"])
    assert values(spark.read.parquet(f"{output}/found"), "id") == [
        "h48",
        "h72",
        "h96",
        "h96",
    ]
    assert values(read_flights(spark, target), "id") == ["h48", "h72", "h96"]


def test_dashboard_retains_previous_readings_after_purge(spark, tmp_path, output):
    rows = [
        flight(f"d{offset}", f"{offset + 1}", date=day(offset)) for offset in range(3)
    ]
    source_dir = write_landed_tables(tmp_path / "whole", flight=rows)
    purged_dir = str(tmp_path / "purged")
    trends_before = to_multiset(dashboard_indicator_trends(spark, source_dir, output))
    retention_purge(spark, source_dir, purged_dir, days=2)
    assert values(read_flights(spark, purged_dir), "id") == ["d1", "d2"]
    assert (
        to_multiset(dashboard_indicator_trends(spark, purged_dir, output))
        == trends_before
    )


def test_dashboard_reads_stored_indicators_without_scanning_flights(
    spark, data_dir, tmp_path
):
    store = tmp_path / "store"
    main(["extract", "--data", poll(data_dir, 2, 4), "--store", str(store)])
    main(["backfill", "--store", str(store)])
    for name in list_data_files(store / "flight"):
        # Corrupt the file so that any attempt to read it fails.
        (store / "flight" / name).write_text("spoiled\nrow\n")
    trends_df = dashboard_indicator_trends(spark, str(store)).filter(
        "indicator = 'longest_flight'"
    )
    assert to_multiset(trends_df, "label", "previous_label") == Counter(
        [("h2", None), ("h4", "h2")]
    )
    main(["dashboard", "--store", str(store)])
    assert values(spark.read.parquet(f"{store}/daily_digest"), "readings") == [2] * 5


def test_daily_digest_matches_hand_computed_values(spark):
    readings = [(2, "B", 9.0), (4, "A", 1.0), (6, "B", None), (8, "A", 2.0)]
    readings += [(hour, None, None) for hour in (10, 12, 14)]
    rows = [(BASE_DATE, "leader", None, *reading) for reading in readings]
    rows.append((BASE_DATE, "mean", "Asia", 0, None, 5.0))
    schema = "date date, indicator string, continent string, hour int, label string, value double"
    assert sorted(
        daily_digest(make_df(spark, schema, rows)).drop("date").collect()
    ) == [
        ("leader", None, 7, 1, 9, 4, "A", 2, 14, None, None),
        ("mean", "Asia", 1, 5, 5, 5, None, 0, 0, None, 5),
    ]


def test_extract_uses_upserted_airports_and_details(spark, tmp_path, output):
    previous_dir = write_landed_tables(
        tmp_path / "earlier",
        airports=AIRPORTS,
        airport_lookups=[airport_lookup(1, "NEW", at(1))],
        flight_details=[answer(1, "expired", destination_airport_iata="NEW")],
    )
    airport_upsert(spark, previous_dir, output)
    details_upsert(spark, previous_dir, output)
    current_dir = write_landed_tables(
        poll(tmp_path / "now", 8),
        airports=AIRPORTS,
        flight_feed=[listing(1, "expired")],
    )
    assert values(extract_job(spark, current_dir, output), "id") == ["expired", "h8"]


def test_transform_reads_streaming_extract_output(spark, data_dir, output):
    stream_extract(spark, poll(data_dir, 2, 4), output)
    assert values(transform_job(spark, output), "value") == [1, 1, 1, 111.19, 111.19]


def test_transform_weights_compacted_rows_by_duplicate_count(spark, tmp_path, output):
    rows = [flight("a", "10")] * 10_001 + [flight("b", "10012")]
    history_compaction(
        spark, write_landed_tables(tmp_path / "data", flight=rows), output
    )
    assert values(transform_job(spark, output), "value") == [2, 2, 2, 11, 10012]
    assert read_flights(spark, output).count() == len(rows)


def test_register_syncs_catalog_with_store(spark, data_dir, tmp_path):
    store_args = ["--store", str(tmp_path / "the store's folder")]

    def register_and_get_ids() -> list[str]:
        main(["register", *store_args, "--database", "followed"])
        return values(
            spark.newSession().sql("SELECT id FROM followed.flight WHERE hour < 9"),
            "id",
        )

    main(["extract", "--data", poll(data_dir, 8), *store_args])
    assert register_and_get_ids() == register_and_get_ids() == ["h8"]
    main(["extract", "--data", poll(data_dir, 98), *store_args])
    assert register_and_get_ids() == ["h8", "h98"]
    main(["purge", *store_args])
    assert register_and_get_ids() == ["h98"]

    files_before = list_data_files(store_args[1])
    spark.sql("DROP TABLE followed.flight")
    assert list_data_files(store_args[1]) == files_before
    spark.sql("CREATE TABLE followed.flight (id INT) USING parquet")
    with pytest.raises(ValueError, match="another table"):
        register_table(
            EtlConfig.under(store_args[1]).flights.open(spark), "followed", "flight"
        )
