"""Tests for upserts, compaction and retention with reruns, out-of-order batches and failures."""

from dataclasses import replace

import pytest

from skytally.maintenance.airports import upsert_airports
from skytally.maintenance.batches import merge_backlog
from skytally.maintenance.compaction import (
    CompactionError,
    compact,
    history_compaction,
    verify_compaction,
)
from skytally.maintenance.details import get_current_details_table, upsert_details
from skytally.maintenance.register import (
    read_register,
    get_register_table,
    upsert_register,
)
from skytally.maintenance.repair import repair_flights, repair_store
from skytally.maintenance.retention import purge
from skytally.plans.config import EtlConfig
from skytally.plans.indicators import compute_indicators, get_indicator_table
from skytally.schemas import COMPACTED_SCHEMA, COMPUTED_COLUMNS, DISTANCE
from skytally.sources.tables import SnapshotTable
from skytally.sources.versioned import current_version_folder
from skytally.statements import statement
from tests.builders import (
    AIRPORTS,
    airport,
    airport_lookup,
    answer,
    at,
    to_multiset,
    list_data_files,
    day,
    flight,
    make_landed_df,
    leg,
    values,
)
from tests.comparison import assert_matches_sql
from tests.odd_tables import generate_edge_case_tables


@pytest.mark.parametrize("cohort_bytes", [1, 2**30])
def test_details_upsert_is_invariant_to_batching_and_replays(
    spark, odd_dir, output, cohort_bytes
):
    table = replace(get_current_details_table(spark, output), cohort_bytes=cohort_bytes)
    responses = generate_edge_case_tables()["flight_details"]
    for batch in (responses[:20], responses[20:60], responses[:20], responses[60:]):
        upsert_details(table, make_landed_df(spark, "flight_details", batch))
    assert_matches_sql(table.read(), statement("details_upsert"), odd_dir)


def test_register_upsert_is_invariant_to_batch_order_and_replays(
    spark, odd_dir, output
):
    flights = generate_edge_case_tables()["flight"]
    for dates in ([day(1)], [day(-4), day(0)], [day(1), day(0)], [day(-1)]):
        batch_df = make_landed_df(
            spark, "flight", [row for row in flights if row["date"] in dates]
        )
        upsert_register(get_register_table(spark, output), batch_df)
    register_df = read_register(get_register_table(spark, output))
    assert_matches_sql(register_df, statement("flight_register_upsert"), odd_dir)


def test_resumed_backlog_skips_completed_batches_but_merges_late_rows(spark, output):
    responses = [answer(i, "a", at(24 * i)) for i in range(3)]
    merged_batches = []

    def process_backlog(stop_at: int | None = None) -> None:
        def merge(batch_df):
            if len(merged_batches) == stop_at:
                raise RuntimeError("stopped")
            merged_batches.append(values(batch_df, "response_id"))

        merge_backlog(
            make_landed_df(spark, "flight_details", responses),
            merge,
            output,
            3,
            "fetched_at",
        )

    with pytest.raises(RuntimeError, match="stopped"):
        process_backlog(stop_at=2)
    process_backlog()
    responses.append(answer(9, "a", at(24, minutes=59)))
    process_backlog()
    assert merged_batches == [[0], [1], [2], [1, 9]]


def test_airport_upsert_ignores_replayed_and_stale_lookups(spark, output):
    def upsert(*lookups):
        batch_df = make_landed_df(spark, "airport_lookups", list(lookups))
        merged_df = upsert_airports(
            output, batch_df, make_landed_df(spark, "airports", AIRPORTS)
        )
        return {row.iata: (row.latitude, row.outcome) for row in merged_df.collect()}

    updates = [
        airport_lookup(2, "AAA", at(9), latitude=5.0),
        airport_lookup(3, "NEW", at(9)),
    ]
    assert upsert(*updates) == {
        "AAA": (5, "updated"),
        "BBB": (0, "unchanged"),
        "NEW": (0, "inserted"),
    }
    unchanged = {
        "AAA": (5, "unchanged"),
        "BBB": (0, "unchanged"),
        "NEW": (0, "unchanged"),
    }
    assert upsert(*updates) == unchanged
    assert upsert(airport_lookup(9, "AAA", at(1), latitude=7.0)) == unchanged


def test_compaction_is_idempotent(spark, odd_dir, output):
    history_compaction(spark, odd_dir, output)
    rerun_df = history_compaction(spark, odd_dir, output)
    assert_matches_sql(rerun_df, statement("history_compaction"), odd_dir)


def test_verify_compaction_detects_missing_row(spark, output):
    table = SnapshotTable(spark, output, COMPACTED_SCHEMA)
    compact(
        make_landed_df(spark, "flight", [flight("a", "12.5"), flight("a", "12.50")]),
        table,
    )
    assert values(table.read(), "copies") == [2]
    with pytest.raises(CompactionError):
        verify_compaction(make_landed_df(spark, "flight", [flight("a")] * 3), table)


def test_purge_supports_indicator_tables_and_preserves_source(spark, tmp_path, output):
    flights_df = make_landed_df(
        spark, "flight", [flight(f" {d}", date=day(d)) for d in (0, 1, 3, 4)]
    )
    table = get_indicator_table(spark, str(tmp_path), "longest_flight")
    table.replace(compute_indicators(flights_df)["longest_flight"])
    files_before = list_data_files(table.path)

    retained_table = purge(table, output)
    assert values(retained_table.read(), "id") == [" 3", " 4"]
    assert to_multiset(purge(retained_table, output).read()) == to_multiset(
        retained_table.read()
    )
    as_of_table = purge(table, output, days=2, as_of=day(1))
    assert values(as_of_table.read(), "id") == [" 0", " 1"]
    assert current_version_folder(spark, output) == as_of_table.path
    assert list_data_files(table.path) == files_before


def test_repair_flights_matches_hand_computed_values(spark):
    airports = [
        airport("AAA", longitude=1.0, timezone_name="Asia/Ayton"),
        airport("BBB", longitude=2.0, timezone_name="N/A"),
        airport("NUL", timezone_name="UTC"),
    ]
    cases = [
        (
            leg("sound", "AAA", "BBB", km="121.1", continent="Asia"),
            ("Asia", "Asia", "121.1", 0, 0),
        ),
        (
            leg("far", "AAA", "BBB", km="121.2", continent="N"),
            ("Asia", None, "111.19", 1, 1),
        ),
        (
            leg("unread", "BBB", "BBB", km="1,5", continent="N/A"),
            ("N/A", "N/A", "0.0", 0, 1),
        ),
        (
            leg("unplaced", "NUL", "BBB", km="1,5", continent=None),
            ("UTC", None, "1,5", 1, 0),
        ),
        (
            leg("unknown", "aaa", None, km=None, continent=None),
            (None, None, None, 0, 0),
        ),
    ]
    flights_df = make_landed_df(spark, "flight", [row for row, _ in cases])
    result_df = repair_flights(flights_df, make_landed_df(spark, "airports", airports))
    expected = {(row["id"], *repaired): 1 for row, repaired in cases}
    assert (
        to_multiset(
            result_df,
            "id",
            *COMPUTED_COLUMNS,
            "continent_repaired",
            "distance_repaired",
        )
        == expected
    )


def test_repair_recovers_from_failure_and_rewrites_only_invalid_snapshots(
    spark, output, monkeypatch
):
    config = EtlConfig.under(output)
    store = config.flights.open(spark)
    transform_dir = config.transform_output
    store.replace(
        make_landed_df(
            spark, "flight", [flight("sound", hour=2), flight("miles", "69.1")]
        )
    )
    valid_files = {name for name in list_data_files(store.path) if "hour=02" in name}
    airports_df = make_landed_df(
        spark, "airports", [airport("AAA", 1.0), airport("BBB", 2.0)]
    )
    original_replace = SnapshotTable.replace

    def fail_on_flights_write(table, *args):
        if table == store:
            raise RuntimeError("stopped")
        original_replace(table, *args)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(SnapshotTable, "replace", fail_on_flights_write)
        repair_store(store, airports_df, transform_dir)
    assert values(repair_store(store, airports_df, transform_dir), "id") == ["miles"]
    assert repair_store(store, airports_df, transform_dir).isEmpty()
    assert values(store.read(), DISTANCE) == ["111.19", "111.19"]
    assert values(
        get_indicator_table(spark, transform_dir, "longest_flight").read(), DISTANCE
    ) == [111.19]
    assert valid_files <= list_data_files(store.path)
