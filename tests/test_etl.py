"""Tests for the extract, transform and load steps, using hand-written synthetic flights."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import ParseException
from pyspark.sql.functions import raise_error

from skytally.plans.config import EtlConfig, ExtractTableConfig, read_config
from skytally.plans.enrich import accepted, enrich_listings
from skytally.plans.etl import run_etl
from skytally.plans.extract import (
    extract_into_history,
    get_quarantine_table,
    run_extract,
)
from skytally.plans.indicators import INDICATORS, union_as_readings, compute_indicators
from skytally.plans.load import run_load
from skytally.plans.transform import read_indicators, run_backfill, run_transform
from skytally.plans.views import adhoc_sql
from skytally.schemas import DISTANCE
from skytally.sources.landed import read_polls
from skytally.statements import statement
from tests.builders import (
    BASE_DATE,
    answer,
    at,
    to_multiset,
    flight,
    make_landed_df,
    listing,
    polls,
    values,
)
from tests.comparison import assert_matches_sql
from tests.odd_tables import generate_edge_case_tables

BRAVO = {
    "airline_icao": "BRV",
    "airline_name": "Bravo Air",
    "aircraft_model": "Osprey 7",
}
NO_AIRLINE = {
    "airline_icao": "N/A",
    "airline_name": "N/A",
    "aircraft_model": "De Tern 8",
}
SNAPSHOT_ROWS = [
    flight("f1", "999.5"),
    flight("f2", "350.0"),
    flight("f3", "15000.0", destination_airport_continent="Asia"),
    *[flight("f4", "1250.0", **BRAVO)] * 3,
    flight("f5", "1240.25", **BRAVO),
    flight("f6", "N/A", "Asia", **NO_AIRLINE),
    flight("f7", "80.0", "N/A", **NO_AIRLINE),
]


@pytest.fixture
def config(output):
    return EtlConfig.under(output)


@pytest.fixture
def store(spark, config):
    return config.flights.open(spark)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("airline_with_most_flights", [("ALP", "Alpha Air", 3)]),
        (
            "airline_with_most_active_regional_flights_by_continent",
            [("Europe", "ALP", "Alpha Air", 2), ("Asia", None, None, 1)],
        ),
        (
            "longest_flight",
            [("f3", "Kestrel K20", "Alpha Air", "Ayton", "Beeville", 15000.0)],
        ),
        ("average_flight_length_by_continent", [("Europe", 1056.63), ("Asia", None)]),
        ("aircraft_manufacturer_with_most_active_flights", [("Kestrel", 3)]),
    ],
)
def test_indicator_returns_expected_rows(spark, name, expected):
    indicator_df = compute_indicators(
        make_landed_df(spark, "flight", SNAPSHOT_ROWS).repartition(3)
    )[name]
    assert to_multiset(indicator_df) == Counter(
        (*row, BASE_DATE, 8) for row in expected
    )


def test_indicators_ignore_row_order_partitioning_and_duplicates(spark):
    rows = generate_edge_case_tables()["flight"]
    baseline_df = make_landed_df(spark, "flight", rows).coalesce(1)
    perturbed_df = make_landed_df(spark, "flight", rows[::-1] * 2).repartition(7)
    expected_df, actual_df = (
        union_as_readings(compute_indicators(df)) for df in (baseline_df, perturbed_df)
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)


def test_every_feed_row_is_either_stored_or_quarantined(spark, odd_dir, config, store):
    inputs = read_polls(spark, odd_dir)
    verdict_counts = run_extract(inputs, config.flights)
    quarantined_count = (
        get_quarantine_table(spark, config.flights.quarantine_path).read().count()
    )
    assert store.read().count() == verdict_counts["accepted"]
    assert (
        verdict_counts["accepted"] + quarantined_count
        == verdict_counts.total()
        == inputs.feed.count()
    )


def test_each_listing_gets_first_matching_verdict(spark):
    cases = {
        "fine": ({}, "accepted"),
        "blank": ({"aircraft_model": None, "airline_name": ""}, "accepted"),
        "no zone area": ({"origin_airport_timezone_name": "N/A"}, "accepted"),
        "marked": ({"airline_name": "N/A", "origin_airport_iata": "ZZZ"}, "sentinel"),
        "lower case": ({"destination_airport_iata": "bbb"}, "unknown_airport"),
        "no zone": ({"destination_airport_timezone_name": None}, "null_timezone"),
    }
    feed = [
        listing(feed_seq, flight_id)
        for feed_seq, flight_id in enumerate([*cases, "unanswered", None])
    ]
    details = [
        answer(n, flight_id, **overrides)
        for n, (flight_id, (overrides, _)) in enumerate(cases.items())
    ]
    details += [answer(98, "fine", at(7), airline_name="N/A"), answer(99, None)]
    verdicts = dict(
        enrich_listings(polls(spark, feed, details)).select("id", "verdict").collect()
    )
    expected = {flight_id: verdict for flight_id, (_, verdict) in cases.items()}
    assert verdicts == expected | {"unanswered": "no_details", None: "no_details"}


@pytest.mark.parametrize("limit", [None, 0, -1, 2, 1200])
def test_limit_applies_to_accepted_listings_per_poll_in_feed_order(spark, limit):
    feed = [
        listing(n * 9000, "bad" if n % 3 == 1 else "good")
        for n in reversed(range(2100))
    ]
    enriched_df = enrich_listings(
        polls(spark, [*feed, listing(-1, "good", at(10))], [answer(1, "good")])
    )
    valid_seqs = [n * 9000 for n in range(2100) if n % 3 != 1]
    expected = valid_seqs[:limit] if limit and limit > 0 else valid_seqs
    assert values(accepted(enriched_df, limit), "feed_seq") == [-1, *expected]


def test_extract_resolves_columns_by_name_and_ignores_sentinels_in_unselected_columns(
    spark, output
):
    table_config = ExtractTableConfig(
        output, [DISTANCE, "altitude", "origin_airport_continent", "id"]
    )
    run_extract(
        polls(spark, [listing(1, "a")], [answer(1, "a", airline_name="N/A")]),
        table_config,
    )
    assert table_config.open(spark).read().collect() == [
        ("111.19", "30000", "Europe", "a", BASE_DATE, 8)
    ]


def test_numbers_are_stored_as_plain_decimals_and_timestamps_in_utc(spark, output):
    latitude_strings = [
        "0.0005",
        "-0.0000000125",
        "350.0",
        "10000000.0",
        "123456789.25",
        "0.0",
        "NaN",
        None,
    ]
    feed = [listing(1, "a", latitude=text and float(text)) for text in latitude_strings]
    table_config = ExtractTableConfig(output, ["latitude", "observed_at"])
    run_extract(polls(spark, feed, [answer(1, "a")]), table_config)
    expected = Counter((text, "2024-02-29 08:00:00Z") for text in latitude_strings)
    assert (
        to_multiset(table_config.open(spark).read(), *table_config.columns) == expected
    )


def test_second_run_returns_only_its_own_snapshot(spark, config):
    details = [
        answer(1, "a"),
        answer(2, "b", destination_airport_timezone_name="Asia/Beeville"),
    ]
    run_etl(polls(spark, [listing(1, "a", at(2))], details), config)
    readings_df = union_as_readings(
        run_etl(polls(spark, [listing(2, "b", at(4))], details), config)
    )
    assert values(readings_df, "hour") == [4, 4, 4]


@pytest.mark.parametrize("columns", [[], ["id", "id"], ["id", "wingspan"]])
def test_invalid_column_list_is_rejected(columns):
    with pytest.raises(ValueError, match="column"):
        ExtractTableConfig("anywhere", columns)


def test_relative_config_paths_resolve_against_root():
    settings = {
        "extract": [
            {"table_name": "flight", "columns": ["id"], "output_path": "polls/"}
        ],
        "transform": {"input_path": "polls", "output_path": "s3a://bucket/kpi/"},
        "load": {"input_path": "/mirror/kpi"},
    }
    config = EtlConfig.from_settings(settings, "hdfs:///lake")
    assert config.flights == ExtractTableConfig("hdfs:///lake/polls", ["id"])
    assert (config.transform_output, config.load_input) == (
        "s3a://bucket/kpi",
        "/mirror/kpi",
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("", "is not valid"),
        ('{"extract": []}', "lacks the setting 'transform'"),
        ('{"extract": [{"output_path": "x", "colums": ["id"]}]}', "colums"),
    ],
)
def test_invalid_config_file_raises_descriptive_error(spark, tmp_path, text, complaint):
    config_path = tmp_path / "config.json"
    config_path.write_text(text)
    with pytest.raises(ValueError, match=complaint):
        read_config(spark, str(config_path), "root")


def test_rerun_overwrites_its_partitions_even_if_no_rows_are_accepted(
    spark, config, store
):
    feed = [listing(1, "a", at(2)), listing(2, "b", at(4)), listing(3, "c", at(6))]
    run_extract(polls(spark, feed, [answer(1, "a"), answer(2, "b")]), config.flights)
    verdict_counts = run_extract(
        polls(spark, feed[1:], [answer(3, "c")]), config.flights
    )
    assert verdict_counts == {"accepted": 1, "no_details": 1}
    assert values(store.read(), "id") == ["a", "c"]
    assert values(
        get_quarantine_table(spark, config.flights.quarantine_path).read(), "id"
    ) == ["b"]


def test_history_merge_is_idempotent(spark, odd_dir, output):
    extract_into_history(spark, odd_dir, output)
    rerun_df = extract_into_history(spark, odd_dir, output)
    assert_matches_sql(rerun_df, statement("extract_into_history"), odd_dir)


def test_transform_overwrites_its_snapshot_and_preserves_earlier_ones(
    spark, config, store
):
    for row in [
        flight("a", hour=2),
        flight("b"),
        flight("c", origin_airport_continent="Asia"),
    ]:
        store.replace(make_landed_df(spark, "flight", [row]))
        run_transform(store, config.transform_output)
    indicators = read_indicators(spark, config.transform_output)
    assert to_multiset(indicators["longest_flight"], "id", "hour") == Counter(
        [("a", 2), ("c", 8)]
    )
    assert values(indicators["average_flight_length_by_continent"], "hour") == [2]


def test_transform_can_exclude_flights_without_an_airline(spark, config, store):
    store.replace(
        make_landed_df(
            spark, "flight", [flight("a"), flight("b", "9000", **NO_AIRLINE)]
        )
    )
    run_transform(store, config.transform_output, require_airline=True)
    assert values(run_load(spark, config.load_input)["longest_flight"], "id") == ["a"]


def test_indicator_failure_aborts_run_and_rerun_recovers(spark, config, monkeypatch):
    inputs = polls(
        spark, [listing(1, "a"), listing(2, "b")], [answer(1, "a"), answer(2, "b")]
    )
    original_indicator = INDICATORS["longest_flight"]
    failing_indicator = replace(
        original_indicator,
        compute=lambda df: df.filter(raise_error("stopped").isNull()),
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setitem(INDICATORS, "longest_flight", failing_indicator)
        run_etl(inputs, config)
    readings_df = union_as_readings(run_etl(inputs, config))
    assert to_multiset(readings_df, "label", "value") == Counter(
        [("ALP", 2), ("ALP", 2), ("a", 111.19), (None, 111.19), ("Kestrel", 2)]
    )


def test_load_skips_corrupt_indicators_and_returns_the_rest(
    spark, config, store, caplog
):
    store.replace(
        make_landed_df(
            spark, "flight", [flight("a", hour=2), flight("b", continent=None)]
        )
    )
    run_backfill(store, config.transform_output)
    # Deliberately corrupted synthetic files: one with an invalid header, one with an invalid value.
    corrupt_csvs = {
        "longest_flight": "wrong|header\n1|2\n",
        "airline_with_most_flights": "airline_icao|airline_name|flights_number\nA|B|many\n",
    }
    for name, text in corrupt_csvs.items():
        Path(config.load_input, name, "date=2024-02-29/hour=08/extra.csv").write_text(
            text
        )

    indicators = run_load(spark, config.load_input)
    assert indicators.keys() == INDICATORS.keys() - corrupt_csvs.keys()
    assert all(f"Skipping indicator {name}," in caplog.text for name in corrupt_csvs)
    assert indicators["average_flight_length_by_continent"].collect() == [
        ("Europe", 111.19, BASE_DATE, 2)
    ]
    assert values(
        indicators["aircraft_manufacturer_with_most_active_flights"], "hour"
    ) == [8]


def test_load_returns_empty_when_indicator_directories_are_missing(spark, output):
    assert run_load(spark, output) == {}


def test_adhoc_sql_allows_queries_but_rejects_ddl_and_dml(spark, odd_dir):
    query = "SELECT DISTINCT hour FROM longest_flight WHERE hour > :after ORDER BY hour DESC;"
    assert adhoc_sql(spark, odd_dir, query, {"after": 7}).collect() == [(22,), (12,)]
    for command in [
        "DROP VIEW flight",
        "WITH t AS (SELECT 1) INSERT INTO flight SELECT * FROM t",
    ]:
        with pytest.raises(ParseException):
            adhoc_sql(spark, odd_dir, command)
