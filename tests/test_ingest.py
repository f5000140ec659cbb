"""Tests for incremental raw ingestion and quarantine replay. All API responses are synthetic."""

from collections import Counter

import pytest

from skytally.ingest.csv_files import csv_layout_merge, stored_csv_scan
from skytally.ingest.details_json import details_json_ingest
from skytally.ingest.replay import rejected_rows_replay, run_replay
from skytally.plans.config import EtlConfig
from skytally.plans.extract import extract_job, get_quarantine_table, run_extract
from skytally.statements import statement
from tests.builders import (
    AIRPORTS,
    answer,
    at,
    to_multiset,
    json_line,
    write_landed_tables,
    make_landed_df,
    listing,
    polls,
    values,
)
from tests.comparison import assert_matches_sql
from tests.odd_tables import generate_edge_case_tables


@pytest.mark.parametrize(
    ("load", "table"),
    [
        (details_json_ingest, "details_json_lines"),
        (stored_csv_scan, "flight_csv_lines"),
        (csv_layout_merge, "flight_csv_lines"),
    ],
)
def test_incremental_load_adds_only_new_lines(spark, tmp_path, output, load, table):
    lines = generate_edge_case_tables()[table]
    for batch in (lines[:50], lines[50:]):
        data_dir = write_landed_tables(tmp_path, **{table: batch})
        result_df = load(spark, data_dir, output)
    assert_matches_sql(result_df, statement(load.__name__), data_dir)


def test_invalid_responses_are_quarantined_with_payload(spark, tmp_path, output):
    payloads = ['{"id":"a"}', '{"id":"cut', '{"error":"busy"}']
    lines = [
        {"line_id": n, "landed_at": at(), "payload": payload}
        for n, payload in enumerate(payloads)
    ]
    details_json_ingest(
        spark, write_landed_tables(tmp_path, details_json_lines=lines), output
    )
    quarantined_df = spark.read.parquet(f"{output}/broken_answers").select(
        "payload", "status"
    )
    assert dict(quarantined_df.collect()) == {
        payloads[1]: "malformed",
        payloads[2]: "no_id",
    }


def test_replay_moves_recovered_listings_from_quarantine_to_store(
    spark, tmp_path, output
):
    flight_ids = ["stored", "marked", "late", "late", "lost", "silent"]
    data_dir = write_landed_tables(
        tmp_path,
        flight_feed=[
            listing(feed_seq, flight_id)
            for feed_seq, flight_id in enumerate(flight_ids)
        ],
        flight_details=[answer(1, "stored"), answer(2, "marked", airline_icao="N/A")],
        details_json_lines=[
            json_line(1, "late"),
            json_line(2, "lost", destination="ZZZ"),
        ],
        airports=AIRPORTS,
    )
    extract_job(spark, data_dir, output)
    table_config = EtlConfig.under(output).flights
    quarantine_table = get_quarantine_table(spark, table_config.quarantine_path)
    for _ in range(2):
        rejected_rows_replay(spark, data_dir, output)
        assert values(table_config.open(spark).read(), "id") == [
            "late",
            "late",
            "stored",
        ]
        assert to_multiset(quarantine_table.read(), "id", "reason") == Counter(
            [
                ("marked", "sentinel"),
                ("lost", "unknown_airport"),
                ("silent", "no_details"),
            ]
        )


@pytest.mark.parametrize("columns", [["id", "aircraft_model"], ["aircraft_model"]])
def test_replay_with_updated_responses_keeps_each_listing_exactly_once(
    spark, output, columns
):
    feed = [listing(1, "stored"), listing(2, "late"), listing(3, None)]
    inputs = polls(spark, feed, [answer(1, "stored", aircraft_model="Same")])
    table_config = EtlConfig.under(output, columns).flights
    lines = []
    run_extract(inputs, table_config)
    for model, expected_models, expected_quarantined_seqs in [
        ("Same", ["Same", "Same"], [3]),
        ("Other", ["Other", "Same"], [3]),
        ("N/A", ["Same"], [2, 3]),
    ]:
        lines.append(json_line(len(lines), "late", aircraft={"model": model}))
        run_replay(
            inputs, make_landed_df(spark, "details_json_lines", lines), table_config
        )
        assert (
            values(table_config.open(spark).read(), "aircraft_model") == expected_models
        )
        quarantined_df = get_quarantine_table(
            spark, table_config.quarantine_path
        ).read()
        assert values(quarantined_df, "feed_seq") == expected_quarantined_seqs
