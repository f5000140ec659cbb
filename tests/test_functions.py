"""Tests for column expressions. The malformed JSON and CSV inputs are synthetic."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform, unix_seconds

from skytally.functions.aggregates import mean_to_two_decimals
from skytally.functions.clock import snapshot_tick, tick_to_timestamp
from skytally.functions.delimited import split_record, unquote
from skytally.functions.geo import great_circle_km, is_valid_position, position
from skytally.functions.json import (
    json_string,
    parse_json_envelope,
    unwrap_json_envelope,
)
from skytally.functions.text import (
    extract_continent,
    extract_manufacturer,
    parse_plain_decimal,
    normalise_text,
)
from skytally.operators.snapshots import with_snapshot_columns
from tests.builders import BASE_DATE, at, day, make_df


def assert_maps(spark, expression, expected: dict):
    input_df = make_df(spark, "text string", [(text,) for text in expected])
    assert dict(input_df.select("text", expression).collect()) == expected


def test_parse_plain_decimal_accepts_only_unsigned_decimals(spark):
    invalid = [
        None,
        "",
        "N/A",
        "NaN",
        "-1.0",
        "+1",
        "812,4",
        "8 km",
        "1e3",
        ".5",
        "5.",
        "7\n",
    ]
    expected = {"12": 12.0, "012.50": 12.5, **dict.fromkeys(invalid)}
    assert_maps(spark, parse_plain_decimal("text"), expected)


def test_normalise_text_trims_only_ascii_whitespace_and_control_characters(spark):
    expected = {
        " a b\t\n": "a b",
        "\x00é\x1f": "é",
        "\u00a0a\u00a0": "\u00a0a\u00a0",
        "é": "é",
    }
    assert_maps(
        spark, normalise_text("text"), expected | dict.fromkeys([None, "", " \t"])
    )


def test_extract_continent_returns_timezone_area(spark):
    expected = {"America/Far/Away": "America", "UTC": "UTC", "n/a": "n"}
    assert_maps(
        spark, extract_continent("text"), expected | dict.fromkeys([None, "", "N/A"])
    )


def test_extract_manufacturer_returns_first_word(spark):
    expected = {
        "De Tern 8": "De",
        "Tern72": "Tern72",
        " Tern": "",
        "A\u00a0B": "A\u00a0B",
    }
    assert_maps(spark, extract_manufacturer("text"), expected | {None: None})


@pytest.mark.parametrize(
    ("start", "end", "km"),
    [
        ((12, 34), (12, 34), 0.0),
        ((0, 0), (0, 1), 111.19),
        ((0, 179.5), (0, -179.5), 111.19),
        ((0, 0), (90, 0), 10007.54),
        ((0, 0), (0, 180), 20015.09),
        ((12, -94), (-12, 86), 20015.09),
        ((0, 0), None, None),
    ],
)
def test_great_circle_distance_in_both_directions(spark, start, end, km):
    point_type = "struct<latitude: double, longitude: double>"
    endpoints_df = make_df(
        spark, f"a {point_type}, b {point_type}", [(start, end), (end, start)]
    )
    distances_df = endpoints_df.select(F.round(great_circle_km(col("a"), col("b")), 2))
    assert distances_df.collect() == [(km,), (km,)]


def test_valid_positions(spark):
    valid = [(0.0, 0.0), (90.0, -180.0), (-90.0, 180.0)]
    invalid = [(None, 0.0), (0.0, math.nan), (90.1, 0.0), (0.0, -180.1)]
    points_df = make_df(spark, "latitude double, longitude double", valid + invalid)
    assert points_df.filter(is_valid_position(position())).collect() == valid


def test_snapshot_columns_use_utc_regardless_of_session_timezone(spark):
    pre_epoch = dt.datetime(1969, 12, 31, 23, 59, 59, 500000, dt.timezone.utc)
    timestamps_df = make_df(
        spark, "seen timestamp", [(at(0),), (at(microseconds=-1),), (pre_epoch,)]
    )
    snapshots_df = with_snapshot_columns(timestamps_df, "seen")
    assert snapshots_df.select(
        "date", "hour", unix_seconds(tick_to_timestamp(snapshot_tick()))
    ).collect() == [
        (BASE_DATE, 0, at(0).timestamp()),
        (day(-1), 23, at(-1).timestamp()),
        (pre_epoch.date(), 23, -3600),
    ]


@pytest.mark.parametrize(
    ("numbers", "mean"),
    [
        ([0.01, 0.06], 0.04),
        ([1056.62, 1056.63, None], 1056.63),
        ([None], None),
        ([1e30, 0], 5e29),
    ],
)
def test_mean_rounds_half_up(spark, numbers, mean):
    input_df = make_df(spark, "km double", [(number,) for number in numbers])
    assert input_df.agg(mean_to_two_decimals("km")).first()[0] == mean


def test_json_parsing_requires_single_object_with_string_field(spark):
    valid = {' {"id" : "\\u00e9"}\n': "é", '{"id":""}': "", '{"id":"7","x":[{}]}': "7"}
    wrong_type = [
        '{"id":7}',
        '{"id":true}',
        '{"id":null}',
        '{"id":["a"]}',
        '{"ID":"a"}',
    ]
    trailing_data = [
        f'{{"id":"a"}}{suffix}' for suffix in ["x", "{}", "]", ",1", ',"0"]', "}"]
    ]
    malformed = [
        None,
        "",
        '{"id":"a"',
        "{'id':'a'}",
        '{"id":"a",}',
        '{"id":"a","n":NaN}',
        '["a"]',
    ]
    expected = valid | dict.fromkeys(wrong_type + trailing_data + malformed)
    input_df = make_df(spark, "text string", [(text,) for text in expected])
    parsed_df = input_df.withColumn("envelope", parse_json_envelope("text"))
    id_col = json_string(
        unwrap_json_envelope("envelope", "text", "struct<id: variant>")["id"]
    )
    assert dict(parsed_df.select("text", id_col).collect()) == expected


def test_split_record_enforces_strict_quoting(spark):
    expected = {
        "": [""],
        "a|| b |": ["a", "", " b ", ""],
        '"a|b"|""|c': ["a|b", "", "c"],
        r'"say \"hi\" \\"|x': ['say "hi" \\', "x"],
        r'a"b|c\|d': ['a"b', "c\\", "d"],
        '"' + r"a\"" * 50_000 + '"': ['a"' * 50_000],
        **dict.fromkeys(['"open|b', '"a"b|c', r'a|"b\"', '"a""b"']),
    }
    assert_maps(spark, transform(split_record("text"), unquote), expected)
