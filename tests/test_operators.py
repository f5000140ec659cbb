"""Compare the skew-safe operators with brute-force results on synthetic data with a hot key."""

import math
from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col, expr, floor, lit, unix_seconds

from skytally.functions.geo import EARTH_RADIUS_KM
from skytally.operators.airports import with_nearest_airport
from skytally.operators.joins import (
    as_of,
    find_hot_keys,
    prefilter_by_batch_keys,
    skew_aware_lookup,
)
from skytally.operators.ranking import (
    exact_percentile,
    rank_histogram,
    with_running_sum,
)
from skytally.operators.runs import collapse_consecutive_runs
from skytally.operators.snapshots import (
    Snapshot,
    in_snapshots,
    get_latest_snapshot,
    filter_trailing_days,
)
from tests.builders import (
    BASE_DATE,
    airport,
    at,
    to_multiset,
    day,
    flight,
    make_df,
    make_landed_df,
    values,
)

KEYS = ["hot"] * 5 + ["a", "b", "c", None]
HOT_KEY_CASES = [[], ["hot"], [None], ["hot", "a", "absent", None]]


def test_find_hot_keys_includes_null(spark):
    key = expr("CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN CAST(id AS STRING) END")
    assert set(find_hot_keys(spark.range(300_000).select(key.alias("key")), "key")) == {
        "hot",
        None,
    }


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("hot", HOT_KEY_CASES)
def test_skew_aware_lookup_matches_plain_join(spark, hot, how):
    facts_df = make_df(
        spark, "key string, n int", [(key, n) for key in KEYS for n in (1, 1, 2)]
    )
    dim_df = make_df(
        spark, "key string, value int", [("hot", 1), ("b", 2), (None, 3), ("z", 4)]
    )
    assert to_multiset(
        skew_aware_lookup(facts_df, dim_df, "key", hot, how)
    ) == to_multiset(facts_df.join(dim_df, "key", how))


@pytest.mark.parametrize(
    ("batch_rows", "kept"), [(3, [0, 1, 2]), (2_000_000, [-1, 0, 1, 2, 3])]
)
def test_prefilter_applies_only_to_small_batches(spark, batch_rows, kept):
    assert (
        values(
            prefilter_by_batch_keys(spark.range(-1, 4), spark.range(batch_rows), "id"),
            "id",
        )
        == kept
    )


@pytest.mark.parametrize("hot", HOT_KEY_CASES)
def test_as_of_join_selects_latest_version_at_or_before_cutoff(spark, hot):
    rng = Random(1)

    def generate_events(count):
        times = [at(seconds=20 * rng.randrange(60)) for _ in range(count)]
        return [(rng.choice(KEYS), time, seq) for seq, time in enumerate(times)]

    def get_latest_version(key, cutoff):
        candidates = [
            row for row in versions if key and row[0] == key and row[1] <= cutoff
        ]
        return max(candidates)[2] if candidates else None

    facts = generate_events(200)
    versions = generate_events(50) * 2
    joined_df = as_of(
        make_df(spark, "key string, asked timestamp, fact int", facts),
        make_df(spark, "key string, since timestamp, number int", versions),
        "key",
        col("asked"),
        ["since", "number"],
        hot,
    )
    expected = [(fact, get_latest_version(key, cutoff)) for key, cutoff, fact in facts]
    assert to_multiset(joined_df, "fact", "number") == Counter(expected)


@pytest.mark.parametrize("change_rate", [0.02, 0.9])
def test_consecutive_runs_are_merged_across_time_buckets(spark, change_rate):
    rng, rows, state = Random(2), [], None
    for seq in range(400):
        state = rng.choice(["x", "y", None]) if rng.random() < change_rate else state
        rows.append((rng.choice(KEYS[:-1]), at(minutes=seq // 3), seq, state))

    expected = []
    for key in set(KEYS[:-1]):
        runs = [
            list(run)
            for _, run in groupby((r for r in rows if r[0] == key), lambda r: r[3])
        ]
        start_times = [run[0][1].timestamp() for run in runs] + [None]
        for index, run in enumerate(runs):
            expected.append(
                (key, index + 1, run[0][3], *start_times[index : index + 2], len(run))
            )

    input_df = make_df(
        spark, "key string, seen timestamp, number int, state string", rows + rows[::7]
    )
    result_df = collapse_consecutive_runs(
        input_df, "key", ["seen", "number"], ["state"]
    )
    epoch_columns = {name: unix_seconds(name) for name in ("valid_from", "valid_to")}
    assert to_multiset(result_df.withColumns(epoch_columns)) == Counter(expected)


def test_running_sum_continues_across_blocks(spark):
    input_df = make_df(
        spark, "key string, n int", [(key, n) for key in "ab" for n in range(-25, 25)]
    )
    result_df = with_running_sum(input_df, ["key"], floor(col("n") / 7), ["n"], lit(1))
    assert to_multiset(result_df, "n", "position", "total") == {
        (n, n + 26, 50): 2 for n in range(-25, 25)
    }


@pytest.mark.parametrize("size", [1, 100, 701])
def test_percentiles_are_exact(spark, size):
    rng = Random(size)
    samples = sorted(rng.choice([0.0, rng.gauss(0, 9), 1e9 + n]) for n in range(size))
    histogram_df = make_df(spark, "x double, n long", list(Counter(samples).items()))
    percentiles = [1, 7, 50, 99, 100]
    ranked_df = rank_histogram(histogram_df, [], "x", "n")
    actual = ranked_df.agg(
        *(exact_percentile("x", percentile) for percentile in percentiles)
    ).first()
    assert list(actual) == [
        samples[(percentile * size + 99) // 100 - 1] for percentile in percentiles
    ]


def _great_circle_km(a, b):
    def to_unit_vector(latitude, longitude):
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return (
        2
        * EARTH_RADIUS_KM
        * math.asin(min(1, math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2))
    )


def test_nearest_airport_across_antimeridian_and_at_poles(spark):
    rng = Random(3)

    def generate_point():
        antimeridian_lon = rng.choice([-1, 1]) * rng.uniform(179.3, 180)
        polar_lat = rng.choice([-1, 1]) * rng.uniform(89.4, 90)
        equatorial_lat = rng.uniform(-0.7, 0.7)
        return rng.choice(
            [
                (equatorial_lat, antimeridian_lon),
                (polar_lat, rng.uniform(-180, 180)),
                (equatorial_lat, rng.uniform(-1, 1)),
            ]
        )

    airport_coords = {f"A{i:02d}": generate_point() for i in range(40)}
    points = [generate_point() for _ in range(400)]
    result_rows = with_nearest_airport(
        make_df(spark, "latitude double, longitude double", points),
        make_landed_df(
            spark,
            "airports",
            [airport(code, *coords) for code, coords in airport_coords.items()],
        ),
        25,
    ).collect()
    assert len(result_rows) == len(points)
    assert 0 < sum(row.iata is None for row in result_rows) < len(points)
    for *point, iata, distance_km in result_rows:
        km, code = min(
            (_great_circle_km(point, coords), code)
            for code, coords in airport_coords.items()
        )
        assert (iata, distance_km) == (
            (code, pytest.approx(km)) if km <= 25 else (None, None)
        )


def test_snapshots_use_date_and_hour_as_composite_key(spark):
    rows = [
        flight(f"{d}/{h}", date=day(d), hour=h)
        for d, h in [(0, 2), (0, 22), (1, 2), (1, 4)]
    ]
    flights_df = make_landed_df(spark, "flight", rows)
    assert get_latest_snapshot(flights_df) == Snapshot(day(1), 4)
    predicate = in_snapshots([Snapshot(BASE_DATE, 22), Snapshot(day(1), 2)])
    assert values(flights_df.filter(predicate), "id") == ["0/22", "1/2"]


def test_trailing_window_counts_calendar_days(spark):
    flights_df = make_landed_df(
        spark, "flight", [flight(str(d), date=day(d)) for d in (0, 1, 2, 4)]
    )
    assert values(filter_trailing_days(flights_df, 3), "id") == ["2", "4"]
    assert values(filter_trailing_days(flights_df, 2, as_of=day(2)), "id") == ["1", "2"]
    with pytest.raises(ValueError, match="at least 1"):
        filter_trailing_days(flights_df, 0)
