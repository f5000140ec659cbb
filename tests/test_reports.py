"""Test reports and audits against hand-computed results. All flight data is synthetic.

Each case covers a tie, an unknown value and a boundary value.
"""

import datetime as dt
import math

import pytest

from skytally.quality.feed import position_jump_audit
from skytally.quality.history import (
    repeated_flight_audit,
    snapshot_schedule_audit,
    stored_continent_audit,
)
from skytally.reports.airlines import regional_leader_streaks
from skytally.reports.routes import route_changes, route_competition
from skytally.reports.tracking import diverted_flights, flown_distance
from skytally.reports.traffic import airspace_density, traffic_rollup
from skytally.schemas import DISTANCE
from tests.builders import (
    AIRPORTS,
    BASE_DATE,
    airport,
    answer,
    at,
    day,
    flight,
    json_line,
    write_landed_tables,
    leg,
    listing,
)

KM_PER_DEGREE = 6371 * math.pi / 180


def _round_if_numeric(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return round(float(value), 6) if isinstance(value, int | float) else value


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, expected: list[tuple], **tables) -> None:
        actual = map(
            dict.values,
            query(spark, write_landed_tables(tmp_path, **tables)).toArrow().to_pylist(),
        )
        actual, expected = (
            [tuple(map(_round_if_numeric, row)) for row in rows]
            for rows in (actual, expected)
        )
        assert sorted(actual, key=repr) == sorted(expected, key=repr)

    return assert_query_result


def test_traffic_rollup(check):
    rows = [
        *[flight("a", "100")] * 2,
        flight("a", "400", airline_icao="N/A"),
        flight("", "1,5", continent="", date=day(1)),
    ]
    expected = [
        (3, BASE_DATE, "Europe", "ALP", 1, 2, 100),
        (3, BASE_DATE, "Europe", None, 1, 1, 400),
        (2, BASE_DATE, "Europe", None, 1, 3, 200),
        (1, BASE_DATE, None, None, 1, 3, 200),
        (3, day(1), None, "ALP", 0, 1, None),
        *((depth, day(1), None, None, 0, 1, None) for depth in (1, 2)),
        (0, None, None, None, 1, 4, 200),
    ]
    check(traffic_rollup, expected, flight=rows)


def test_regional_leader_streaks(check):
    rows = [
        flight("a", hour=0),
        *[flight("b", hour=0, airline_icao="BRV")] * 2,
        *(flight(flight_id, hour=6) for flight_id in "ab"),
        flight("a", hour=8, airline_icao="N/A"),
        flight("a", hour=10),
        flight("a", hour=23, airline_icao="BRV"),
        flight("a", hour=0, date=day(1), airline_icao="BRV"),
    ]
    expected = [
        ("Europe", at(0), at(6), "ALP", 2, 2),
        ("Europe", at(10), at(10), "ALP", 1, 1),
        ("Europe", at(23), at(24), "BRV", 2, 1),
    ]
    check(regional_leader_streaks, expected, flight=rows)


def test_route_changes(check):
    rows = [
        flight(None, date=day(5)),
        *(leg("a", "AAA", "BBB", date=day(offset)) for offset in (0, 2)),
        *(leg(flight_id, "BBB", "AAA", date=day(3)) for flight_id in "bc"),
        *(leg("d", "AAA", "CCC", date=day(offset)) for offset in (2, 3)),
        leg("e", "AAA", "AAA"),
        leg("f", "AAA", "N/A"),
    ]
    expected = [
        ("ALP", "AAA", "BBB", "dropped", 1, BASE_DATE, day(2)),
        ("ALP", "BBB", "AAA", "opened", 2, day(3), day(3)),
    ]
    check(route_changes, expected, flight=rows)


def test_route_competition(check):
    rows = [
        *(leg(flight_id, "BBB", "AAA", airline_icao="BRV") for flight_id in "abb"),
        leg("c", "AAA", "BBB"),
        leg("d", "BBB", "AAA"),
        leg("e", "AAA", "BBB", airline_icao="AAB"),
        leg("f", "AAA", "BBB", airline_icao=""),
        leg("g", "aaa", "ZZZ"),
    ]
    expected = [("AAA", "BBB", 3, "ALP", 0.4, 0.36), ("ZZZ", "aaa", 1, "ALP", 1, 1)]
    check(route_competition, expected, flight=rows)


def test_snapshot_schedule_audit(check):
    row_counts = {1: 1, 2: 2, 6: 3, 8: 9, 10: 9, 12: 9}
    rows = [
        flight(None, hour=hour)
        for hour, count in row_counts.items()
        for _ in range(count)
    ]
    statuses = {
        1: "off_schedule",
        2: "thin",
        4: "missing",
        6: "ok",
        8: "ok",
        10: "ok",
        12: "ok",
    }
    expected = [
        (BASE_DATE, hour, row_counts.get(hour, 0), status)
        for hour, status in statuses.items()
    ]
    check(snapshot_schedule_audit, expected, flight=rows)


def test_repeated_flight_audit(check):
    rows = [
        *(flight("alike", airline_name=name) for name in ("N/A", "", None)),
        *[flight("differs", "12.5")] * 2,
        flight("differs", "12.50", aircraft_model=None),
        *(flight("later", hour=hour) for hour in (8, 9)),
        *[flight("N/A")] * 2,
    ]
    differing_columns = f"aircraft_model,{DISTANCE}"
    expected = [
        (BASE_DATE, 8, "alike", 3, 1, ""),
        (BASE_DATE, 8, "differs", 3, 2, differing_columns),
    ]
    check(repeated_flight_audit, expected, flight=rows)


def test_flown_distance(check):
    def make_trail(*points: tuple) -> list[dict]:
        return [dict(zip(("ts", "lat", "lon"), point)) for point in points]

    valid_points = [(3, 0, 177), (2, 0, 180), (2, 0, 178), (1, 0, 176)]
    invalid_points = [(4, None, 0), (5, 0, 180.1), ("6", 0, 0)]
    lines = [
        json_line(2, "a", trail=make_trail(*valid_points, *invalid_points)),
        json_line(1, "a", trail=make_trail((1, 0, 0), (2, 0, 90))),
        json_line(3, "short", trail=make_trail((1, 0, 0), *invalid_points)),
        json_line(4, "N/A", trail=make_trail((1, 0, 0), (2, 0, 90))),
    ]
    check(
        flown_distance,
        [("a", 4, 7 * KM_PER_DEGREE, KM_PER_DEGREE)],
        details_json_lines=lines,
    )


def test_diverted_flights(check):
    def make_response(
        response_id: int, flight_id: str, hour: int, destination: str
    ) -> dict:
        return answer(
            response_id, flight_id, at(hour), destination_airport_iata=destination
        )

    details = [
        make_response(2, "tied", 1, "AAA"),
        *[make_response(1, "tied", 1, "BBB")] * 2,
        *(
            make_response(3 + hour, "back", hour, code)
            for hour, code in enumerate(["AAA", "B", "AAA"])
        ),
        *(
            make_response(6 + hour, "gap", hour, code)
            for hour, code in enumerate(["B", "N/A", "B"])
        ),
        *(
            make_response(9 + hour, "lost", hour, code)
            for hour, code in enumerate(["BBB", "bbb"])
        ),
    ]
    expected = [
        ("tied", "BBB", "AAA", 1, at(1), KM_PER_DEGREE),
        ("back", "AAA", "AAA", 2, at(1), 0),
        ("lost", "BBB", "bbb", 1, at(1), None),
    ]
    check(diverted_flights, expected, flight_details=details, airports=AIRPORTS)


def test_position_jump_audit(check):
    threshold_deg = 3000 / KM_PER_DEGREE
    next_positions = [
        ("over", threshold_deg + 0.001),
        ("under", threshold_deg - 0.001),
        ("N/A", 90),
        ("lost", None),
    ]
    next_positions += [("tied", 90), ("tied", 1)]
    feed = [
        listing(seq, flight_id, at(0), longitude=0)
        for seq, (flight_id, _) in enumerate(next_positions)
    ]
    feed += [
        listing(n, flight_id, at(2), longitude=lon)
        for n, (flight_id, lon) in enumerate(next_positions, 10)
    ]
    jump_km = (threshold_deg + 0.001) * KM_PER_DEGREE
    check(
        position_jump_audit,
        [("over", at(0), at(2), jump_km, jump_km / 2)],
        flight_feed=feed,
    )


def test_stored_continent_audit(check):
    airports = [
        *AIRPORTS,
        airport("UUU", timezone_name="UTC"),
        airport("NNN", timezone_name="N/A"),
    ]
    rows = [
        leg("sound", "AAA", "BBB"),
        *[leg("both ends", "AAA", "AAA", continent="europe")] * 2,
        leg("no slash", "UUU", "ZZZ", continent="UTC"),
        leg("no zone", "NNN", "ZZZ", continent="N"),
        leg("unknown", "AAA", "NNN", continent="N/A"),
    ]
    expected = [("AAA", "europe", "Europe", 1), ("NNN", "N", None, 1)]
    check(stored_continent_audit, expected, flight=rows, airports=airports)


def test_airspace_density(check):
    positions = [
        ("a", 5, 0),
        ("a", 9.9, 4.9),
        ("b", 5, 0),
        ("c", -0.1, -5),
        ("pole", 90, 180),
    ]
    positions += [("nowhere", None, 0), ("off", 90.1, 0), ("", 5, 0)]
    feed = [
        listing(1, flight_id, latitude=lat, longitude=lon)
        for flight_id, lat, lon in positions
    ]
    feed += [listing(2, "parked", altitude=0), listing(3, "unknown", altitude=None)]
    expected = [
        (BASE_DATE, 8, 5, 0, 2),
        (BASE_DATE, 8, -5, -5, 1),
        (BASE_DATE, 8, 85, -180, 1),
    ]
    check(airspace_density, expected, flight_feed=feed)
