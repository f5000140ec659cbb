"""Small edge-case tables with many ties, duplicates, boundary timestamps and malformed values.

All data is synthetic, including the corrupted JSON and CSV.
"""

import json
import math
from random import Random

from skytally.schemas import FLIGHT_COLUMNS
from tests.builders import airport, airport_lookup, answer, at, day, flight, listing

MISSING_VALUES = [None, "", "N/A"]
IDS = [f"f{index:02d}" for index in range(30)] + ["007", "1e5", " f01 ", "n/a"]
LATE_IDS = [f"late{index}" for index in range(12)]
# The last two sort differently by code point than by UTF-16 code unit.
AIRLINES = ["ALP", "BRV", "CHL", "alp", " ALP", "\uff21", "\U0001f600"]
MODELS = [
    "Kestrel K20",
    "Kestrel K30",
    "Osprey 7",
    "Tern72",
    " Kestrel",
    "Osprey\u00a07",
]
NAMES = [
    "Ayton",
    "A | B",
    'The "Field"',
    "back\\slash\\",
    "two\nlines",
    " pad\t",
    "Zürich",
    "#1",
]
CONTINENTS = ["Europe", "Europe", "Europe", "Asia", "N", " Asia"]
TIMEZONES = [
    "Europe/Ayton",
    "Europe/Bee",
    "America/Far/Away",
    "UTC",
    "/Nowhere",
    " Asia/Pad",
]
DISTANCES = [
    "999.5",
    "15000.0",
    "1500",
    "4000.00",
    "12.5",
    "12.50",
    "0",
    "111.19",
    "1056.63",
]
BAD_DISTANCES = [
    "812,4",
    "812.4 km",
    "NaN",
    "-1.0",
    "1e3",
    ".5",
    "5.",
    " 7",
    "7\n",
    "١٢",
]
AIRPORTS = [
    airport("AAA"),
    airport("AAB"),
    airport("BBB", 0.0, 1.0, timezone_name="N/A"),
    airport("EST", 10.0, 179.95, timezone_name="Pacific/East"),
    airport("WST", 10.0, -179.9, timezone_name="Pacific/West"),
    airport("POL", 89.95, 30.0, timezone_name="UTC"),
    airport("OPP", 0.0, 180.0, timezone_name=""),
    airport("NAN", math.nan, 0.0),
    airport("FAR", 91.0, 0.0, airport_name="N/A"),
    airport("NUL", None, None, timezone_name=None),
]
RESOLVED_CODES = ["AAA", "AAB", "BBB", "EST", "WST", "POL", "OPP"]
UNRESOLVED_CODES = ["NAN", "FAR", "NUL", "ZZZ", "aaa", " BBB "]
POSITIONS = [
    (0.0, 0.0),
    (0.1, 0.9),
    (10.0, -179.99),
    (10.0, 180.0),
    (89.9, -150.0),
    (45.0, 45.0),
]
BAD_POSITIONS = [(None, 1.0), (math.nan, 0.0), (0.0, 180.5)]


def _csv_field(text: str) -> str:
    text = " ".join(text.splitlines())
    return json.dumps(text) if "|" in text or '"' in text else text


class _EdgeCaseGenerator(Random):
    def mostly(self, common_values: list, edge_cases: list = MISSING_VALUES):
        return self.choice(edge_cases if self.random() < 0.1 else common_values)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def instant(self):
        minutes = self.choice([0, 0, 1, 15, 16, 50])
        hours = self.choice([-2, 0, 1, 3, 4, 8, 9, 22, 24, 26])
        return at(hours, minutes=minutes, microseconds=self.choice([0, 0, 0, 1, -1]))

    def description(self) -> dict:
        airline = self.mostly(AIRLINES)
        return {
            "aircraft_model": self.mostly(MODELS),
            "airline_icao": airline,
            "airline_name": self.mostly(
                [f"{airline} Air".title().strip(), f"{airline} Cargo "]
            ),
            "origin_airport_iata": self.mostly(
                RESOLVED_CODES, UNRESOLVED_CODES + MISSING_VALUES
            ),
            "origin_airport_name": self.mostly(NAMES),
            "destination_airport_iata": self.mostly(
                RESOLVED_CODES, UNRESOLVED_CODES + MISSING_VALUES + ["END"]
            ),
            "destination_airport_name": self.mostly(NAMES),
        }

    def flight(self) -> dict:
        return flight(
            self.mostly(IDS),
            self.mostly(DISTANCES, BAD_DISTANCES + MISSING_VALUES),
            **self.description(),
            origin_airport_continent=self.mostly(CONTINENTS),
            destination_airport_continent=self.mostly(CONTINENTS),
            date=day(self.choice([-4, -1, 0, 1])),
            hour=self.mostly([0, 22], [7]),
        )

    def listing(self, feed_seq: int) -> dict:
        latitude, longitude = self.mostly(POSITIONS, BAD_POSITIONS)
        row = listing(feed_seq, self.mostly(IDS + LATE_IDS), self.instant())
        delay = at(seconds=self.choice([-1.5, 0, 600, 600.000001, 30000])) - at()
        return row | {
            "received_at": row["observed_at"] + delay,
            "latitude": latitude,
            "longitude": longitude,
            "altitude": self.choice([0, 0, None, 1200, 38000]),
        }

    def answer(self, response_id: int) -> dict:
        return answer(
            response_id,
            self.mostly(IDS),
            self.instant(),
            **self.description(),
            origin_airport_timezone_name=self.mostly(TIMEZONES),
            destination_airport_timezone_name=self.mostly(TIMEZONES),
        )

    def lookup(self, lookup_id: int) -> dict:
        return airport_lookup(
            lookup_id,
            self.mostly(["AAA", "AAB", "NAN", "NEW"]),
            self.instant(),
            latitude=self.mostly([0.0], [1.0, None, math.nan]),
            timezone_name=self.mostly(["Europe/Ayton"]),
        )

    def json_line(self, line_id: int) -> dict:
        bad_values = [None, False, 7, [], {}, "", "N/A", "12"]

        def make_airport() -> dict:
            fields = {"iata": RESOLVED_CODES, "name": NAMES, "timezone": TIMEZONES}
            return {
                name: self.mostly(choices, bad_values)
                for name, choices in fields.items()
            }

        def make_trail_point() -> dict:
            fields = {
                "ts": [1, 2, 2.5, 3],
                "lat": [0, 10.5, -90, 95],
                "lon": [179.5, -180, 3],
            }
            return {
                name: self.mostly(choices, bad_values)
                for name, choices in fields.items()
            }

        fields = {
            "id": self.choice(LATE_IDS[:-1]),
            "aircraft": {"model": self.mostly(MODELS, bad_values)},
            "airline": {"icao": self.mostly(AIRLINES, bad_values), "name": "Late Air"},
            "origin": make_airport(),
            "destination": make_airport(),
            "trail": [
                self.mostly([make_trail_point()], bad_values)
                for _ in range(self.randrange(8))
            ],
            "status": {"id": "nested"},
        }
        text = json.dumps(
            {name: self.mostly([value], bad_values) for name, value in fields.items()}
        )
        bad_payloads = [
            None,
            "",
            "<html>",
            "{}",
            text[:-1],
            f"[{text}]",
            text + text,
            text + "]",
        ]
        payload = self.choice(bad_payloads) if line_id % 4 == 0 else text
        return {"line_id": line_id, "landed_at": self.instant(), "payload": payload}

    def csv_line(self, columns: list[str]) -> str:
        row = self.flight() | {"altitude": "1200", "remark": "x"}
        line = "|".join(_csv_field(row[name] or "") for name in columns)
        return self.mostly(
            [line], ["", line[:20], line + "|", '"' + line, '"a"b' + line]
        )

    def csv_lines(self) -> list[dict]:
        default_columns = list(FLIGHT_COLUMNS)
        columns_by_path = {
            "date=2024-02-22/hour=00/a.csv": default_columns,
            "date=2024-02-29/hour=23/b c.csv": default_columns,
            "date=2024-02-22/hour=02/reordered.csv": default_columns[::-1],
            "date=2024-02-22/hour=02/wider.csv": [
                "altitude",
                *default_columns,
                "remark",
            ],
            "date=2024-02-22/hour=02/only-id.csv": ["id"],
            "date=2024-02-22/hour=02/no-id.csv": default_columns[1:],
            "date=2024-02-22/hour=02/twice.csv": [*default_columns, "id"],
            "date=2024-02-22/hour=02/headless.csv": default_columns,
            "date=2024-02-30/hour=00/a.csv": default_columns,
            "date=2024-02-22/hour=24/a.csv": default_columns,
            "date=2024-02-22/hour=2/a.csv": default_columns,
            "date=2024-02-22/hour=00/a.csv.tmp": default_columns,
            "_temporary/0/date=2024-02-22/hour=00/a.csv": default_columns,
        }
        return [
            {"file_path": path, "line_no": line_no, "line_text": text}
            for path, columns in columns_by_path.items()
            for line_no, text in enumerate(
                ["|".join(columns), *(self.csv_line(columns) for _ in range(30))],
                start=1,
            )
            if line_no > 1 or "headless" not in path
        ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every landed table. The output is deterministic for a given seed."""
    generator = _EdgeCaseGenerator(seed)
    null_snapshot_row = flight(None, date=day(0), hour=12) | dict.fromkeys(
        FLIGHT_COLUMNS
    )
    unique_flights = [
        generator.flight() | {"id": f"once{index}"} for index in range(40)
    ]
    flights = [
        *(generator.flight() for _ in range(400)),
        *unique_flights,
        null_snapshot_row,
    ]
    return {
        "flight": generator.with_repeats(flights),
        "flight_feed": generator.with_repeats(
            [generator.listing(3 * index) for index in range(300)]
        ),
        "flight_details": generator.with_repeats(
            [generator.answer(index) for index in range(200)]
        ),
        "airports": AIRPORTS,
        "airport_lookups": generator.with_repeats(
            [generator.lookup(index) for index in range(200)]
        ),
        "details_json_lines": [generator.json_line(index) for index in range(120)],
        "flight_csv_lines": generator.csv_lines(),
    }
