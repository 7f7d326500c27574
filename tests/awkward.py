"""Small edge-case tables for tests. All values, including the malformed JSON, are synthetic.

Values are sampled from short lists and timestamps from a coarse grid, so ties and boundary values
are common. The data is skewed: one ID and one address each account for about a third of the rows.
"""

import json
import math
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support import create_arrow_table, at, make_incident, report
from tollgate.sources.datasets import SCHEMAS

# The last two values sort differently by code point than by UTF-16 code unit.
ISSUES = [
    "CRASH",
    "crash",
    "Crash ",
    "STALLED CAR",
    "ÉBOULEMENT",
    "",
    "  ",
    "～",
    "\U0001f697",
]
STATUSES = ["ACTIVE", "active", "ARCHIVED", "Archived", "ARCHIVED", "ACTIVE ", ""]
ADDRESSES = [
    *["ELM ST / OAK AVE"] * 7,
    *[
        "oak ave & elm st",
        "ELM\tST/OAK\xa0AVE ",
        "ELM  ST // OAK AVE",
        "ÑANDÚ RD",
        "ñandú rd",
    ],
    *[
        "100 MAIN ST",
        "200 MAIN ST",
        'A "B" \\ C\nD \U0001f6a7',
        "X" * 6_000,
        "/",
        "",
        "  ",
        "\t",
    ],
]
COORDINATES = [
    "43.5",
    " 43.25 ",
    "4.35e1",
    "-105.6",
    "0",
    "NaN",
    "1e50",
    "43,5",
    "n/a",
    "",
    None,
]
UNPARSEABLE_TIMES = [
    None,
    "",
    "soon",
    "2023-02-30T00:00:00Z",
    "04/01/2023 02:15:00 PM",
    "12:30",
]
# A city, both sides of the date line, the pole, and both sides of the equator.
VALID_POSITIONS = [(43.4, -105.6)] * 4 + [
    (10.0, 179.999),
    (10.0, -179.999),
    (89.999, 5.0),
    (0.001, 0.001),
]
INVALID_POSITIONS = [
    (0.0, 0.0),
    (43.4, 0.0),
    (math.nan, 5.0),
    (-105.6, 43.4),
    (math.inf, 5.0),
]
RUN_DATES = ["20231229", "20231230", "20231231", "20240102", "20240103", "20240104"]
MALFORMED_JSON = [
    *['{"address": "ELM', '[{"address": "A"}, {', "<html>", "[1, 2]", "null", "{} {}"],
    '[{"traffic_report_id":"A"}],"next":"page2"',
    '{"traffic_report_id":"B"}],"more":[1',
    '[{"traffic_report_id":"C"}],"records":[]',
]


class EdgeCaseTables:
    """Builds each table as a list of rows."""

    def __init__(self, seed: int = 0) -> None:
        self.random = Random(seed)
        self.pick = self.random.choice

    def write(self, output_dir: Path) -> None:
        events_ddl = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double"
        for name, schema in {
            **SCHEMAS,
            "events": f"{events_ddl}, props string",
        }.items():
            rows = getattr(self, name)()
            self.random.shuffle(rows)
            (output_dir / f"{name}.parquet").mkdir()
            for part in range(3):
                table = create_arrow_table(rows[part::3], schema)
                pq.write_table(
                    table, output_dir / f"{name}.parquet" / f"{part}.parquet"
                )

    def incident_reports(self) -> list[dict]:
        rows = [self._dirty() for _ in range(400)]
        return [*rows, *rows[:20], {}, {}]

    def daily_snapshots(self) -> list[dict]:
        return [
            row | {"run_date": run_date}
            for run_date, batch in zip(RUN_DATES, self._batches(), strict=True)
            for row in batch
        ]

    def feed_pages(self) -> list[tuple]:
        responses = []
        for run_date, batch in zip(RUN_DATES, self._batches(), strict=True):
            for page_no in range(3):
                body = json.dumps(batch[page_no::3], indent=self.pick([None, 1]))
                status, failed_body = self.pick(
                    [(200, body[:-1]), (503, body), (None, None)]
                )
                responses += [
                    (run_date, page_no, status, failed_body),
                    (run_date, page_no, 200, body),
                ]
        responses += [
            ("20240105", 0, 200, " [ ] "),
            ("20240106", 0, 200, json.dumps([report()])),
        ]
        responses += [
            ("20240106", i, 200, payload)
            for i, payload in enumerate([*MALFORMED_JSON, "{}"])
        ]
        return [
            (response_id, run_date, page_no, at("2024-01-01"), status, body)
            for response_id, (run_date, page_no, status, body) in enumerate(responses)
        ]

    def raw_lines(self) -> list[tuple]:
        drifted_record = {
            "latitude": 43.5,
            "longitude": -105,
            "lanes": 2,
            "units": ["E1"],
            "sure": True,
        }
        lines = [
            *[
                json.dumps(self._dirty(), ensure_ascii=self.pick([True, False]))
                for _ in range(60)
            ],
            *[json.dumps([self._dirty() for _ in range(20)]) for _ in range(4)],
            *[
                "",
                "  ",
                "{}",
                "[]",
                "[{}, {}]",
                '{"ADDRESS": "A", "unset": null}',
                *MALFORMED_JSON,
            ],
        ]
        rows = [(self.pick(RUN_DATES[:2]), line) for line in lines]
        rows += [
            (RUN_DATES[1], json.dumps(drifted_record)),
            (RUN_DATES[2], json.dumps(drifted_record)),
        ]
        rows += [
            (RUN_DATES[2], '{"lanes": 1.5, "desk": {"no": 1}}'),
            (RUN_DATES[3], ""),
        ]
        return [(line_no, *row) for line_no, row in enumerate(rows)]

    def incident_updates(self) -> list[dict]:
        rows = [self._dirty() for _ in range(500)]
        return [
            row
            | {
                "delivery_id": delivery_id,
                "received_at": self._time() + self._duration(),
            }
            for delivery_id, row in enumerate([*rows, *rows[:60]])
        ]

    def warehouse_incidents(self) -> list[dict]:
        rows = []
        for _ in range(700):
            published = self._time() - timedelta(
                self.pick([0, 0, 0, 0, 1, 7, 30, 56, 63, 365])
            )
            latitude, longitude = self._position()
            rows.append(
                make_incident(
                    self._id(500),
                    published,
                    issue_reported=self.pick(ISSUES).title(),
                    address=self.pick(ADDRESSES),
                    latitude=latitude,
                    longitude=longitude,
                    traffic_report_status=self.pick(STATUSES).title(),
                    traffic_report_status_date_time=published + self._duration(),
                )
            )
        return [*rows, *rows[:20]]

    def validation_history(self) -> list[tuple]:
        checks = [
            ("column_set", None),
            ("not_null", "address"),
            ("column_type", "address"),
        ]
        run_ids = [f"run-{index}" for index in range(30)] + ["20231230-000000-daily"]
        rows = [
            (
                self.pick(run_ids),
                self._time(),
                self.pick(["north", "north", "North", "daily_incidents"]),
                *self.pick(checks),
                self.pick([True, True, True, False, None]),
                "0",
                self.pick(["0", None]),
                10,
                self.pick([0, 3, None]),
                self.pick([0.0, 30.0, None]),
            )
            for _ in range(400)
        ]
        return [*rows, *rows[:20]]

    def events(self) -> list[tuple]:
        return [
            (
                self.pick([1, index]),
                self.pick([None, datetime(2023, 12, 31, 23, 59, 59, 999_999)]),
                self.pick([None, 2**60 + 1]),
                self.pick([None, *ISSUES]),
                self.pick([None, 0.1, math.nan, math.inf, -3.0]),
                '{"k": 1}',
            )
            for index in range(60)
        ]

    def _batches(self) -> list[list[dict]]:
        """Return one extract per run date.

        In order, they load, fail validation, load, fail to load, are rejected, and fail again.
        """
        stable_rows = [report(f"TR-STEADY-{index}") for index in range(20)]
        return [
            [*stable_rows, *[self._sound() for _ in range(60)]],
            [*stable_rows[5:], *[self._dirty() for _ in range(90)], {}],
            [*stable_rows, *stable_rows[:3], *[self._sound() for _ in range(50)]],
            [*stable_rows, report(published_date="soon")],
            [row | {"longitude": None} for row in stable_rows],
            [*stable_rows[:15], *[self._dirty() for _ in range(90)], {}],
        ]

    def _sound(self) -> dict:
        published = self._time()
        return report(
            self._id(120),
            published_date=self._written(published),
            issue_reported=self.pick(ISSUES),
            location=self.pick([None, "POINT (1 2)"]),
            latitude=self.pick(COORDINATES),
            longitude=self.pick(COORDINATES),
            address=self.pick(ADDRESSES),
            traffic_report_status=self.pick([*STATUSES, None]),
            traffic_report_status_date_time=self._written(published + self._duration()),
        )

    def _dirty(self) -> dict:
        row = self._sound()
        for column in row:
            if self.random.random() < 0.04:
                row[column] = self.pick(UNPARSEABLE_TIMES) if "date" in column else None
        return row

    def _id(self, num_ids: int) -> str:
        other_ids = [f"TR{self.random.randrange(num_ids)}"] * 30 + [
            "",
            "tr-hot",
            "～",
            "\U0001f697",
        ]
        return "TR-HOT" if self.random.random() < 1 / 3 else self.pick(other_ids)

    def _time(self) -> datetime:
        minutes = 10 * self.random.randrange(-24, 24)
        return at("2024-01-01") + timedelta(
            minutes=minutes, seconds=self.pick([0, 0, 0, 1, -1])
        )

    def _duration(self) -> timedelta:
        return timedelta(
            seconds=self.pick([-60, 0, 1, 600, 3_600, 14_400, 14_401, 86_400, 90_000])
        )

    def _written(self, timestamp: datetime) -> str:
        formats = ["%Y-%m-%dT%H:%M:%S.000Z"] * 5 + [
            "%Y-%m-%dT%H:%M:%S.750Z",
            " %Y-%m-%d %H:%M:%S ",
        ]
        iso_with_offset = timestamp.astimezone(
            timezone(timedelta(hours=-6))
        ).isoformat()
        return self.pick(
            [
                *map(timestamp.strftime, formats),
                iso_with_offset,
                timestamp.date().isoformat(),
            ]
        )

    def _position(self) -> tuple[float, float]:
        if self.random.random() < 0.15:
            return self.pick(INVALID_POSITIONS)
        offsets = [0.0, 0.0, 0.0007, -0.0016, 0.0031, -0.0058, 0.0093]
        return tuple(
            degrees + self.pick(offsets) for degrees in self.pick(VALID_POSITIONS)
        )
