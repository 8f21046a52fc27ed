"""Generate a random archive dominated by edge cases.

All data, including the corrupted files, is synthetic. Values are drawn from small ranges to force
collisions, and most tables are skewed so that a third of their rows share one key.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import write_archive

TEXTS = [
    "Apex",
    "apex",
    " Apex ",
    "",
    " ",
    "a,b",
    'say "hi"',
    '"',
    "\\N",
    "back\\",
    '\\"',
    "#1",
    "Zoé",
    "Zoé",
    "tab\t",
    "two\nlines",
    "cr\r\nlf",
    "\U0001f3c1",
    "null",
]
TIME_TEXTS = [
    "14:00:00",
    "14:04:59",
    "14:05:00",
    "02:50:00",
    "00:00:00",
    "23:59:59",
    "24:00:00",
    "14:10",
    " 14:00:00",
    "14:00:00\n",
    "\\N",
    "",
]
LAP_TIME_TEXTS = [
    "1:23.456",
    "01:23.456",
    "1:22.999",
    "0:00.000",
    "1:75.000",
    "1:23.45",
    " 1:20.000",
    "\\N",
    "",
]
DATE_TEXTS = [
    "2024-06-01",
    "01/06/2024",
    "2024-06-03",
    "03/06/2024",
    "2024-07-09",
    "03/08/2024",
    "2024-09-15",
    "2024-02-30",
    "08/23/2024",
    "2024-7-9",
    " 2024-07-09",
    "",
]
DURATIONS = ["21", "21.0", "22.5", "1:35.000", "21.", "-1", "1e1", "\\N", ""]
NUMBER_TEXTS = [
    "1",
    "2",
    "-3",
    "007",
    "",
    "\\N",
    "+1",
    " 1",
    "1.5",
    "tbc",
    "2147483648",
    "9" * 20,
]
JSON_VALUES = [
    1,
    2,
    3,
    "4",
    -5,
    "-6",
    7.0,
    "7.5",
    "1e2",
    2**31,
    2**63,
    None,
    "\\N",
    "",
    "tbc",
    True,
    [1],
    {},
]
FILE_DATES = [date(2021, 3, 28), date(2021, 4, 4), date(2021, 4, 11)]
YEARS = [2005, 2011, 2018, 2019, 2020]
UNKNOWN_ID = 9_000_000_001


class _MessyRandom(random.Random):
    def pick(self, values, nulls: float = 0.08):
        return None if self.random() < nulls else self.choice(list(values))

    def id(self, count: int, step: int = 1):
        """Return one of ``count`` IDs (the first is a hot key), an unknown ID, or None."""
        if self.random() < 1 / 3:
            return step
        return self.pick([*range(step, (count + 1) * step, step), UNKNOWN_ID, -7])

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 6)
        self.shuffle(rows)
        return rows


def write_messy_archive(folder: Path, seed: int = 1) -> str:
    rng = _MessyRandom(seed)
    return write_archive(
        folder,
        **_generate_dimension_tables(rng),
        **_generate_fact_tables(rng),
        **_generate_employee_tables(rng),
        raw_files=_generate_raw_files(rng),
    )


def _generate_dimension_tables(rng: _MessyRandom) -> dict[str, list[dict]]:
    def make_text_fields(*columns: str) -> dict:
        return {column: rng.pick(TEXTS) for column in columns}

    def make_driver_name() -> dict | None:
        forename = rng.pick(["Zoé", "Zoé", "ZOÉ ", "Zoe", "Al"])
        return rng.pick(
            [{"forename": forename, "surname": rng.pick(["Ray", " ray", "Bo"])}]
        )

    race_dates = [date(2020, 11, 1) + timedelta(49 * i) for i in range(6)] + [
        date(2021, 9, 26)
    ]
    circuits = [
        {
            "circuitid": i,
            **make_text_fields("circuitref", "name", "location", "country", "url"),
            "lat": rng.pick([-41.6161, 1e-7, 0.0]),
            "lng": rng.pick([132.7279, -0.1]),
            "alt": rng.pick([-11, 0, 2240]),
        }
        for i in range(1, 9)
    ]
    races = [
        {
            "raceid": 100 * i,
            "year": rng.pick(YEARS) if i > 1 else 2020,
            "round": rng.pick([1, 2, 3, 7]),
            "circuitid": rng.id(4) if i > 1 else 1,
            "name": rng.pick(["Varnhelm Trophy"] * 15 + ["varnhelm trophy", *TEXTS]),
            "date": rng.pick(race_dates),
            "time": rng.pick(TIME_TEXTS),
        }
        for i in range(1, 33)
    ]
    teams = [
        {
            "constructorid": i,
            **make_text_fields("constructorref", "name", "nationality"),
        }
        for i in range(1, 7)
    ]
    drivers = [
        {
            "driverid": i,
            "name": make_driver_name(),
            "dob": rng.pick(DATE_TEXTS),
            "number": rng.pick([44]),
        }
        | make_text_fields("driverref", "code", "nationality")
        for i in range(1, 17)
    ]
    return {
        "circuits": circuits,
        "races": races,
        "constructors": rng.with_copies(teams),
        "drivers": rng.with_copies(drivers),
    }


def _generate_fact_tables(rng: _MessyRandom) -> dict[str, list[dict]]:
    def make_keys(num_races: int = 30) -> dict:
        return {"raceid": rng.id(num_races, step=100), "driverid": rng.id(14)}

    def make_result(result_id: int, num_races: int = 30) -> dict:
        return make_keys(num_races) | {
            "resultid": result_id,
            "constructorid": rng.id(5),
            "grid": rng.pick(range(5)),
            "position": rng.pick([1, 1, 2, 3, 10, 11, 0]),
            "positiontext": rng.pick(["R", "D", "r", *TEXTS[:10]]),
            "positionorder": rng.pick(range(1, 5)),
            "points": rng.pick([0.0, 0.0, 0.0, 0.5, 10.0, -1.0], nulls=0.2),
            "laps": rng.pick(range(6, 10)),
            "milliseconds": rng.pick([720_000, 810_000], nulls=0.5),
            "fastestlap": rng.pick(range(3)),
            "fastestlapspeed": rng.pick([210.37, 199.9]),
            "statusid": rng.pick([1, 1, 2, 7, 42]),
        }

    def make_timing_record(durations_ms: list[int]) -> dict:
        lap = rng.pick([*range(1, 10)] * 3 + [0, -1], nulls=0.02)
        return make_keys(5) | {
            "lap": lap,
            "milliseconds": rng.pick([*durations_ms, *durations_ms, 0, -1], 0.03),
        }

    first_issued_at = datetime(2021, 4, 4, 1, 30)
    time_offsets = [timedelta(minutes=m) for m in (0, 10, 40, 70, 200)] + [
        timedelta(0, 6000, 1)
    ]
    updates = [
        make_result(50 * rng.choice([1] * 30 + [*range(660, 720)]), num_races=8)
        | {
            "update_id": 1000 * i,
            "file_date": rng.choice(FILE_DATES),
            "issued_at": rng.pick(
                [first_issued_at + offset for offset in time_offsets], nulls=0.2
            ),
        }
        for i in range(150)
    ]
    laps = [
        make_timing_record([89_000, 90_000, 90_000, 90_001, 91_500, 2_400_000])
        | {
            "position": rng.pick(range(1, 13)),
            "time": rng.pick(LAP_TIME_TEXTS + TEXTS[:12]),
        }
        for _ in range(2500)
    ]
    stops = [
        make_timing_record([21_000, 22_500, 22_500, 95_000])
        | {
            "stop": rng.pick([1, 2]),
            "time": rng.pick(TIME_TEXTS),
            "duration": rng.pick(DURATIONS),
        }
        for _ in range(250)
    ]
    stops += [stop | {"duration": "other"} for stop in stops[:20]]
    qualifying = [
        make_keys()
        | {"qualifyid": i, "constructorid": rng.id(5)}
        | {
            session: rng.pick(LAP_TIME_TEXTS, nulls=0.3)
            for session in ("q1", "q2", "q3")
        }
        for i in range(200)
    ]
    return {
        "results": rng.with_copies([make_result(50 * i) for i in range(1, 700)]),
        "result_updates": updates,
        "lap_times": rng.with_copies([*laps, {}]),
        "pit_stops": rng.with_copies([*stops, {}]),
        "qualifying": rng.with_copies(qualifying),
    }


def _generate_employee_tables(rng: _MessyRandom) -> dict[str, list[dict]]:
    def make_employee() -> dict:
        return {
            "id": rng.id(12, step=100),
            "name": rng.pick(TEXTS),
            "department": rng.pick(["Aero"] * 12 + TEXTS),
            "salary": rng.pick([100, 200, 300], nulls=0.2),
        }

    update_dates = [date(2024, 6, day) for day in (1, 2, 3)]
    base_employees = [make_employee() for _ in range(90)]
    file_dates = [date(2024, 7, 31), date(2024, 8, 31), date(2024, 9, 30)]
    feed = [
        rng.choice([rng.choice(base_employees), make_employee()])
        | {
            "feed_id": i,
            "file_date": file_dates[i % 3],
            "last_updated": rng.pick(DATE_TEXTS[: 5 + i % 3] + DATE_TEXTS[7:]),
        }
        for i in range(150)
    ]
    employees = [
        employee | {"last_updated": rng.pick(update_dates)}
        for employee in base_employees
    ]
    return {"employees": rng.with_copies([*employees, {}]), "employee_feed": feed}


def _generate_raw_files(rng: _MessyRandom) -> list[dict]:
    def join_lines(lines: list[str]) -> str:
        line_ending = rng.choice(["\n", "\r\n"])
        return line_ending.join(lines) + rng.choice(["", line_ending])

    def format_csv_line(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        return buffer.getvalue()

    def make_csv(column_values: dict[str, list[str]]) -> str:
        header = rng.sample(list(column_values), len(column_values) - rng.randrange(2))
        num_rows = rng.randrange(5)
        rows = [
            format_csv_line([rng.choice(column_values[name]) for name in header])
            for _ in range(num_rows)
        ]
        return join_lines(
            [format_csv_line(header), *rows, *rng.sample(["", "2 rows", "," * 12], 1)]
        )

    def make_lap_times_csv() -> str:
        field_counts = [rng.choice([6, 6, 6, 6, 6, 5, 7, 1]) for _ in range(12)]
        return join_lines(
            [
                ",".join(rng.choices(NUMBER_TEXTS + ["4"] * 25, k=n))
                for n in field_counts
            ]
        )

    def make_record(keys: list[str]) -> dict:
        field_names = [key if rng.random() < 0.95 else key.upper() for key in keys]
        record = {
            key: rng.choice(JSON_VALUES + [1, 2, 3, 20] * 8) for key in field_names
        }
        if rng.random() < 0.7:
            record["name"] = {
                "forename": rng.pick([*TEXTS, 5]),
                "surname": rng.pick(TEXTS),
            }
        return record

    def maybe_corrupt(text: str) -> str:
        malformed = [text[:-3], text + " x", text + "," + text, text + "]", "", " "]
        other_valid_json = ["7", "null", "[]", " " + text + " ", f"[{text}]", "[{}, 1]"]
        return rng.choice([text] * 20 + malformed + other_valid_json)

    def make_json_lines(keys: list[str]) -> str:
        return join_lines(
            [maybe_corrupt(json.dumps(make_record(keys))) for _ in range(12)]
        )

    def make_multiline_json() -> str:
        objects = [make_record(["raceId", "driverId", "stop", "q1"]) for _ in range(3)]
        return maybe_corrupt(json.dumps(rng.choice([objects, objects[0]]), indent=2))

    single_line_texts = [text for text in TEXTS if "\n" not in text]
    race_values = {
        "raceId": ["1", "5000000000"],
        "year": NUMBER_TEXTS,
        "round": ["1", "-2", "\\N", ""],
        "circuitId": ["1", "1.5", "9" * 20],
        "name": single_line_texts,
        "date": ["2021-04-18"] * 20 + ["2021-02-30", ""],
        "time": [text for text in TIME_TEXTS if "\n" not in text],
        "re,marks": [""],
    }
    circuit_values = {"circuitId": ["1"], "lat": ["1", "2.5"], "alt": NUMBER_TEXTS}
    result_keys = [
        "resultId",
        "raceId",
        "driverId",
        "constructorId",
        "position",
        "points",
    ]
    content_factories = {
        "circuits": lambda: make_csv(circuit_values),
        "races": lambda: make_csv(race_values),
        "lap_times": make_lap_times_csv,
        "results": lambda: make_json_lines(result_keys),
        "drivers": lambda: make_json_lines(["driverId", "driverRef", "nationality"]),
        "constructors": lambda: make_json_lines(["constructorId", "odd.key"]),
        "pit_stops": make_multiline_json,
        "qualifying": make_multiline_json,
    }
    datasets = [*content_factories] * 12 + ["pit_stops", "qualifying"] * 30
    return [
        {
            "file_id": i,
            "file_date": rng.choice(FILE_DATES),
            "dataset": dataset,
            "file_name": f"{dataset}_{i}",
            "content": content_factories[dataset](),
        }
        for i, dataset in enumerate(datasets)
    ]
