"""A hand-written delivery of synthetic test data in the provider's file formats."""

from __future__ import annotations

import json
from pathlib import Path

from pitwall.sources.readers import Delivery


def _lines(*records: dict) -> str:
    return "\n".join(json.dumps(record) for record in records)


_IDS = {"resultId": 1, "raceId": 1, "driverId": 1, "constructorId": 1}
_WINNING_RESULT = _IDS | {"position": 1, "points": 12.5}
FILES = {
    "circuits.csv": (
        "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
        '1,ring," The ""Ring"", North ","Two\nLines",\\N,-41.5,7.25,-11,http://a.invalid\n'
        '2,"",,back\\,,,,,\n'
    ),
    "races.csv": (
        "raceId,year,round,circuitId,name,date,time,url\r\n"
        "1,2020,1,1,Opener,2020-03-01,14:10:00,\r\n"
        "5000,2019,2,1,Finale,2019-11-01,\\N,\r\n"
    ),
    "constructors.json": _lines(
        {"constructorId": 1, "constructorRef": "", "name": "Red"}
    ),
    "drivers.json": _lines(
        {
            "driverId": 1,
            "name": {"forename": "Zoé ", "surname": "Ray"},
            "dob": "1990-01-31",
        },
        {"driverId": 2, "name": {"surname": "Solo"}, "dob": "1990-02-30", "url": "x"},
    ),
    "lap_times/part_1.csv": "1,1,1,1,1:30.000,90000\n1,1,1,1,1:30.000,90000\n",
    "lap_times/part_2.csv": ",2,1,,\\N,\n",
    "pit_stops.json": json.dumps(
        [
            {"raceId": 1, "driverId": 1, "duration": 23.5, "milliseconds": 23500},
            {"raceId": 1, "driverId": 2, "duration": "1:02.500", "milliseconds": 62500},
        ],
        indent=2,
    ),
    "results.json": _lines(
        _WINNING_RESULT,
        _WINNING_RESULT
        | {"resultId": 2, "driverId": 2, "position": 11, "points": 0, "statusId": 2},
        _WINNING_RESULT | {"resultId": 3, "raceId": 5000},
        {"resultId": 4},
    ),
    "qualifying/part_1.json": json.dumps(
        [{"qualifyId": 1, "q1": "1:29.000", "q2": ""}], indent=2
    ),
    "qualifying/part_2.json": json.dumps({"qualifyId": 2, "q1": "\\N"}, indent=2),
}
ROW_COUNTS = {
    "circuits": 2,
    "races": 2,
    "constructors": 1,
    "drivers": 2,
    "lap_times": 3,
    "pit_stops": 2,
    "results": 4,
    "qualifying": 2,
}


def write_delivery(
    raw_dir: Path, file_date: str | None = "2021-03-21", changed: dict | None = None
) -> Delivery:
    """Write the delivery files, with any overrides from ``changed``, and return the ``Delivery``."""
    for name, text in (FILES | (changed or {})).items():
        path = raw_dir / (file_date or "") / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return Delivery(str(raw_dir), file_date, "timing desk")
