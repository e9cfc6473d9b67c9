"""Generate small edge-case tables with frequent ties, boundary values and invalid data.

All data is synthetic, including the deliberately malformed response bodies and misspelt names.
The tables satisfy only the constraints of the real ones: unique keys and not-null columns.
"""

import json
import random
from datetime import date, timedelta

from skyledger.schemas import SERVICE_FIELDS
from tests.builders import EARLIER, city, day, reading

NAN, INF = float("nan"), float("inf")

_PLACES = {
    "Alder": (3.0, 101.0),
    "alder": (3.0, 101.0),
    "Birch": (3.1, 101.1),
    "Birck": (3.2, 101.25),
    "Cédar": (2.9, 100.8),
    'St. Elm\'s, "Old"': (3.35, 101.4),
    "\U0001f332 Fir": (-0.2, 179.9),
    "Ａsh": (-0.1, -180.0),
    "港": (-0.1, 180.0),
    "Hazel": (0.05, -179.85),
    "North": (90.0, 10.0),
    "North Too": (90.0, -70.0),
    "Near North": (89.9, 40.0),
    "Nowhere": (95.0, 200.0),
    "x" * 50: (-45.5, -60.25),
}
_UNKNOWN_NAMES = [
    None,
    "",
    " ALDER ",
    "Birc",
    "Cédar",
    "Fir",
    "山",
    "Hzael",
    "y" * 400,
]
_BAD_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-3-1",
    "2024-03",
    "0000-01-01",
    "2024-03-01\n",
    "today",
]
_FEED_START = date(2024, 2, 20)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for all seven tables, keyed by table name."""
    rng = random.Random(seed)
    city_ids = rng.sample([-3, 0, 2**40, *range(1, 30)], len(_PLACES))
    return {
        "cities": [
            city(i, name, *coords)
            for i, (name, coords) in zip(city_ids, _PLACES.items())
        ],
        "readings": _generate_readings(rng, [*city_ids[:-1], 99]),
        "load_runs": _generate_load_runs(rng),
        "city_config": _generate_city_config(rng),
        "api_payloads": _add_duplicates(rng, _generate_responses(rng)),
        "raw_records": _add_duplicates(rng, _generate_records(rng)),
        "run_events": _add_duplicates(rng, _generate_events(rng)),
    }


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _maybe_replace(rng: random.Random, value, replacements: list, probability: float):
    return rng.choice(replacements) if rng.random() < probability else value


def _random_boundary_timestamp(rng: random.Random, half_hours: int):
    """Return a time within a microsecond of a half-hour boundary, around UTC and UTC+8 midnight."""
    offset = timedelta(
        minutes=30 * rng.randrange(half_hours), microseconds=rng.choice([-1, 0, 0, 1])
    )
    return EARLIER - timedelta(hours=10) + offset


def _generate_readings(rng: random.Random, city_ids: list[int]) -> list[tuple]:
    rows = []
    for city_index, city_id in enumerate(city_ids):
        n_days = (
            1300
            if city_index < 2
            else 1 if city_index == 12 else rng.randrange(60, 450)
        )
        end_offset = 10 if city_index < 9 else rng.choice([-70, 0, 5])
        gap_start = rng.randrange(end_offset - n_days, end_offset)
        missing_days = (
            range(gap_start, gap_start + rng.choice([6, 7, 8, 130]))
            if city_index > 1
            else []
        )
        temperatures = [0.0, 0.0, 0.0]
        for offset in range(end_offset - n_days, end_offset):
            if rng.random() > 0.5:
                base_temps = [
                    rng.choice([-0.3, -0.2, 0.0, 0.1, 0.4, 4.8, 5.1, 9.0]),
                    30.0,
                    -1.0,
                ]
                if (
                    city_index == 1 and offset > -150
                ):  # Simulate a permanent level shift
                    base_temps[0] += 12
                jittered = [
                    value + rng.randrange(40) / 10 * (i > 0)
                    for i, value in enumerate(base_temps)
                ]
                temperatures = [
                    _maybe_replace(rng, t, [None] * 6 + [999.9, -999.9], 0.06)
                    for t in jittered
                ]
            rain = rng.choice(
                [None, 0.0, 0.0, 0.0, 0.9, 1.0, 19.9, 20.0, rng.randrange(400) / 10]
            )
            measures = {3: [21.5, None, None, 0.0], 10: [None] * 4}.get(
                city_index, [*temperatures, rain]
            )
            if n_days == 1 or (offset not in missing_days and rng.random() > 0.03):
                rows.append(reading(city_id, day(offset, _FEED_START), *measures))

    # After a long gap, add the latest readings for one known city and one with no history.
    latest_dates = [
        day(offset, date(2025, 10, 1)) for offset in (-1, 0, 1, 2, 61, 62, 91, 92)
    ]
    return rows + [
        reading(city_id, reading_date)
        for city_id in (city_ids[2], 98)
        for reading_date in latest_dates
    ]


def _generate_load_runs(rng: random.Random) -> list[tuple]:
    messages = [
        None,
        "",
        " : x",
        " Timeout : a",
        "timeout\nb: c",
        "\tTIMEOUT",
        "Échec: d",
    ]
    rows = []
    for run_id in range(-60, 20):
        started_at = _random_boundary_timestamp(rng, 6)
        duration = timedelta(
            milliseconds=rng.choice([-5, 0, 1500, 1500, rng.randrange(10**6)])
        )
        status = rng.choice(
            ["running", "success", "success", "failed", "failed", "FAILED"]
        )
        finished_at = _maybe_replace(rng, started_at + duration, [None], 0.3)
        results = rng.choice([None, 4]), rng.choice(messages)
        rows.append((run_id, started_at, finished_at, status, *results))
    return rows


def _generate_city_config(rng: random.Random) -> list[tuple]:
    edge_values = [
        None,
        NAN,
        INF,
        90.0000004,
        999.9999994,
        999.9999995,
        -1e9,
        1.0000005,
        -1.0000005,
    ]
    entries = [(name, *coords) for name, coords in _PLACES.items() if name != "Hazel"]
    for name in rng.choices(
        [*list(_PLACES)[:5], *_UNKNOWN_NAMES, "\U0001f332" * 50], k=40
    ):
        coords = _PLACES.get(name, (1.5, 2.5))
        entries.append(
            (
                name,
                *[
                    _maybe_replace(rng, degrees + 4e-7, edge_values, 0.3)
                    for degrees in coords
                ],
            )
        )
    return [
        (pos, *entry)
        for pos, entry in zip(rng.sample(range(-20, 900), len(entries)), entries)
    ]


def _random_city_name(rng: random.Random, unknown_rate: float) -> str | None:
    return _maybe_replace(
        rng, rng.choice(["Alder"] * 7 + list(_PLACES)), _UNKNOWN_NAMES, unknown_rate
    )


def _random_measures(rng: random.Random, missing_values: list) -> list:
    values = [
        rng.choice([14.99, 15.0, 30.0, 30.0, 30.04, 40.0, 40.04]),
        _maybe_replace(rng, -0.05, [15.0, 30.01], 0.2),
        rng.choice([27.15, 27.2, 27.2, -0.25, -0.0]),
        _maybe_replace(rng, 0.0, [-0.04, -0.0, 1.05, 99999.94], 0.3),
    ]
    values = [
        _maybe_replace(rng, value, [999.95, 999.94, 99999.95], 0.004)
        for value in values
    ]
    return [_maybe_replace(rng, value, missing_values, 0.04) for value in values]


def _generate_records(rng: random.Random) -> list[tuple]:
    rows = []
    for seq in range(-70, 1400):
        reading_date = _maybe_replace(
            rng, day(rng.randrange(25), _FEED_START), [date(2023, 5, 5)], 0.02
        )
        date_str = _maybe_replace(
            rng, str(reading_date), [*_BAD_DATES, "0001-01-01", "9999-12-31"], 0.015
        )
        measures = _random_measures(rng, [None, NAN, INF, -INF])
        fetched_at = _random_boundary_timestamp(rng, 40) - timedelta(
            days=rng.choice([0, 610, 671, 680])
        )
        rows.append(
            (
                seq,
                rng.randrange(150),
                _random_city_name(rng, 0.015),
                date_str,
                *measures,
                fetched_at,
            )
        )
    return rows


def _random_response_body(rng: random.Random, dates: list) -> str | None:
    columns = list(zip(*[_random_measures(rng, [None]) for _ in dates])) or [()] * 4
    daily = {"time": dates, **dict(zip(SERVICE_FIELDS.values(), map(list, columns)))}
    if rng.random() < 0.5:
        speeds = [3, 12.25, -0.04, 0, 999.94, 999.95, None, "7.5", True, [1]]
        daily["wind_speed_max"] = rng.choices(speeds, k=rng.randrange(5))
    field = rng.choice(list(daily))
    if rng.random() < 0.1:
        values = daily.pop(field)
        replacement = rng.choice(
            [None, "[]", values[1:], values + ["n/a"], values * 2, values]
        )
        daily[rng.choice([field, field, field.upper()])] = replacement
    payload = json.dumps(
        {"units": {"time": "date"}, "daily": daily}, indent=rng.choice([None, 1])
    )
    malformed = [
        None,
        "",
        "null",
        "<html>",
        payload[:-1],
        payload + "}",
        f"[{payload}]",
        '{"daily": []}',
        "{}",
    ]
    return _maybe_replace(rng, payload, malformed, 0.06)


def _generate_responses(rng: random.Random) -> list[tuple]:
    rows = []
    for seq in range(-5, 500):
        start_offset, n_days, run_id = (
            rng.randrange(20),
            rng.choice([-1, 1, 1, 3, 4]),
            rng.randrange(300),
        )
        dates = [str(day(start_offset + n, _FEED_START)) for n in range(n_days)]
        dates = [
            _maybe_replace(
                rng, date_str, [*_BAD_DATES[:3], 20240301, *dates, *dates], 0.1
            )
            for date_str in dates
        ]
        date_range = day(start_offset, _FEED_START), day(
            start_offset + n_days - 1, _FEED_START
        )
        status = _maybe_replace(rng, 200, [None, None, 399, 400, 503, 503], 0.2)
        request = (
            seq,
            run_id,
            "daily" if run_id % 3 else "backfill",
            _random_city_name(rng, 0.04),
            *date_range,
        )
        rows.append(
            (
                *request,
                _random_boundary_timestamp(rng, 40),
                status,
                _random_response_body(rng, dates),
            )
        )
    return rows


def _generate_events(rng: random.Random) -> list[tuple]:
    statuses = ["running"] * 4 + ["success"] * 3 + ["failed", "Success"]
    return [
        (
            seq,
            rng.randrange(170),
            _random_boundary_timestamp(rng, 7),
            rng.choice(statuses),
        )
        + (rng.choice([None, 0, 5, 6, 7]), rng.choice([None, "lost"]))
        for seq in range(450)
    ]
