"""Test fetching through the HTTP transport, using a fake service with no network access."""

import json
import uuid
from contextlib import nullcontext
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
import requests

from skyledger.analytics.completeness import find_gaps, gap_backfill_plan
from skyledger.plans import fetch as fetching
from skyledger.plans.backfill import fetch_and_load_history, fetch_and_load_requests
from skyledger.plans.daily import fetch_and_load_yesterday, run_daily_load
from skyledger.plans.fetch import fetch_runs, plan_requests
from skyledger.schemas import API_PAYLOADS
from skyledger.sources.service import http_transport
from skyledger.streaming.landing import read_landing_stream, process_available_batches
from tests.builders import NOW, city, day, frame, reading, collect_rows

TIMES_OUT, REFUSES = (
    1,
    2,
)  # Latitudes that trigger a timeout or HTTP 429 in the fake service


@pytest.fixture
def service(tmp_path):
    """Provide a fake HTTP transport, a function listing its tasks' calls, and a landing path."""
    call_log_dir = tmp_path / "calls"
    call_log_dir.mkdir()

    def fake_get(url, params, timeout):
        call = {"url": url, "timeout": timeout, **params}
        (call_log_dir / uuid.uuid4().hex).write_text(json.dumps(call, default=float))
        if params["latitude"] == TIMES_OUT:
            raise requests.Timeout
        start, end = (
            date.fromisoformat(params[key]) for key in ("start_date", "end_date")
        )
        days = [str(start + timedelta(n)) for n in range((end - start).days + 1)]
        daily = {"time": days} | dict.fromkeys(
            params["daily"].split(","), [20.0] * len(days)
        )
        status = 429 if params["latitude"] == REFUSES else 200
        return SimpleNamespace(status_code=status, text=json.dumps({"daily": daily}))

    session = nullcontext(SimpleNamespace(get=fake_get))
    return SimpleNamespace(
        transport=http_transport(
            "https://weather.invalid", 2, open_session=lambda: session
        ),
        calls=lambda: [json.loads(path.read_text()) for path in call_log_dir.iterdir()],
        landing=str(tmp_path / "landing"),
    )


def test_requests_each_city_once_and_persists_failed_responses(spark, service):
    cities = frame(
        spark, "cities", [city(n, latitude=n, longitude=9) for n in range(3)]
    )
    for _ in range(2):
        result = fetch_runs(
            cities, service.transport, service.landing, range(1, 2), day(8), now=NOW
        )

    assert (result.ok, result.n_requests, result.n_failed) == (False, 3, 2)
    assert collect_rows(result.responses, "payload_seq", "http_status") == [
        (1, 200),
        (2, None),
        (3, 429),
    ]
    assert len(service.calls()) == 3
    assert min(service.calls(), key=lambda call: call["latitude"]) == {
        "url": "https://weather.invalid",
        "timeout": 30,
        "latitude": 0,
        "longitude": 9,
        "start_date": "2026-07-08",
        "end_date": "2026-07-08",
        "daily": "temperature_2m_max,temperature_2m_min,temperature_2m_mean,precipitation_sum",
        "timezone": "Asia/Singapore",
    }


def test_backfill_and_daily_load_end_to_end(store, service):
    fetch_and_load_history(store, service.landing, service.transport, 60, NOW, day(0))
    report = fetch_and_load_yesterday(
        store, service.landing, service.transport, NOW, day(1)
    )
    assert report.rows_loaded == 2
    assert collect_rows(store.readings.read(), "city_id", "reading_date") == [
        (city_id, day(n)) for city_id in (1, 2) for n in range(-60, 1)
    ]
    assert collect_rows(store.load_runs.read(), "run_id", "status", "rows_loaded") == [
        (2, "success", 2)
    ]


def test_single_timeout_fails_entire_daily_run(spark, store, service):
    store.cities.upsert(frame(spark, "cities", [city(3, latitude=TIMES_OUT)]))
    report = fetch_and_load_yesterday(
        store, service.landing, service.transport, NOW, day(1)
    )
    assert report.n_failed_runs == 1
    assert collect_rows(store.load_runs.read(), "status") == [("failed",)]
    assert store.readings.read().isEmpty()


def test_batching_cities_isolates_timeout_to_one_run(spark, store, service):
    extra_cities = [city(3, latitude=TIMES_OUT), city(4), city(5)]
    store.cities.upsert(frame(spark, "cities", extra_cities))
    fetch_and_load_yesterday(
        store, service.landing, service.transport, cities_per_run=2
    )
    assert collect_rows(store.load_runs.read(), "run_id", "status", "rows_loaded") == [
        (1, "success", 2),
        (2, "success", 2),
        (3, "failed", None),
    ]
    assert collect_rows(store.readings.read(), "city_id") == [(1,), (2,), (4,), (5,)]


def test_backfill_fills_gaps_and_restart_sends_only_pending_requests(
    spark, store, service, monkeypatch
):
    history = [reading(city_id, day(n)) for city_id in (1, 2) for n in (0, city_id, 5)]
    store.readings.upsert(frame(spark, "readings", history))
    plan = gap_backfill_plan(spark, store.root)
    transports = [service.transport]
    monkeypatch.setattr(fetching, "RUNS_PER_UNIT", 1)
    with pytest.raises(IndexError):
        fetch_and_load_requests(
            store, service.landing, lambda r: transports.pop()(r), plan, NOW, 1
        )
    fetch_and_load_requests(store, service.landing, service.transport, plan, NOW, 1)
    assert sorted(call["start_date"] for call in service.calls()) == [
        "2026-07-02",
        "2026-07-03",
    ]
    assert find_gaps(store.readings.read()).isEmpty()


def test_stream_reads_all_partitions_and_daily_load_prunes_by_run_date(
    spark, store, service, tmp_path
):
    for n in (1, 2):
        fetch_runs(
            store.cities.read(),
            service.transport,
            service.landing,
            range(n, n + 1),
            day(n),
        )
    rows = []
    stream = read_landing_stream(spark, service.landing, API_PAYLOADS)
    process_available_batches(
        stream, str(tmp_path / "done"), lambda batch, _: rows.extend(batch.collect())
    )
    assert sorted(row.payload_seq for row in rows) == [1, 2, 3, 4]

    assert (
        old_files := [
            *Path(service.landing).glob("kind=daily/day=2026-07-01/*.parquet")
        ]
    )
    for path in old_files:
        path.write_bytes(b"made unreadable for the test")
    assert run_daily_load(store, service.landing, NOW, run_date=day(2)).rows_loaded == 2


def test_skips_and_reports_cities_with_missing_name_or_coordinates(spark):
    entries = [
        (1, "Alder", 1.0, 2.0),
        (2, None, 1.0, 2.0),
        (3, "Oak", float("nan"), 2.0),
    ]
    planned, skipped = plan_requests(frame(spark, "city_config", entries), day(8))
    assert collect_rows(planned, "run_kind", "start_date", "end_date") == [
        ("backfill", "2026-05-10", "2026-07-08"),
        ("daily", "2026-07-08", "2026-07-08"),
    ]
    assert collect_rows(skipped, "list_pos") == [(2,), (3,)]
