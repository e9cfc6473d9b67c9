"""Test load job output, run logs, reports and rerun behaviour against an on-disk store."""

from pathlib import Path

import pytest

from skyledger.analytics.views import publish_views
from skyledger.plans import loads
from skyledger.plans.backfill import run_backfill
from skyledger.plans.daily import run_daily_load
from skyledger.plans.moving_averages import (
    refresh_moving_averages,
    store_moving_averages,
)
from skyledger.plans.recovery import resume_runs
from skyledger.plans.run_log import merge_events
from skyledger.plans.stages import run_clean, run_extract, run_upsert
from skyledger.plans.wind import add_wind
from skyledger.schemas import READINGS
from skyledger.sources.keyed_table import KeyedTable
from skyledger.sources.store import Store
from skyledger.sources.tables import Tables
from tests.builders import (
    EARLIER,
    NOW,
    body,
    day,
    event,
    frame,
    append_rows,
    reading,
    record,
    response,
    collect_rows,
)


def means(store: Store) -> list[tuple]:
    return collect_rows(store.readings.read(), "city_id", "reading_date", "temp_mean_c")


@pytest.fixture
def landing(tmp_path):
    responses = [
        response(1, body({day(0): 27.15}, high=41.0), run=1),
        response(2, body({day(0): None}), "Birch", run=1),
        response(3, body({day(1): 20.0}), run=2, when=day(1)),
        response(4, None, "Birch", run=2, status=503, when=day(1)),
        response(
            5,
            body({day(-40): 21.0, day(0): 22.0, day(1): None}),
            run=3,
            kind="backfill",
        ),
        response(6, body({day(0): 23.0}), "Oak", run=4, kind="backfill"),
    ]
    return append_rows(tmp_path, "api_payloads", responses * 2)


def test_daily_load_is_all_or_nothing_per_run_and_idempotent(store, landing):
    for _ in range(2):
        report = run_daily_load(store, landing, NOW)

    error_message = "http_error: response 4, HTTP status 503"
    assert str(report) == "loaded 1 records and rejected 1; 1 of 2 runs failed"
    assert collect_rows(report.failed_runs) == [(2, error_message)]
    assert means(store) == [(1, day(0), 27.2)]
    assert collect_rows(store.load_runs.read()) == [
        (1, NOW, NOW, "success", 1, None, 1),
        (2, NOW, NOW, "failed", None, error_message, None),
    ]
    assert collect_rows(store.rejected_records.read(), "city_name", "reason") == [
        ("Birch", "missing value for temp_mean_c")
    ]
    assert collect_rows(store.outlier_warnings.read(), "payload_seq", "kind") == [
        (1, "high")
    ]


def test_non_string_date_fails_run_only_if_record_is_otherwise_valid(store, tmp_path):
    responses = [
        response(
            run,
            body({day(0): 20.0 + run, day(1): mean}, time=[str(day(0)), 7]),
            run=run,
        )
        for run, mean in ((1, None), (2, 25.0))
    ]
    report = run_daily_load(
        store, append_rows(tmp_path, "api_payloads", responses), NOW
    )
    assert means(store) == [(1, day(0), 21.0)]
    assert collect_rows(report.failed_runs) == [(2, "not a YYYY-MM-DD date: 7")]


def test_run_date_selects_runs_for_previous_day(store, landing):
    run_daily_load(store, landing, NOW, run_date=day(1))
    assert collect_rows(store.load_runs.read(), "run_id", "status") == [(1, "success")]


@pytest.mark.parametrize(
    ("error", "logged"),
    [
        (OSError("disk full"), ("failed", NOW, "OSError: disk full")),
        (SystemExit(), ("running", None, None)),
    ],
)
def test_interrupted_load_is_logged_and_can_be_rerun(
    store, landing, monkeypatch, error, logged
):
    def raise_error(*_):
        raise error

    with monkeypatch.context() as patch, pytest.raises(type(error)):
        patch.setattr(loads, "write_readings", raise_error)
        run_daily_load(store, landing, NOW)
    assert (
        collect_rows(store.load_runs.read(), "status", "finished_at", "error_message")
        == [logged] * 2
    )
    assert means(store) == []

    run_daily_load(store, landing, NOW)
    assert collect_rows(store.load_runs.read(), "run_id", "status") == [
        (1, "success"),
        (2, "failed"),
    ]
    assert means(store) == [(1, day(0), 27.2)]


@pytest.mark.parametrize(
    ("table", "status", "n_stored"),
    [
        ("rejected_records", "failed", 0),
        ("outlier_warnings", "failed", 0),
        ("refused_runs", "failed", 0),
        ("moving_averages", "running", 1),
    ],
)
def test_run_with_stored_readings_is_not_logged_as_failed(
    spark, store, landing, monkeypatch, table, status, n_stored
):
    original_replace_partitions = KeyedTable.replace_partitions

    def fail_on_one_table(target, rows):
        if target.path == getattr(store, table).path:
            raise OSError("fault made up for the test")
        original_replace_partitions(target, rows)

    if table == "moving_averages":
        store_moving_averages(store, frame(spark, "readings", [reading(2, day(0))]))
    monkeypatch.setattr(KeyedTable, "replace_partitions", fail_on_one_table)
    with pytest.raises((OSError, loads.IncompleteLoadError)):
        run_daily_load(store, landing, NOW)
    assert collect_rows(store.load_runs.read(), "status") == [(status,)] * 2
    assert len(means(store)) == n_stored


def test_reloading_old_responses_preserves_corrections(store, landing):
    for job in (run_daily_load, run_backfill, run_daily_load):
        job(store, landing, NOW)
    assert means(store) == [(1, day(-40), 21.0), (1, day(0), 22.0)]


def test_moving_average_refresh_prunes_partitions_outside_window(spark, store):
    days = [*range(-330, -320), *range(-200, -197), -3, -2, -1]
    store_moving_averages(
        store, frame(spark, "readings", [reading(1, day(n), 20.0) for n in days])
    )
    (old_file,) = Path(store.moving_averages.path).glob(
        "*/reading_month=2025-08-01/*/*.parquet"
    )
    old_file.write_bytes(b"made unreadable for the test")
    changed = refresh_moving_averages(
        store, frame(spark, "readings", [reading(1, day(0), 27.0)])
    )
    assert collect_rows(changed, "reading_date", "temp_7day_avg_c") == [(day(0), 21.0)]


def test_backfill_overwrites_existing_readings_without_logging_runs(
    spark, store, landing
):
    store.readings.upsert(
        frame(spark, "readings", [reading(1, day(0)), reading(1, day(1))])
    )
    report = run_backfill(store, landing, NOW)
    assert means(store) == [(1, day(-40), 21.0), (1, day(0), 22.0), (1, day(1), 27.0)]
    assert (report.rows_loaded, report.rows_rejected) == (2, 1)
    assert collect_rows(report.failed_runs) == [(4, "unknown city: Oak")]
    assert store.load_runs.read().isEmpty()


def test_upsert_keeps_latest_valid_record_and_updates_views(spark, store):
    store.readings.upsert(
        frame(spark, "readings", [reading(1, day(n)) for n in range(3)])
    )
    publish_views(spark, store.root)
    batch = [
        record(1, day(1), 28.0),
        record(2, day(2), None),
        record(4, day(3), 25.5),
        record(3, day(3), 25.0),
        record(5, day(3), None),
        record(6, day(3), 10.0, run=2),
        record(7, "2026-02-30", run=2),
        record(8, day(3), high=999.95, run=3),
    ]
    report = run_upsert(store, frame(spark, "raw_records", batch * 2), NOW)

    assert collect_rows(
        store.readings.read(), "reading_date", "temp_mean_c", "loaded_at"
    ) == [
        (day(0), 27.0, EARLIER),
        (day(1), 28.0, NOW),
        (day(2), 27.0, EARLIER),
        (day(3), 25.5, NOW),
    ]
    assert (report.rows_loaded, report.rows_rejected) == (3, 2)
    assert collect_rows(report.failed_runs) == [
        (2, "not a YYYY-MM-DD date: 2026-02-30"),
        (3, "measure too large: Alder 2026-07-04"),
    ]
    changes = spark.sql("SELECT temp_change_c FROM v_day_over_day_change")
    assert collect_rows(changes, ordered=True) == [(None,), (1.0,), (-1.0,), (-1.5,)]


def test_resume_finalizes_interrupted_runs_and_is_idempotent(spark, store):
    events = [event(run, run, "running") for run in (1, 2, 3, 4)] + [
        event(5, 2, "success", 1, 1)
    ]
    for _ in range(2):
        merge_events(store, frame(spark, "run_events", events))
    store.readings.upsert(frame(spark, "readings", [reading(1, day(1), 22.0)]))
    raw_rows = [
        record(1, day(0), 20.0),
        record(2, day(1), 21.0),
        record(3, day(1), 22.0, run=2),
        record(4, day(0), 23.0, run=3),
        record(5, day(0), name="Oak", run=3),
    ]
    records = frame(spark, "raw_records", raw_rows)

    replayed = resume_runs(store, records, NOW)
    assert collect_rows(resume_runs(store, records, NOW)) == []
    assert collect_rows(replayed, "ingest_seq", "written") == [(1, True), (2, False)]
    assert means(store) == [(1, day(0), 20.0), (1, day(1), 22.0)]
    assert collect_rows(
        store.load_runs.read(), "run_id", "status", "rows_loaded", "error_message"
    ) == [
        (1, "success", 2, None),
        (2, "success", 1, None),
        (3, "failed", None, "unknown city: Oak"),
        (4, "failed", None, "no records to resume"),
    ]


def test_incremental_moving_averages_match_full_recomputation(spark, store, tmp_path):
    history = [
        reading(c, day(9 * n), (n * n + c) % 31) for c in (1, 2) for n in range(40)
    ]
    batch = [
        record(1, day(99), 50.0),
        record(2, day(130), 60.0),
        record(3, day(-5), name="Birch"),
    ]
    store.readings.upsert(frame(spark, "readings", history))
    store_moving_averages(store, store.readings.read())

    run_upsert(store, frame(spark, "raw_records", batch))

    reference_store = Store(spark, str(tmp_path / "fresh"))
    store_moving_averages(reference_store, store.readings.read())
    assert collect_rows(store.moving_averages.read()) == collect_rows(
        reference_store.moving_averages.read()
    )
    assert refresh_moving_averages(store, store.readings.read()).isEmpty()

    corrected = frame(spark, "readings", [reading(2, day(99), 50.0)])
    assert collect_rows(
        refresh_moving_averages(store, corrected), "city_id", "reading_date"
    ) == [(2, day(99 + 9 * n)) for n in range(7)]


def test_wind_column_is_preserved_across_loads_and_backward_compatible(spark, store):
    store.readings.upsert(
        frame(spark, "readings", [reading(1, day(n)) for n in (-1, 0, 1)])
    )
    wind_payload = body(
        {day(0): 1.0, day(1): 1.0, day(5): 1.0}, wind_speed_max=[12.25, 7, 9]
    )
    for _ in range(2):
        add_wind(store, frame(spark, "api_payloads", [response(1, wind_payload)]))
    run_upsert(
        store, frame(spark, "raw_records", [record(1, day(1), 20.0), record(2, day(2))])
    )

    assert collect_rows(
        store.readings.read(), "reading_date", "temp_mean_c", "wind_max_kmh"
    ) == [
        (day(-1), 27.0, None),
        (day(0), 27.0, 12.3),
        (day(1), 20.0, 7.0),
        (day(2), 27.0, None),
    ]
    assert Tables(spark, store.root).readings.toArrow().column_names == READINGS.names


def test_extract_stage_distinguishes_invalid_from_empty_responses(spark, tmp_path):
    responses = [
        response(1, body({day(0): 1.0})),
        response(2, body({})),
        response(3, "{}"),
    ]
    result = run_extract(frame(spark, "api_payloads", responses), str(tmp_path / "out"))
    assert collect_rows(result.records, "payload_seq") == [(1,)]
    assert collect_rows(result.unsound, "payload_seq", "verdict") == [(3, "no_daily")]
    assert result.n_unsound == 1


def test_clean_stage_partitions_records_into_valid_and_rejected(spark, tmp_path):
    records = [
        record(1, day(0)),
        record(2, None, name=None),
        record(3, day(0), rain=-1.0),
    ]
    result = run_clean(frame(spark, "raw_records", records * 2), str(tmp_path / "out"))
    assert (result.n_valid, result.n_rejected) == (2, 1)
    rejected = spark.read.parquet(str(tmp_path / "out" / "side=rejected"))
    assert collect_rows(rejected, "ingest_seq", "reason") == [
        (3, "negative rainfall_mm (-1.0)")
    ]
