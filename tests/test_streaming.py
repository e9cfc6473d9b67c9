"""Test that streaming results are independent of batching, ordering, duplicates and replays."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from skyledger.functions.dates import FIXED_CLOCK
from skyledger.schemas import FEEDS, READINGS
from skyledger.sources.keyed_table import KeyedTable
from skyledger.sources.store import create_working_copy
from skyledger.sources.tables import Tables
from skyledger.sql import load_statement
from skyledger.streaming import live_alerts, live_quality, live_trends
from skyledger.streaming.incremental import run_incremental_load
from skyledger.streaming.landing import read_landing_stream
from skyledger.streaming.live_folder import LiveFolder
from tests.awkward import generate_edge_case_tables
from tests.builders import NOW, body, day, append_rows, record, response, collect_rows
from tests.comparison import assert_matches_sql

STREAMING_JOBS = {
    "stream_city_trends": ("raw_records", live_trends.follow_trends),
    "stream_city_summary": ("raw_records", live_trends.follow_summary),
    "stream_quality_counts": ("raw_records", live_quality.follow_outcome_counts),
    "stream_outlier_alerts": ("raw_records", live_quality.follow_outlier_alerts),
    "stream_run_alerts": ("run_events", live_alerts.follow_run_alerts),
    "stream_fetch_outages": ("api_payloads", live_alerts.follow_outages),
}


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that writes a landing file for a feed and returns the feed's stream."""

    def append_and_stream(feed: str, rows: list[tuple]):
        return read_landing_stream(
            spark, append_rows(tmp_path, feed, rows), FEEDS[feed], files_per_batch=1
        )

    return append_and_stream


@pytest.fixture
def deliver_roughly(arrive, monkeypatch):
    """Run a job on an unordered feed in three batches, crashing after a write in the second."""
    original_write = KeyedTable.replace_partitions

    def write_and_crash(table, df):
        original_write(table, df)
        raise OSError("crash made up for the test")

    def run_with_crash(feed: str, job):
        rows = generate_edge_case_tables()[feed]
        job(arrive(feed, rows[:-160]))
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(KeyedTable, "replace_partitions", write_and_crash)
            job(arrive(feed, rows[-160:-25]))
        return job(arrive(feed, rows[-25:]))

    return run_with_crash


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_streaming_job_recovers_from_crash(
    spark, awkward_dir, tmp_path, deliver_roughly, name
):
    feed, job = STREAMING_JOBS[name]
    cities = (
        [Tables(spark, awkward_dir).cities] if name.startswith("stream_city") else []
    )
    folder = LiveFolder(spark, str(tmp_path / "live"))
    result = deliver_roughly(feed, lambda stream: job(stream, *cities, folder))
    assert_matches_sql(result, load_statement("streaming", name), awkward_dir)


def test_incremental_load_recovers_from_crash(
    spark, awkward_dir, tmp_path, deliver_roughly
):
    store = create_working_copy(spark, awkward_dir, "cities", "readings")
    checkpoint = str(tmp_path / "checkpoint")
    deliver_roughly(
        "api_payloads",
        lambda stream: run_incremental_load(store, stream, checkpoint, FIXED_CLOCK),
    )
    readings = store.readings.read().select(READINGS.names)
    assert_matches_sql(
        readings, load_statement("streaming", "incremental_load"), awkward_dir
    )
    assert collect_rows(store.load_batches.read(), "batch_id") == [(0,), (1,), (2,)]


def test_load_ignores_stale_updates_and_quarantines_invalid_responses(
    store, tmp_path, arrive
):
    checkpoint = str(tmp_path / "checkpoint")
    unknown_city = response(3, body({day(0): 1.0}), "Oak")
    for responses in (
        [response(2, body({day(0): 22.0})), unknown_city],
        [response(1, body({day(0): 21.0, day(1): 21.0})), unknown_city],
    ):
        stream = arrive("api_payloads", responses)
        run_incremental_load(store, stream, checkpoint, NOW)

    assert collect_rows(store.readings.read(), "reading_date", "temp_mean_c") == [
        (day(0), 22.0),
        (day(1), 21.0),
    ]
    assert collect_rows(store.quarantined_responses.read()) == [
        (*unknown_city, "unknown city: Oak")
    ]

    paths_before = set(Path(store.root).rglob("*"))
    run_incremental_load(store, stream, checkpoint, NOW)
    assert set(Path(store.root).rglob("*")) == paths_before


def test_correction_retracts_record_high(spark, store, tmp_path, arrive):
    folder = LiveFolder(spark, str(tmp_path / "live"))
    first_batch = [
        record(1, day(-1), high=35.0, rain=1.0),
        record(2, day(0), high=44.0, rain=90.0),
    ]
    for records in (first_batch, [record(3, day(0), high=30.0, rain=0.5)]):
        stream = arrive("raw_records", records)
        summary = live_trends.follow_summary(stream, store.cities.read(), folder)
    assert collect_rows(summary) == [("Alder", 2, 1.5, 35.0, 1.0, 1)]
