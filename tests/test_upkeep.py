"""Tests for the results and idempotency of maintenance jobs on a populated store."""

import pytest

from skyledger.analytics.views import register_views, publish_views, reading_summary
from skyledger.cli import main
from skyledger.plans.cities import add_listed_cities, correct_coordinates
from skyledger.plans.merging import merge_colocated_cities
from skyledger.plans.moving_averages import store_moving_averages
from skyledger.plans.recovery import replay_rejected_runs
from skyledger.plans.repair import run_repair
from skyledger.plans.setup import create_tables, import_history
from skyledger.plans.stages import run_upsert
from skyledger.sources.keyed_table import KeyedTable
from skyledger.sources.service import records_transport
from skyledger.sources.store import Store
from skyledger.sources.tables import Tables
from tests import builders
from tests.builders import (
    EARLIER,
    NOW,
    city,
    day,
    frame,
    reading,
    record,
    collect_rows,
    write_tables,
)


def test_repair_writes_only_incomplete_days_and_isolates_failures(
    spark, store, tmp_path
):
    history = [
        reading(1, day(0)),
        reading(1, day(1), None),
        reading(1, day(3)),
        reading(1, day(7)),
    ]
    store.readings.upsert(frame(spark, "readings", history))
    api_records = [record(n, day(n), 20.05) for n in (1, 2, 3, 4)]
    api_records += [record(5, day(4), float("nan")), record(6, day(5), high=999.95)]
    transport = records_transport(frame(spark, "raw_records", api_records))
    report_df = run_repair(store, transport, str(tmp_path / "landing"), NOW)
    assert collect_rows(report_df, "reading_date", "outcome", "temp_mean_c") == [
        (day(1), "replaced", 20.1),
        (day(2), "inserted", 20.1),
        (day(4), "rejected", None),
        (day(5), "unstorable", None),
        (day(6), "unanswered", None),
    ]
    assert store.readings.read().filter("temp_mean_c = 27").count() == 3
    assert store.rejected_records.read().count() == 2


def test_replay_loads_records_for_new_cities_and_preserves_newer_readings(spark, store):
    records = [
        record(1, day(0), 20.0),
        record(2, day(0), 21.0, name="Oak"),
        record(3, day(0), 22.0, run=2),
        record(4, day(0), name="Yew", run=3),
    ]
    records_df = frame(spark, "raw_records", records)
    city_config_df = frame(
        spark, "city_config", [(1, "Oak", 1.0, 1.0), (2, "Yew", None, 1.0)]
    )
    run_upsert(store, records_df, EARLIER)
    first, second = (
        collect_rows(replay_rejected_runs(store, records_df, city_config_df, t))
        for t in (NOW, None)
    )
    assert (first, second) == ([(1, "loaded", 2, 1), (3, "refused", 0, 0)], first[1:])
    assert collect_rows(
        store.readings.read(), "city_id", "temp_mean_c", "loaded_at"
    ) == [
        (1, 22.0, EARLIER),
        (3, 21.0, NOW),
    ]
    assert collect_rows(store.refused_runs.read()) == [
        (3, EARLIER, "unknown city: Yew")
    ]


def test_rollback_reverts_only_target_run_and_persists_after_reload(
    spark, store, tmp_path
):
    history_dir = write_tables(
        tmp_path / "history", readings=[reading(1, day(0), 10.0)]
    )
    bad_records = [record(10 + n, day(n), 30.0, run=2) for n in (0, 1, 2, 40)]
    records = [record(1, day(1), 20.0), *bad_records, record(99, day(2), 24.0, run=3)]
    feed_path = builders.append_rows(tmp_path, "raw_records", records)
    assert main(["upsert", store.root, "--feed", feed_path]) == 0
    store_moving_averages(store, store.readings.read())

    snapshots = []
    for _ in range(2):
        assert (
            main(
                [
                    "roll-back",
                    store.root,
                    "2",
                    "--feed",
                    feed_path,
                    "--history",
                    history_dir,
                ]
            )
            == 0
        )
        snapshots.append(
            collect_rows(
                store.readings.read(), "reading_date", "temp_mean_c", "loaded_at"
            )
        )
    assert snapshots[0] == snapshots[1] and snapshots[0][0] == (day(0), 10.0, EARLIER)
    assert main(["upsert", store.root, "--feed", feed_path]) == 0
    assert collect_rows(
        store.moving_averages.read(), "temp_mean_c", "temp_7day_avg_c"
    ) == [
        (10.0, 10.0),
        (20.0, 15.0),
        (24.0, 18.0),
    ]


def test_interrupted_city_merge_completes_on_retry(spark, store, monkeypatch):
    def fail_delete(*_):
        raise OSError("stop made up for the test")

    newer_reading = (*reading(2, day(1), None)[:-1], NOW)
    history = [
        reading(1, day(0), 1.0),
        reading(2, day(0), 2.0),
        reading(1, day(1), 3.0),
        newer_reading,
    ]
    store.readings.upsert(
        frame(spark, "readings", [*history, reading(2, day(40), 5.0)])
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "delete", fail_delete)
        merge_colocated_cities(store)
    merge_colocated_cities(store)

    merged_df = store.readings.read()
    assert collect_rows(
        merged_df, "city_id", "reading_date", "temp_mean_c", "source_city_id"
    ) == [
        (1, day(0), 1.0, None),
        (1, day(1), None, 2),
        (1, day(40), 5.0, 2),
    ]
    quarantined_df = store.quarantined_readings.read()
    assert collect_rows(quarantined_df, "city_id", "temp_mean_c") == [
        (1, 3.0),
        (2, 2.0),
    ]
    assert collect_rows(store.merged_cities.read()) == [(2, "Birch", 1)]
    config_rows = [(1, "Birch", 0.0, 0.0), (2, "Oak", 1.0, 1.0)]
    add_listed_cities(store, frame(spark, "city_config", config_rows))
    assert collect_rows(store.cities.read(), "city_id", "city_name") == [
        (1, "Alder"),
        (3, "Oak"),
    ]


def test_views_in_another_session_reflect_writes_without_reregistering(spark, tmp_path):
    def collect_summary() -> list[tuple]:
        return collect_rows(
            reading_summary(reader_session),
            "city_name",
            "temp_7day_avg_c",
            "rainfall_rank",
        )

    store = Store(spark, str(tmp_path / "store"))
    reader_session = spark.newSession()
    max_length_name = "😀" * 50
    create_tables(store)
    publish_views(spark, store.root)
    register_views(reader_session, store.root)
    assert collect_summary() == []

    history_dir = write_tables(
        tmp_path / "history",
        cities=[city(1, max_length_name), city(2, "x" * 51)],
        readings=[reading(1, day(0), 20.0), reading(2, day(0))],
        load_runs=[(n, EARLIER, None, "s" * n, None, None) for n in (20, 21)],
    )
    store_moving_averages(store, frame(spark, "readings", [reading(9, day(0))]))
    import_history(store, Tables(spark, history_dir))
    assert collect_summary() == [(max_length_name, 20.0, 1)]
    assert collect_rows(store.moving_averages.read(), "city_id") == [(1,), (9,)]
    assert collect_rows(store.quarantined_cities.read(), "city_id", "reason") == [
        (2, "name_too_long")
    ]
    assert collect_rows(store.quarantined_runs.read(), "run_id", "reason") == [
        (21, "status_too_long")
    ]

    city_config_df = frame(
        spark, "city_config", [(1, "Alder", 1.0, 1.0), (2, max_length_name, 2.0, 2.0)]
    )
    add_listed_cities(store, city_config_df)
    correct_coordinates(store, city_config_df)
    run_upsert(store, frame(spark, "raw_records", [record(1, day(0), 25.0, rain=1.0)]))
    assert collect_summary() == [("Alder", 25.0, 1), (max_length_name, 20.0, 2)]
