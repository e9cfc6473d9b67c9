"""Test upserts into partitioned Parquet, store setup and city table maintenance."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from skyledger.analytics.trends import scan_date_range
from skyledger.operators.constraints import ConstraintViolation
from skyledger.plans.cities import add_listed_cities, correct_coordinates
from skyledger.plans.setup import import_history
from skyledger.sources.layout import Layout
from skyledger.sources.scratch import materialize, materialize_all, scratch_scope
from skyledger.sources.store import Store
from skyledger.sources.tables import Tables
from tests.builders import (
    EARLIER,
    NOW,
    city,
    day,
    frame,
    reading,
    collect_rows,
    write_tables,
)

JUNE_30 = day(-1)


@pytest.fixture
def two_months(spark, store):
    store.readings.upsert(
        frame(spark, "readings", [reading(1, JUNE_30), reading(1, day(0))])
    )
    return store


def list_june_partition_files(store: Store) -> list[Path]:
    return sorted(
        Path(store.readings.path).glob("*/reading_month=2026-06-01/*/*.parquet")
    )


def test_upsert_rewrites_only_affected_partitions(spark, two_months):
    before = list_june_partition_files(two_months)
    july_rows = [reading(1, day(0), mean=20.0), reading(2, day(0))]
    two_months.readings.upsert(frame(spark, "readings", july_rows))
    assert list_june_partition_files(two_months) == before != []
    assert collect_rows(
        two_months.readings.read(), "city_id", "reading_date", "temp_mean_c"
    ) == [
        (1, JUNE_30, 27.0),
        (1, day(0), 20.0),
        (2, day(0), 27.0),
    ]


def test_reopened_store_keeps_layout_and_upsert_rewrites_only_affected_bucket(
    spark, tmp_path
):
    history = [reading(c, day(400 * n)) for c in range(30) for n in range(2)]
    initial_store = Store(spark, str(tmp_path), Layout("year", 3))
    initial_store.readings.upsert(frame(spark, "readings", history))
    before = set(tmp_path.rglob("part-*.parquet"))
    store = Store(spark, str(tmp_path))
    store.readings.upsert(
        frame(spark, "readings", [reading(7, day(n), 1.0) for n in (0, 400)])
    )
    assert (len(before), len(before & set(tmp_path.rglob("part-*.parquet")))) == (6, 4)
    assert store.readings.read().count() == len(history)


def test_delete_can_empty_a_partition(spark, two_months):
    two_months.readings.delete(frame(spark, "readings", [reading(1, JUNE_30)]))
    for readings in (
        two_months.readings.read(),
        Tables(spark, two_months.root).readings,
    ):
        assert collect_rows(readings, "reading_date") == [(day(0),)]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        (scoped_df,) = materialize_all(spark.range(1))
    assert not any(
        Path(path.removeprefix("file:")).exists() for path in scoped_df.inputFiles()
    )
    assert unscoped_df.count() == 1


def test_failed_write_leaves_existing_rows_readable(two_months):
    before = collect_rows(two_months.readings.read())
    fails_in_july = F.when(F.month("reading_date") == 7, F.raise_error("lost task"))
    with pytest.raises(SparkRuntimeException, match="lost task"):
        two_months.readings.replace_partitions(
            two_months.readings.read().withColumn(
                "loaded_at", fails_in_july.otherwise(NOW)
            )
        )
    assert collect_rows(two_months.readings.read()) == before


def test_opening_store_recovers_partition_from_interrupted_commit(spark, two_months):
    before = collect_rows(two_months.readings.read())
    table_dir = Path(two_months.readings.path)
    june_dir = list_june_partition_files(two_months)[0].parents[1]
    staged, incomplete = (
        table_dir / f".spark-staging-{n}" / "reading_year=2026" for n in (1, 2)
    )
    staged.mkdir(parents=True)
    shutil.copytree(june_dir, incomplete / "reading_month=2026-05-01")
    (incomplete.parent / "_temporary").mkdir()
    june_dir.rename(staged / june_dir.name)

    assert collect_rows(Store(spark, two_months.root).readings.read()) == before


def test_date_range_scan_prunes_partitions(spark, two_months):
    for path in list_june_partition_files(two_months):
        path.write_bytes(b"made unreadable for the test")
    actual = scan_date_range(spark, two_months.root, day(0), day(20))
    assert collect_rows(actual, "city_name", "reading_date") == [("Alder", day(0))]


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    (scratch_file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in scratch_file


def test_import_is_idempotent_and_preserves_later_loads(spark, tmp_path):
    history_dir = write_tables(
        tmp_path / "history",
        cities=[city(1)],
        readings=[
            reading(1, day(0)),
            reading(1, day(1), mean=None),
            reading(7, day(0)),
        ],
        load_runs=[(1, EARLIER, None, "running", None, None)],
    )
    store = Store(spark, str(tmp_path / "new"))
    import_history(store, Tables(spark, history_dir))
    store.readings.upsert(frame(spark, "readings", [reading(1, day(0), mean=20.0)]))
    import_history(store, Tables(spark, history_dir))

    assert collect_rows(store.readings.read(), "reading_date", "temp_mean_c") == [
        (day(0), 20.0),
        (day(1), None),
    ]
    assert collect_rows(store.quarantined_readings.read(), "city_id", "reason") == [
        (7, "no city")
    ]
    assert (store.cities.read().count(), store.load_runs.read().count()) == (1, 1)


@pytest.mark.parametrize(
    ("tables", "complaint"),
    [
        (
            {"cities": [city(1, "Alder"), city(2, "Alder")]},
            "cities.*repeated key.*Alder",
        ),
        (
            {"readings": [reading(1, day(0)), reading(1, day(0), 1.0)]},
            "readings.*repeated key",
        ),
        ({"load_runs": [(1, None, None, "running", None, None)]}, "load_runs.*null in"),
    ],
)
def test_import_writes_nothing_on_constraint_violation(
    spark, tmp_path, tables, complaint
):
    history = Tables(
        spark, write_tables(tmp_path / "history", **{"cities": [city(1)], **tables})
    )
    with pytest.raises(ConstraintViolation, match=complaint):
        import_history(Store(spark, str(tmp_path / "new")), history)
    assert not (tmp_path / "new").exists()


def test_seeding_cities_is_idempotent(spark, store):
    entries = [
        (1, "Yew", None, 1.0),
        (2, "Alder", 5.0, 5.0),
        (4, "Oak", 1.0000005, 2.0),
        (7, "Yew", 3.0, 4.0),
        (8, "Oak", 9.0, 9.0),
        (9, "x" * 51, 1000.0, 0.0),
    ]
    for now in (NOW, EARLIER):
        add_listed_cities(store, frame(spark, "city_config", entries), now)
    assert collect_rows(
        store.cities.read(), "city_id", "city_name", "latitude", "created_at"
    ) == [
        (1, "Alder", 0.0, EARLIER),
        (2, "Birch", 0.0, EARLIER),
        (3, "Oak", 1.000001, NOW),
        (4, "Yew", 3.0, NOW),
    ]
    assert collect_rows(store.quarantined_entries.read(), "list_pos", "reason") == [
        (1, "coordinate_missing"),
        (9, "name_too_long, coordinate_overflow"),
    ]


def test_coordinate_correction_is_idempotent(spark, store):
    entries = [(1, "Alder", 1.0, 1.0), (2, "Alder", 2.0, 2.0), (3, "Alder", 91.0, 3.0)]
    city_config = frame(spark, "city_config", entries)
    assert collect_rows(correct_coordinates(store, city_config), "city_id") == [(1,)]
    assert collect_rows(correct_coordinates(store, city_config)) == []
    assert collect_rows(store.cities.read(), "city_id", "latitude") == [
        (1, 2.0),
        (2, 0.0),
    ]
