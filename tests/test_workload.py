"""Tests that intermediate job steps process no more rows than necessary."""

import pytest
from pyspark.sql import functions as F

from skyledger.analytics import completeness, revisions, views
from skyledger.models import homogenization, imputation, outlier_scores
from skyledger.operators import copies, versions
from skyledger.plans import rollback, stages
from skyledger.schemas import TEMPERATURES
from skyledger.sources.keyed_table import KeyedTable
from tests import builders
from tests.builders import city, day, frame, reading, record, collect_rows


@pytest.fixture
def calls_of(monkeypatch):
    """Provide a helper that spies on a function and returns a live list of each call's positional args."""

    def spy_on(target, name: str) -> list[tuple]:
        calls, original = [], getattr(target, name)

        def spy(*args, **kwargs):
            calls.append(args)
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, spy)
        return calls

    return spy_on


@pytest.fixture
def district(spark):
    """Return readings and cities DataFrames for 12 cities spaced evenly along a line.

    Each city is missing one day, and city 0 has a level shift starting on day 150.
    """
    readings = [
        reading(n, day(d), 20.0 + d % 5 + 3 * (n == 0 and d >= 150))
        for n in range(12)
        for d in range(300)
        if d != 10 + n
    ]
    cities = [city(n, longitude=n / 100) for n in range(12)]
    return frame(spark, "readings", readings), frame(spark, "cities", cities)


def test_shift_detection_compares_only_selected_neighbours(district, calls_of):
    common_days_calls = calls_of(homogenization, "common_days")
    assert collect_rows(homogenization.find_shifts(*district, n_neighbours=3)) == [
        (0, day(150), 3.0, 3)
    ]
    assert max(pairs_df.count() for pairs_df, _ in common_days_calls) == 12 * 3


def test_homogenization_compares_only_selected_neighbours(district, calls_of):
    common_days_calls = calls_of(homogenization, "common_days")
    status_counts_df = (
        homogenization.homogenize(*district, n_neighbours=3).groupBy("status").count()
    )
    assert collect_rows(status_counts_df) == [
        ("adjusted", 149),
        ("unchanged", 12 * 299 - 149),
    ]
    assert max(pairs_df.count() for pairs_df, _ in common_days_calls) == 12 * 3


def test_rollback_groups_only_affected_days_and_writes_readings_once(
    spark, store, calls_of
):
    good_records = [record(n, day(n)) for n in range(50)]
    bad_records = [record(100, day(0), 30.0, run=2), record(101, day(60), run=2)]
    records_df = frame(spark, "raw_records", good_records + bad_records)
    run_ids_df = spark.range(2, 3).toDF("run_id")
    stages.run_upsert(store, records_df)
    group_by_calls = calls_of(type(records_df), "groupBy")
    write_calls = calls_of(KeyedTable, "_write")
    reverted_df = rollback.revert_runs(
        store, run_ids_df, records_df, frame(spark, "readings", [])
    )
    assert collect_rows(reverted_df, "action", "temp_mean_c") == [
        ("removed", None),
        ("restored", 27.0),
    ]
    assert [
        df.count() for df, *_ in group_by_calls if "is_withdrawn" in df.columns
    ] == [3]
    assert [table.path for table, _ in write_calls].count(store.readings.path) == 1


def test_flatline_detection_groups_only_consecutive_identical_readings(spark, calls_of):
    means = [*range(40), *[50] * 5, *range(40)]
    readings_df = frame(
        spark, "readings", [reading(1, day(n), mean) for n, mean in enumerate(means)]
    )
    group_by_calls = calls_of(type(readings_df), "groupBy")
    flatlines = collect_rows(
        completeness.find_flatlines(readings_df), "start_date", "n_days", *TEMPERATURES
    )
    assert flatlines == [(day(40), 5, 32.0, 23.0, 50.0)]
    assert [df.count() for df, *_ in group_by_calls] == [5]


def test_imputation_compares_only_selected_neighbours(district, calls_of):
    common_days_calls = calls_of(imputation, "common_days")
    imputed_df = imputation.estimate_from_neighbours(*district, n_neighbours=2)
    assert collect_rows(imputed_df)[2:] == [
        (n, day(10 + n), 2, 20 + n % 5, "filled") for n in range(2, 12)
    ]
    assert max(pairs_df.count() for pairs_df, _ in common_days_calls) == 12 * 2


def test_cleaning_deduplicates_only_repeated_records(spark, tmp_path, calls_of):
    records = [record(n, day(n), rain=-1.0 if n < 10 else 0.0) for n in range(200)]
    feed_df = frame(spark, "raw_records", records + records[::50])
    dedup_calls = calls_of(type(feed_df), "dropDuplicates")
    for _ in range(2):
        result = stages.run_clean(feed_df, str(tmp_path / "clean"))
        assert (result.n_valid, result.n_rejected) == (190, 10)
    assert [df.count() for df, _ in dedup_calls] == [8, 8]


def test_deduplicate_feed_removes_any_number_of_duplicates(spark):
    ingest_seqs = [None, -(2**63), 2**63 - 1, *range(-200, 200)]
    repeat_counts = {
        None: 2,
        -(2**63): 2,
        -65: 3,
        -1: 2,
        0: 4,
        63: 2,
        64: 2,
        65: 3,
        191: 1001,
    }
    rows = [(n, str(n)) for n in ingest_seqs for _ in range(repeat_counts.get(n, 1))]
    feed_df = spark.createDataFrame(rows, "ingest_seq bigint, text string")
    assert collect_rows(copies.deduplicate_feed(feed_df)) == collect_rows(
        feed_df.distinct()
    )


def test_change_feed_rebalances_before_selecting_latest_record(
    spark, awkward_dir, capsys
):
    revisions.upsert_change_feed(spark, awkward_dir).explain()
    plan_lines = capsys.readouterr().out.splitlines()
    (max_by_index,) = [
        n for n, line in enumerate(plan_lines) if "partial_max_by" in line
    ]
    assert "REBALANCE_PARTITIONS_BY_COL" in plan_lines[max_by_index + 1]


def test_city_summary_avoids_global_sort_of_readings(spark, awkward_dir, capsys):
    session = spark.newSession()
    views.register_views(session, awkward_dir)
    views.city_summary(session).explain()
    range_exchanges = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "rangepartitioning" in line
    ]
    assert range_exchanges and not any(
        "reading_date" in line for line in range_exchanges
    )


def test_scoring_deduplicates_only_repeated_records(spark, district, calls_of):
    readings_df, cities_df = district
    records = [record(n, day(n), name="City 1") for n in range(200)]
    feed_df = frame(spark, "raw_records", records + records[::50])
    dedup_calls = calls_of(type(feed_df), "dropDuplicates")
    scores_df = outlier_scores.score_records(
        feed_df, cities_df, outlier_scores.fit_baselines(readings_df)
    )
    assert collect_rows(scores_df.filter(F.isnotnull("score")), "ingest_seq") == [
        (n,) for n in range(200)
    ]
    assert [df.count() for df, _ in dedup_calls] == [8]


def test_only_skewed_keys_are_split_into_blocks(spark, calls_of):
    records_df = spark.range(300).selectExpr(
        "id AS seq", "if(id % 3 = 0, -1, id % 50) AS key", "id DIV 70 % 2 AS value"
    )
    block_boundary_calls = calls_of(versions, "_seams")
    versions_df = versions.build_versions_by_blocks(
        records_df, ["key"], ["value"], block_size=10
    )
    assert collect_rows(versions_df) == collect_rows(
        versions.build_versions(records_df, ["key"], ["value"])
    )
    assert [
        collect_rows(df.select("key").distinct()) for df, *_ in block_boundary_calls
    ] == [[(-1,)]]


def test_staged_load_skips_deduplication_for_distinct_records(
    spark, tmp_path, calls_of
):
    responses = [
        builders.response(1, builders.body({day(n): 27.0 for n in range(70)}))
    ] * 2
    tables_dir = builders.write_tables(
        tmp_path, cities=[city(1, "Alder")], api_payloads=responses
    )
    dedup_calls = calls_of(type(spark.range(0)), "dropDuplicates")
    assert collect_rows(stages.staged_load(spark, tables_dir), "pos") == [
        (n,) for n in range(70)
    ]
    assert [df.count() for df, _ in dedup_calls if "ingest_seq" in df.columns] == [0]
