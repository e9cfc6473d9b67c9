"""Test the physical plan properties that determine how the reports scale."""

import re

import pytest
from pyspark.sql import functions as F

from skyledger.analytics.revisions import to_typed_readings
from skyledger.catalog import discover_queries
from skyledger.operators.loading import (
    evaluate_runs,
    loadable_records,
    get_latest_readings,
)
from skyledger.operators.responses import decode_responses
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import Tables

REPORTS = discover_queries("analytics") | discover_queries("models")


@pytest.fixture
def sample_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def final_plan(capsys):
    """Provide a function that executes a DataFrame and returns its final adaptive plan as text."""

    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return re.split(r"\n\+- == Initial Plan ==", capsys.readouterr().out)[0]

    return get_final_plan


@pytest.mark.parametrize(
    "name",
    [
        "moving_avg_temp",
        "day_over_day_change",
        "calendar_moving_avg",
        "year_over_year",
        "record_breaking_days",
        "temperature_anomalies",
        "heat_waves",
        "rain_spells",
        "climate_indices",
        "fill_missing_days",
        "flatlined_series",
        "seasonal_trend_model",
    ],
)
def test_series_reports_shuffle_once_and_avoid_python_udfs(
    spark, sample_dir, final_plan, name
):
    plan = final_plan(REPORTS[name](spark, sample_dir))
    assert len(re.findall(r"\bExchange ", plan)) == 1
    assert not re.search("SinglePartition|Python|loaded_at", plan)


def test_rainfall_ranking_scans_readings_once(spark, sample_dir, final_plan):
    plan = final_plan(REPORTS["city_rainfall_ranking"](spark, sample_dir))
    assert len(re.findall(r"FileScan parquet \[[^\]]*rainfall_mm", plan)) == 1


def test_date_range_filter_is_pushed_down(spark, sample_dir, final_plan):
    plan = final_plan(REPORTS["scan_date_range"](spark, sample_dir))
    assert "GreaterThanOrEqual(reading_date,2025-12-02)" in plan


@pytest.mark.parametrize(
    "report",
    [
        lambda spark, data_dir: decode_responses(Tables(spark, data_dir).api_payloads),
        REPORTS["payload_field_drift"],
        REPORTS["payload_window_check"],
        REPORTS["retry_plan"],
    ],
)
def test_response_bodies_are_not_shuffled(spark, sample_dir, capsys, report):
    report(spark, sample_dir).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert shuffle_inputs and not any("body#" in columns for columns in shuffle_inputs)


@pytest.fixture
def session(spark):
    """Create a session with auto-broadcast disabled and a 1 KB skewed partition threshold."""
    session = spark.newSession()
    for key, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="module")
def hot_dir(spark, data_root, tmp_path_factory):
    """Write a skewed copy of the sample with a third of the raw records on one city and date."""
    data_dir = tmp_path_factory.mktemp("hot")
    tables = Tables(spark, str(data_root / "sf0.001"))
    for name in ("cities", "city_config", "readings"):
        getattr(tables, name).write.parquet(f"{data_dir}/{name}.parquet")
    hot_key = {
        "city_name": tables.cities.first().city_name,
        "reading_date": "2026-01-01",
    }
    is_hot = F.col("ingest_seq") % 3 == 0
    skewed = {
        name: F.when(is_hot, value).otherwise(F.col(name))
        for name, value in hot_key.items()
    }
    records = tables.raw_records.withColumns(skewed).repartition(8)
    records.write.parquet(f"{data_dir}/raw_records.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "report",
    [
        lambda *args: to_typed_readings(
            Tables(*args).raw_records, Tables(*args).cities
        ),
        REPORTS["check_constraints"],
        REPORTS["revisions_by_age"],
        REPORTS["learned_outlier_scores"],
    ],
)
def test_raw_record_joins_use_skew_join_for_skewed_city(
    session, hot_dir, final_plan, report
):
    assert "Join(skew=true) [city_name" in final_plan(report(session, hot_dir))


def test_skewed_city_and_run_use_skew_join_when_broadcast_is_disabled(
    session, sample_dir, final_plan
):
    tables = Tables(session, sample_dir)
    records = materialize(
        tables.raw_records.repartition(8).selectExpr(
            "* EXCEPT (run_id)", "if(ingest_seq % 3 = 0, 0, run_id) AS run_id"
        )
    )
    outcomes = evaluate_runs(records, tables.cities)
    assert "Join(skew=true) [city_name" in final_plan(outcomes)
    latest = get_latest_readings(
        loadable_records(records, materialize(outcomes)), tables.cities
    )
    assert "Join(skew=true) [run_id" in final_plan(latest)
