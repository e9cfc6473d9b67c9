"""Reports on the run log and the run events."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import to_micros, micros_between, service_date
from skyledger.functions.rules import is_valid
from skyledger.functions.text import fold_ascii
from skyledger.operators.copies import count_where, partial_distinct_counts
from skyledger.operators.intervals import overlapping_pairs
from skyledger.operators.loading import DELIVERY_KEY
from skyledger.operators.ranking import nearest_rank_percentiles
from skyledger.operators.run_states import ALLOWED_RUN_TIME, run_states
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import Tables

_DURATION_BUCKET = timedelta(milliseconds=100)


def find_stuck_runs(
    runs: DataFrame, now: datetime | None = None, max_age: timedelta = ALLOWED_RUN_TIME
) -> DataFrame:
    """Find unfinished runs older than ``max_age`` as of ``now`` (default: the latest run start)."""
    reference_time = F.lit(now) if now else runs.select(F.max("started_at")).scalar()
    return (
        runs.filter("finished_at IS NULL")
        .withColumn("age", micros_between("started_at", reference_time))
        .filter(f"age > {to_micros(max_age)}")
        .selectExpr("run_id", "started_at", "status", "age DIV 1000000 AS age_seconds")
    )


def summarize_daily_runs(runs: DataFrame) -> DataFrame:
    """Count runs by outcome per service date, with p50 and p95 durations of successful runs."""
    runs_with_date = runs.withColumn("run_date", service_date("started_at"))
    counts = runs_with_date.groupBy("run_date").agg(
        F.expr("count(*) AS n_runs"),
        F.expr("count_if(status = 'success') AS n_success"),
        F.expr("count_if(status = 'failed') AS n_failed"),
        F.expr("count_if(finished_at IS NULL) AS n_unfinished"),
        F.expr(
            "coalesce(sum(rows_loaded) FILTER (WHERE status = 'success'), 0) AS rows_loaded"
        ),
    )
    durations = runs_with_date.withColumn(
        "duration", micros_between("started_at", "finished_at")
    ).filter("status = 'success' AND duration >= 0")
    percentiles = nearest_rank_percentiles(
        durations, ["run_date"], "duration", [50, 95], to_micros(_DURATION_BUCKET)
    ).selectExpr("run_date", "p50 / 1e6 AS p50_seconds", "p95 / 1e6 AS p95_seconds")
    return counts.join(percentiles, "run_date", "left")


def group_failures(runs: DataFrame) -> DataFrame:
    """Group failed runs by cause: the lowercased error message up to the first colon or newline."""
    failed_runs = runs.filter("status = 'failed'")
    error_prefix = fold_ascii(F.regexp_extract("error_message", r"\A[^:\n]*", 0))
    return (
        failed_runs.groupBy(
            F.coalesce(F.nullif(error_prefix, F.lit("")), F.lit("(none)")).alias(
                "cause"
            )
        )
        .agg(
            F.expr("count(*) AS n_runs"),
            F.count_distinct(service_date("started_at")).alias("n_days"),
            F.min("started_at").alias("first_at"),
            F.max("started_at").alias("last_at"),
        )
        .withColumn(
            "share", F.col("n_runs") / failed_runs.selectExpr("count(*)").scalar()
        )
    )


def find_row_count_mismatches(events: DataFrame, records: DataFrame) -> DataFrame:
    """Find successful runs whose logged row count is null or differs from their valid count."""
    logged_counts = (
        run_states(events)
        .filter("ending.status = 'success'")
        .selectExpr("run_id", "ending.rows_loaded AS logged_rows")
    )
    actual_counts = (
        partial_distinct_counts(
            records, "ingest_seq", "run_id", is_valid().alias("is_valid")
        )
        .groupBy("run_id")
        .agg(F.sum("n").alias("n_records"), count_where("is_valid").alias("n_valid"))
    )
    return (
        logged_counts.join(actual_counts, "run_id", "left")
        .fillna(0, ["n_records", "n_valid"])
        .filter("NOT logged_rows <=> n_valid")
    )


def find_write_conflicts(events: DataFrame, records: DataFrame) -> DataFrame:
    """Find pairs of concurrent runs whose records share at least one (city, date) key."""
    run_intervals = materialize(
        run_states(events)
        .selectExpr(
            "run_id AS id",
            "unix_micros(started_at) AS start",
            "unix_micros(ending.event_at) AS end",
        )
        .filter("start < end")
    )
    record_keys = records.selectExpr("run_id AS id", *DELIVERY_KEY).dropna()
    return overlapping_pairs(run_intervals, record_keys, DELIVERY_KEY).selectExpr(
        "id_a AS run_id_a",
        "id_b AS run_id_b",
        "timestamp_micros(start) AS overlap_start",
        "timestamp_micros(end) AS overlap_end",
        "n_shared_keys",
    )


def stuck_runs(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Return runs presumed to have crashed: still unfinished over an hour after starting."""
    return find_stuck_runs(Tables(spark, data_dir).load_runs, now)


def daily_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily run metrics: successes, failures, rows loaded, and p50 and p95 durations."""
    return summarize_daily_runs(Tables(spark, data_dir).load_runs)


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load failure causes with their frequency and first and last occurrence."""
    return group_failures(Tables(spark, data_dir).load_runs)


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful runs whose logged row count does not reconcile with the raw records."""
    tables = Tables(spark, data_dir)
    return find_row_count_mismatches(tables.run_events, tables.raw_records)


def conflicting_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of concurrent runs with a write conflict on the same city and date."""
    tables = Tables(spark, data_dir)
    return find_write_conflicts(tables.run_events, tables.raw_records)
