"""Roll back the readings written by bad runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import FIXED_CLOCK, audit_timestamp
from skyledger.functions.numbers import round_to_decimal
from skyledger.operators.loading import (
    DELIVERY_KEY,
    evaluate_runs,
    loadable_records,
    to_readings,
)
from skyledger.plans.moving_averages import recompute_moving_averages
from skyledger.plans.stages import run_upsert
from skyledger.schemas import MEASURE_TYPES, MEASURES, READING_KEY
from skyledger.sources.scratch import materialize, materialize_all
from skyledger.sources.store import Store, create_working_copy
from skyledger.sources.tables import Tables


def revert_runs(
    store: Store,
    run_ids: DataFrame,
    records: DataFrame,
    history: DataFrame,
    now: datetime | None = None,
) -> DataFrame:
    """Revert the stored measures as if the raw records of the given runs had never been loaded.

    Returns each day those runs loaded, with its resulting stored measures. Its ``action`` is
    'kept' if another run has a later record, 'restored' if it falls back to an earlier record or,
    failing that, its row in the imported ``history``, and 'removed' otherwise.

    A row is modified only if it still holds the values a reverted run wrote, so the rollback is
    idempotent. The runs are recorded in ``withdrawn_runs``; later upserts and rollbacks skip them.
    """
    cities = store.cities.read()
    run_ids, outcomes = materialize_all(
        run_ids.select("run_id").distinct(), evaluate_runs(records, cities)
    )
    already_reverted = store.withdrawn_runs.read().join(run_ids, "run_id", "left_anti")
    loaded = loadable_records(records, outcomes).join(
        already_reverted, "run_id", "left_anti"
    )
    days = materialize(_find_replacements(loaded, run_ids, cities, history, now))
    store.withdrawn_runs.insert_missing(
        run_ids.withColumn("withdrawn_at", audit_timestamp(now))
    )

    current = store.readings.read_beside(days).select(
        *READING_KEY, F.array(*MEASURES).alias("held")
    )
    target_measures = F.array(*[f"successor.{name}" for name in MEASURES])
    to_revert = materialize(
        days.join(current, READING_KEY)
        .filter("action != 'kept' AND held = written")
        .filter(F.col("held") != target_measures)
    )
    restored = to_revert.filter("action = 'restored'").select(
        *READING_KEY, "successor.*"
    )
    store.readings.delete(to_revert, replacements=restored)
    recompute_moving_averages(store, days.filter("action != 'kept'"))

    stored = _filter_by_days(store.readings.read_beside(days), days).select(
        *READING_KEY, *MEASURES
    )
    return days.select(*READING_KEY, "action").join(stored, READING_KEY, "left")


def _filter_by_days(readings: DataFrame, days: DataFrame) -> DataFrame:
    """Filter readings to the keys in ``days``.

    Unlike an outer join, the semi join avoids shuffling the readings when ``days`` is small.
    """
    return readings.join(days.select(READING_KEY), READING_KEY, "left_semi")


def _find_replacements(
    loaded: DataFrame,
    run_ids: DataFrame,
    cities: DataFrame,
    history: DataFrame,
    now: datetime | None,
) -> DataFrame:
    """Return each affected day's ``written`` measures, replacement (``successor``) and action."""
    other_runs_filter = "FILTER (WHERE is_withdrawn IS NULL)"
    affected_keys = (
        loaded.join(run_ids, "run_id", "left_semi").select(DELIVERY_KEY).distinct()
    )
    days = (
        loaded.join(materialize(affected_keys), DELIVERY_KEY, "left_semi")
        .join(run_ids.withColumn("is_withdrawn", F.lit(True)), "run_id", "left")
        .groupBy(DELIVERY_KEY)
        .agg(
            F.expr("max(ingest_seq) FILTER (WHERE is_withdrawn) AS withdrawn_seq"),
            F.expr(f"max(ingest_seq) {other_runs_filter} AS other_seq"),
            *[
                F.expr(f"max_by({name}, ingest_seq) AS last_{name}")
                for name in MEASURES
            ],
            *[
                F.expr(f"max_by({name}, ingest_seq) {other_runs_filter} AS {name}")
                for name in MEASURES
            ],
        )
        .filter("withdrawn_seq IS NOT NULL")
    )
    days = materialize(to_readings(days, cities))
    original_row = F.struct(*MEASURES, "loaded_at").alias("original")
    originals = _filter_by_days(history, days).select(*READING_KEY, original_row)
    other_run_row = F.struct(*MEASURES, audit_timestamp(now).alias("loaded_at"))
    replacement = F.when(F.isnull("other_seq"), F.col("original")).otherwise(
        other_run_row
    )
    written = [
        round_to_decimal(f"last_{name}", dtype) for name, dtype in MEASURE_TYPES.items()
    ]
    action = F.when(F.expr("other_seq > withdrawn_seq"), "kept").when(
        replacement.isNull(), "removed"
    )
    return days.join(originals, READING_KEY, "left").select(
        *READING_KEY,
        F.array(*written).alias("written"),
        replacement.alias("successor"),
        action.otherwise("restored").alias("action"),
    )


def roll_back_runs(
    spark: SparkSession, data_dir: str, now: datetime = FIXED_CLOCK
) -> DataFrame:
    """Load the raw records, then roll back every run that has a 'failed' event."""
    tables = Tables(spark, data_dir)
    store = create_working_copy(spark, data_dir, "cities", "readings")
    run_upsert(store, tables.raw_records, now)
    failed = tables.run_events.filter("status = 'failed'")
    return revert_runs(store, failed, tables.raw_records, tables.readings, now)
