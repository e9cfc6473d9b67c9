"""Incrementally maintain the materialized moving averages table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.loading import readings_to_load
from skyledger.operators.series import date_window, moving_avg
from skyledger.schemas import READING_KEY
from skyledger.session import run_concurrently
from skyledger.sources.layout import COARSE_LAYOUT
from skyledger.sources.scratch import materialize, new_folder
from skyledger.sources.store import Store
from skyledger.sources.tables import Tables


def store_moving_averages(store: Store, readings: DataFrame) -> None:
    """Compute and store moving averages for all readings. Subsequent loads refresh them."""
    store.moving_averages.upsert(_compute_moving_averages(readings))


def sync_moving_averages(store: Store, changed: DataFrame) -> None:
    """Refresh the averages, if materialized, from the stored readings for the ``changed`` keys."""
    if store.moving_averages.has_files():
        readings = store.readings.read_beside(changed).join(
            changed, READING_KEY, "left_semi"
        )
        refresh_moving_averages(
            store, materialize(readings.select(*READING_KEY, "temp_mean_c"))
        )


def recompute_moving_averages(store: Store, cities: DataFrame) -> None:
    """Recompute the averages, if materialized, for cities whose readings may have been deleted."""
    if store.moving_averages.has_files():
        city_ids = materialize(cities.select("city_id").distinct())
        readings = store.readings.read().join(city_ids, "city_id", "left_semi")
        store.moving_averages.replace_cities(
            city_ids, _compute_moving_averages(readings)
        )


def _compute_moving_averages(readings: DataFrame) -> DataFrame:
    average = moving_avg(date_window()).alias("temp_7day_avg_c")
    return readings.select(*READING_KEY, "temp_mean_c", average)


def refresh_moving_averages(store: Store, loaded: DataFrame) -> DataFrame:
    """Incrementally update the stored averages from newly loaded readings.

    Upserts and returns only rows that are new or whose mean or average changed. A changed reading
    affects at most the next six rows, so only the range around the loaded dates is recomputed.
    """
    existing = store.moving_averages.around(loaded).withColumnsRenamed(
        {"temp_mean_c": "old_mean_c", "temp_7day_avg_c": "old_avg_c"}
    )
    # Union existing and new rows so the aggregation and the window share one shuffle by city.
    combined = existing.unionByName(
        loaded.select(*READING_KEY, "temp_mean_c"), allowMissingColumns=True
    )
    changed = materialize(
        combined.repartition("city_id")
        .groupBy(READING_KEY)
        .agg(
            *[
                F.max(name).alias(name)
                for name in combined.columns
                if name not in READING_KEY
            ]
        )
        .withColumn("temp_mean_c", F.coalesce("temp_mean_c", "old_mean_c"))
        .withColumns(
            {
                "temp_7day_avg_c": moving_avg(date_window()),
                "is_new": F.isnull("is_lead_in"),
            }
        )
        .filter(
            "is_new OR NOT (is_lead_in OR"
            " temp_mean_c <=> old_mean_c AND temp_7day_avg_c <=> old_avg_c)"
        )
        .select(*READING_KEY, "temp_mean_c", "temp_7day_avg_c", "old_avg_c", "is_new")
    )
    store.moving_averages.upsert(changed.drop("old_avg_c", "is_new"))
    return changed


def refresh_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moving averages inserted or updated by loading the raw records."""
    tables = Tables(spark, data_dir)
    store = Store(spark, new_folder(spark, "store"), COARSE_LAYOUT)
    loaded, _ = run_concurrently(
        spark,
        lambda: materialize(
            readings_to_load(tables.raw_records, tables.cities, ["temp_mean_c"])
        ),
        lambda: store_moving_averages(store, tables.readings),
    )
    return refresh_moving_averages(store, loaded)
