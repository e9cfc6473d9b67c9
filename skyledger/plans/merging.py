"""Merge duplicate cities that have different names but identical coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from skyledger.operators.copies import latest_per_key
from skyledger.plans.moving_averages import recompute_moving_averages
from skyledger.schemas import COORDINATES, READING_KEY, READINGS
from skyledger.session import run_concurrently
from skyledger.sources.scratch import materialize
from skyledger.sources.store import Store, create_working_copy


def merge_colocated_cities(store: Store) -> None:
    """Merge cities with identical coordinates, reassigning their readings to the lowest city id.

    For each date, the most recently loaded row is kept in full, with ties going to the lowest id.
    Its original city is recorded in ``source_city_id``, and the duplicates are quarantined. Rows
    are copied before deletion and cities are deleted last, so an interrupted merge can be rerun.
    """
    cities = store.cities.read()
    locations = cities.groupBy(COORDINATES).agg(
        F.min("city_id").alias("surviving_city_id"), F.expr("count(*) AS n_cities")
    )
    colocated = cities.join(materialize(locations.filter("n_cities > 1")), COORDINATES)
    colocated = materialize(
        colocated.select("city_id", "city_name", "surviving_city_id")
    )
    duplicate_cities = colocated.filter("city_id != surviving_city_id")

    store.readings.add_column("source_city_id", LongType())
    value_cols = [
        name for name in store.readings.schema.names if name not in READING_KEY
    ]
    candidates = materialize(
        _with_source_city_id(store.readings.read()).join(colocated, "city_id")
    )
    remapped = candidates.withColumn("city_id", F.col("surviving_city_id"))
    order_by = ["loaded_at", "~source_city_id"]
    deduplicated = materialize(
        latest_per_key(remapped, READING_KEY, order_by, value_cols)
    )
    duplicate_readings = (
        candidates.join(deduplicated, ["source_city_id", "reading_date"], "left_anti")
        .withColumn("city_id", F.col("source_city_id"))
        .selectExpr(
            *READINGS.names, "'lost in the merge into ' || surviving_city_id AS reason"
        )
    )
    run_concurrently(
        store.spark,
        lambda: store.merged_cities.insert_missing(duplicate_cities),
        lambda: store.quarantined_readings.insert_missing(duplicate_readings),
    )
    store.readings.upsert(deduplicated.filter("source_city_id != city_id"))
    store.readings.delete(candidates.filter("city_id != surviving_city_id"))
    recompute_moving_averages(store, colocated)
    store.cities.delete(duplicate_cities)


def _with_source_city_id(readings: DataFrame) -> DataFrame:
    return readings.withColumn(
        "source_city_id", F.coalesce("source_city_id", "city_id")
    )


def merge_duplicate_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge colocated cities and return all readings, each with its original city id."""
    store = create_working_copy(spark, data_dir, "cities", "readings")
    merge_colocated_cities(store)
    return _with_source_city_id(store.readings.read())
