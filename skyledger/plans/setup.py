"""Set up a store and import existing history into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analytics.views import register_views, publish_views, reading_summary
from skyledger.functions.numbers import exact_total
from skyledger.functions.rules import is_complete
from skyledger.operators.constraints import check_constraints
from skyledger.plans.moving_averages import sync_moving_averages
from skyledger.schemas import CITIES, MAX_NAME_LENGTH, MAX_STATUS_LENGTH, READING_KEY
from skyledger.session import run_concurrently
from skyledger.sources.layout import COARSE_LAYOUT, Layout
from skyledger.sources.scratch import new_folder
from skyledger.sources.store import Store
from skyledger.sources.tables import Tables


def validate_cities(cities: DataFrame) -> None:
    """Raise ``ConstraintViolation`` on duplicate ids, duplicate names or null values."""
    check_constraints(cities, "cities", [["city_id"], ["city_name"]], CITIES.names)


def create_tables(store: Store) -> None:
    """Create the cities, readings and run log tables if they do not exist."""
    run_concurrently(
        store.spark, store.cities.create, store.readings.create, store.load_runs.create
    )


def import_history(store: Store, history: Tables, limit_lengths: bool = True) -> None:
    """Import cities, readings and the run log after checking unique and not-null constraints.

    Readings of unknown cities are quarantined. With ``limit_lengths``, so are cities and runs whose
    name or status exceeds its length limit. Existing rows are not overwritten, so the import is
    safe to rerun after an interruption or after later loads.
    """
    cities = history.cities
    readings = history.readings
    runs = history.load_runs
    existing = store.cities.read()
    all_cities = existing.unionByName(cities.join(existing, "city_id", "left_anti"))
    run_concurrently(
        store.spark,
        lambda: validate_cities(all_cities),
        lambda: check_constraints(
            readings, "readings", [READING_KEY], [*READING_KEY, "loaded_at"]
        ),
        lambda: check_constraints(
            runs, "load_runs", [["run_id"]], ["run_id", "started_at", "status"]
        ),
    )

    def with_reason(df: DataFrame, reason: str) -> DataFrame:
        return df.withColumn("reason", F.lit(reason))

    name_too_long = F.lit(limit_lengths) & (F.length("city_name") > MAX_NAME_LENGTH)
    status_too_long = F.lit(limit_lengths) & (F.length("status") > MAX_STATUS_LENGTH)
    invalid_cities = with_reason(cities.filter(name_too_long), "name_too_long")
    invalid_runs = with_reason(runs.filter(status_too_long), "status_too_long")

    create_tables(store)
    store.cities.insert_missing(cities.filter(~name_too_long))
    known_cities = store.cities.read()
    orphan_readings = with_reason(
        readings.join(known_cities, "city_id", "left_anti"), "no city"
    )
    run_concurrently(
        store.spark,
        lambda: store.readings.insert_missing(
            readings.join(known_cities, "city_id", "left_semi")
        ),
        lambda: store.load_runs.insert_missing(runs.filter(~status_too_long)),
        lambda: store.quarantined_cities.insert_missing(invalid_cities),
        lambda: store.quarantined_readings.insert_missing(orphan_readings),
        lambda: store.quarantined_runs.insert_missing(invalid_runs),
    )
    sync_moving_averages(store, readings)


def monthly_inventory(readings: DataFrame) -> DataFrame:
    """Summarize readings by calendar month: counts, date range and total rainfall."""
    return readings.groupBy(
        F.trunc("reading_date", "month").alias("reading_month")
    ).agg(
        F.expr("count(*) AS n_readings"),
        F.expr("count(DISTINCT city_id) AS n_cities"),
        F.min("reading_date").alias("first_date"),
        F.max("reading_date").alias("last_date"),
        F.count_if(~is_complete()).alias("n_incomplete"),
        exact_total("rainfall_mm").alias("total_rainfall_mm"),
    )


def create_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the history into a new store and return a monthly summary of its readings."""
    store = Store(spark, new_folder(spark, "store"), Layout("month", city_buckets=1))
    import_history(store, Tables(spark, data_dir), limit_lengths=False)
    return monthly_inventory(store.readings.read())


def publish_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an empty store's views, import the history and query them from a new session."""
    store = Store(spark, new_folder(spark, "store"), COARSE_LAYOUT)
    create_tables(store)
    publish_views(spark, store.root)
    import_history(store, Tables(spark, data_dir))
    reader_session = spark.newSession()
    register_views(reader_session, store.root)
    return reading_summary(reader_session)
