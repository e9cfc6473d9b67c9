"""Sync the cities table with the manually maintained city list."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import FIXED_CLOCK, audit_timestamp
from skyledger.functions.globe import VALID_COORDINATES_SQL
from skyledger.functions.numbers import round_to_decimal
from skyledger.functions.rules import city_entry_rules
from skyledger.operators.copies import latest_per_key
from skyledger.operators.ranking import with_row_index
from skyledger.plans.setup import validate_cities
from skyledger.schemas import COORDINATE, COORDINATES
from skyledger.session import run_concurrently
from skyledger.sources.scratch import materialize
from skyledger.sources.store import Store, create_working_copy
from skyledger.sources.tables import Tables


def add_listed_cities(
    store: Store, city_list: DataFrame, now: datetime | None = None
) -> None:
    """Insert new cities from the list, assigning sequential ids in list order.

    Valid entries are deduplicated by name, keeping the first. Invalid entries are quarantined with
    the rules they violate. Existing cities are never updated, so seeding is idempotent. The names
    and ids of merged cities are not reused.
    """
    violations = [
        F.when(is_violated, rule) for rule, is_violated in city_entry_rules().items()
    ]
    validated = city_list.withColumn("reason", F.concat_ws(", ", *violations))
    existing = store.cities.read()
    reserved = existing.unionByName(
        store.merged_cities.read(), allowMissingColumns=True
    )
    first_entries = (
        validated.filter("reason = ''")
        .groupBy("city_name")
        .agg(
            F.min("list_pos").alias("list_pos"),
            *[F.min_by(name, "list_pos").alias(name) for name in COORDINATES],
        )
        .join(reserved, "city_name", "left_anti")
    )
    next_id = reserved.selectExpr("coalesce(max(city_id), 0) + 1").scalar()
    new_cities = materialize(
        with_row_index(first_entries, "list_pos", "nth").select(
            (next_id + F.col("nth")).alias("city_id"),
            "city_name",
            *_rounded_coordinates(),
            audit_timestamp(now).alias("created_at"),
        )
    )
    validate_cities(existing.unionByName(new_cities))
    run_concurrently(
        store.spark,
        lambda: store.cities.insert_missing(new_cities),
        lambda: store.quarantined_entries.upsert(validated.filter("reason != ''")),
    )


def correct_coordinates(store: Store, city_list: DataFrame) -> DataFrame:
    """Update each city to its last valid coordinates in the list and return the changed cities.

    City ids are preserved, so the readings need no update.
    """
    valid_entries = city_list.filter(VALID_COORDINATES_SQL)
    corrections = latest_per_key(
        valid_entries, ["city_name"], ["list_pos"], COORDINATES
    )
    existing = store.cities.read().withColumnsRenamed(
        {name: f"old_{name}" for name in COORDINATES}
    )
    updated = materialize(
        existing.join(
            corrections.select("city_name", *_rounded_coordinates()), "city_name"
        )
        .filter("latitude != old_latitude OR longitude != old_longitude")
        .drop("old_latitude", "old_longitude")
    )
    store.cities.upsert(updated)
    return updated


def _rounded_coordinates() -> list[Column]:
    return [round_to_decimal(name, COORDINATE).alias(name) for name in COORDINATES]


def seed_cities(
    spark: SparkSession, data_dir: str, now: datetime = FIXED_CLOCK
) -> DataFrame:
    """Insert new cities from the city list and return the cities table."""
    store = create_working_copy(spark, data_dir, "cities")
    add_listed_cities(store, Tables(spark, data_dir).city_config, now)
    return store.cities.read()


def correct_city_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the listed coordinates and return the cities table with a ``changed`` flag."""
    store = create_working_copy(spark, data_dir, "cities")
    updated = correct_coordinates(store, Tables(spark, data_dir).city_config)
    change_flags = updated.selectExpr("city_id", "true AS changed")
    return (
        store.cities.read()
        .join(change_flags, "city_id", "left")
        .fillna({"changed": False})
    )
