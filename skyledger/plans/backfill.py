"""Backfill job: upsert historical readings for each city without writing a run log entry."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.dates import FIXED_CLOCK
from skyledger.plans.fetch import (
    RUN_SIZE,
    fetch_requests,
    fetch_runs,
    new_run_ids_for_all_cities,
)
from skyledger.plans.loads import LoadReport, load_responses
from skyledger.schemas import READINGS
from skyledger.sources.landed import read_landed
from skyledger.sources.service import BACKFILL_DAYS, Transport
from skyledger.sources.store import Store, create_working_copy
from skyledger.sources.tables import table_path


def run_backfill(store: Store, landing: str, now: datetime | None = None) -> LoadReport:
    """Load the backfill runs from a landing directory. Each run is all-or-nothing."""
    return load_responses(store, read_landed(store.spark, landing, "backfill"), now)


def fetch_and_load_history(
    store: Store,
    landing: str,
    transport: Transport,
    days: int = BACKFILL_DAYS,
    now: datetime | None = None,
    run_date: date | None = None,
    cities_per_run: int | None = RUN_SIZE,
) -> LoadReport:
    """Run a full backfill: fetch and load the last ``days`` complete days for every city."""
    run_ids = new_run_ids_for_all_cities(store, landing, cities_per_run)
    fetch_result = fetch_runs(
        store.cities.read(),
        transport,
        landing,
        run_ids,
        run_date,
        "backfill",
        days,
        now,
    )
    return load_responses(store, fetch_result.responses, now)


def fetch_and_load_requests(
    store: Store,
    landing: str,
    transport: Transport,
    requests: DataFrame,
    now: datetime | None = None,
    run_size: int | None = RUN_SIZE,
) -> LoadReport:
    """Backfill specific cities and date ranges, such as those in a retry plan or a gap plan."""
    fetch_result = fetch_requests(
        store, requests, transport, landing, "backfill", now, run_size
    )
    return load_responses(store, fetch_result.responses, now)


def backfill_load(
    spark: SparkSession, data_dir: str, now: datetime = FIXED_CLOCK
) -> DataFrame:
    """Load the landed backfill runs into a working copy and return all readings."""
    store = create_working_copy(spark, data_dir, "cities", "readings")
    run_backfill(store, table_path(data_dir, "api_payloads"), now)
    return store.readings.read().select(READINGS.names)
