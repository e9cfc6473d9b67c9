"""The scheduled daily job: load yesterday's responses with audit logging."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import FIXED_CLOCK, load_window
from skyledger.plans.fetch import RUN_SIZE, fetch_runs, new_run_ids_for_all_cities
from skyledger.plans.loads import LoadReport, load_responses
from skyledger.plans.run_log import audited, log_status
from skyledger.schemas import READINGS
from skyledger.sources.landed import filter_by_runs, read_landed
from skyledger.sources.scratch import materialize
from skyledger.sources.service import Transport
from skyledger.sources.store import Store, create_working_copy
from skyledger.sources.tables import table_path


def run_daily_load(
    store: Store,
    landing: str,
    now: datetime | None = None,
    run_date: date | None = None,
) -> LoadReport:
    """Load all landed daily runs, or only those for the day before ``run_date`` if it is given.

    A run with an invalid response or an unstorable record loads nothing. It is logged as failed
    and listed in the report, without blocking the other runs. The load is idempotent.
    """
    yesterday = load_window(run_date)[1] if run_date else None
    responses = read_landed(store.spark, landing, "daily", yesterday)
    if yesterday:
        run_ids = (
            responses.filter(F.col("end_date") == yesterday).select("run_id").distinct()
        )
        responses = filter_by_runs(responses, materialize(run_ids))

    with audited(store, responses.select("run_id").distinct(), now):
        report = load_responses(store, responses, now)
    log_status(store, report.outcomes, now)
    return report


def fetch_and_load_yesterday(
    store: Store,
    landing: str,
    transport: Transport,
    now: datetime | None = None,
    run_date: date | None = None,
    cities_per_run: int | None = RUN_SIZE,
) -> LoadReport:
    """Run the full daily job: fetch, land and load yesterday's data for every stored city."""
    run_ids = new_run_ids_for_all_cities(store, landing, cities_per_run)
    with audited(
        store, store.spark.range(run_ids.start, run_ids.stop).toDF("run_id"), now
    ):
        result = fetch_runs(
            store.cities.read(), transport, landing, run_ids, run_date, now=now
        )
        report = load_responses(store, result.responses, now)
    log_status(store, report.outcomes, now)
    return report


def daily_load(
    spark: SparkSession,
    data_dir: str,
    now: datetime = FIXED_CLOCK,
    run_date: date | None = None,
) -> DataFrame:
    """Load the landed daily runs and return all readings."""
    store = create_working_copy(spark, data_dir, "cities", "readings")
    run_daily_load(store, table_path(data_dir, "api_payloads"), now, run_date)
    return store.readings.read().select(READINGS.names)


def daily_load_audit(
    spark: SparkSession, data_dir: str, now: datetime = FIXED_CLOCK
) -> DataFrame:
    """Run the daily load and return each run's logged status with its row counts or error."""
    store = create_working_copy(spark, data_dir, "cities")
    run_daily_load(store, table_path(data_dir, "api_payloads"), now)
    return store.load_runs.read().select(
        "run_id", "status", "rows_loaded", "rows_rejected", "error_message"
    )
