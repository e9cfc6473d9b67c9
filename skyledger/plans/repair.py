"""Backfill gaps in the stored history by refetching missing and incomplete days."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analytics.completeness import find_days_to_backfill, plan_gap_requests
from skyledger.functions.dates import FIXED_CLOCK, iso_date
from skyledger.functions.numbers import overflows
from skyledger.functions.rules import is_valid, rejection_reason
from skyledger.operators.copies import latest_per_key
from skyledger.operators.loading import DELIVERY_KEY, RESPONSE_ORDER, to_readings
from skyledger.operators.responses import decode_responses, unnest_daily
from skyledger.operators.series import with_city_names
from skyledger.plans.fetch import RUN_SIZE, fetch_requests
from skyledger.plans.loads import write_readings
from skyledger.schemas import MEASURE_TYPES, MEASURES, READING_KEY
from skyledger.sources.scratch import materialize, materialize_all
from skyledger.sources.service import Transport, records_transport
from skyledger.sources.store import Store, create_working_copy
from skyledger.sources.tables import Tables, table_path


def run_repair(
    store: Store,
    transport: Transport,
    landing: str,
    now: datetime | None = None,
    run_size: int | None = RUN_SIZE,
) -> DataFrame:
    """Fetch, land and load each day that is missing from a city's series or has a null measure.

    Unlike other loads, each day succeeds or fails independently, and extra days in a response are
    not written. Returns every day that needed repair, with its resulting stored measures and its
    ``outcome``: 'unanswered', 'rejected', 'unstorable', 'inserted' or 'replaced'.
    """
    readings = store.readings.read()
    cities = store.cities.read()
    gap_days, requests = materialize_all(
        with_city_names(find_days_to_backfill(readings), cities),
        plan_gap_requests(readings, cities),
    )
    result = fetch_requests(
        store, requests, transport, landing, "repair", now, run_size
    )
    evaluated = materialize(
        _evaluate_days(gap_days, unnest_daily(decode_responses(result.responses)))
    )

    invalid = evaluated.filter("outcome IN ('rejected', 'unstorable')").withColumn(
        "reason", F.coalesce(rejection_reason(), F.lit("measure too large"))
    )
    store.rejected_records.upsert(invalid.select(store.rejected_records.declared.names))
    valid = evaluated.filter("outcome IN ('inserted', 'replaced')")
    repaired = to_readings(
        valid.select(*DELIVERY_KEY, *MEASURES, "payload_seq"), cities
    )
    write_readings(store, repaired, now)

    outcomes = evaluated.selectExpr("city_id", "day AS reading_date", "outcome")
    stored = store.readings.read_beside(gap_days).select(*READING_KEY, *MEASURES)
    return outcomes.join(stored, READING_KEY, "left")


def _evaluate_days(gap_days: DataFrame, records: DataFrame) -> DataFrame:
    """Join each gap ``day`` to its latest matching record, if any, and classify the outcome."""
    value_cols = [*RESPONSE_ORDER, "run_id", *MEASURES]
    outcome = (
        F.when(F.isnull("payload_seq"), "unanswered")
        .when(~is_valid(), "rejected")
        .when(overflows(MEASURE_TYPES), "unstorable")
        .otherwise(F.expr("if(is_stored, 'replaced', 'inserted')"))
    )
    return (
        gap_days.withColumns(
            {"day": F.col("reading_date"), "reading_date": iso_date("reading_date")}
        )
        .join(
            latest_per_key(records, DELIVERY_KEY, RESPONSE_ORDER, value_cols),
            DELIVERY_KEY,
            "left",
        )
        .withColumn("outcome", outcome)
    )


def repair_gaps(
    spark: SparkSession, data_dir: str, now: datetime = FIXED_CLOCK
) -> DataFrame:
    """Repair gaps using the raw records in place of the API and return each day's outcome."""
    store = create_working_copy(spark, data_dir, "cities", "readings")
    transport = records_transport(Tables(spark, data_dir).raw_records)
    return run_repair(
        store, transport, table_path(store.root, "api_payloads"), now, run_size=None
    )
