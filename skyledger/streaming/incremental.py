"""Incrementally load readings from the stream of landed API responses."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.dates import FIXED_CLOCK, audit_timestamp
from skyledger.operators.loading import (
    RESPONSE_ORDER,
    evaluate_responses,
    loadable_records,
    get_latest_readings,
)
from skyledger.operators.responses import decode_responses, unnest_daily
from skyledger.plans.loads import write_rejects_and_warnings, write_readings
from skyledger.schemas import API_PAYLOADS, MEASURES, READINGS
from skyledger.session import run_concurrently
from skyledger.sources.scratch import materialize, new_folder
from skyledger.sources.store import Store, create_working_copy
from skyledger.sources.tables import table_path
from skyledger.streaming.landing import read_landing_stream, process_available_batches


def run_incremental_load(
    store: Store, responses: DataFrame, checkpoint_dir: str, now: datetime | None = None
) -> None:
    """Load the responses that have arrived since the last call with this checkpoint.

    A response that is invalid or contains an unstorable record is quarantined in full, and the
    rest are loaded. Each reading tracks its source response, so a late-arriving older response
    cannot overwrite it.
    """
    process_available_batches(
        responses, checkpoint_dir, partial(_load_batch, store, now=now)
    )


def _load_batch(
    store: Store, batch: DataFrame, batch_id: int, now: datetime | None
) -> None:
    cities = store.cities.read()
    decoded = materialize(decode_responses(batch, text_dates=False))
    outcomes = materialize(evaluate_responses(decoded, cities, "payload_seq"))
    records = unnest_daily(decoded)
    loadable = loadable_records(records, outcomes, "payload_seq")
    latest_readings = get_latest_readings(
        loadable, cities, RESPONSE_ORDER, ["payload_seq", *MEASURES]
    )

    failures = outcomes.filter("status = 'failed'").selectExpr(
        "payload_seq", "error_message reason"
    )
    quarantined = batch.join(materialize(failures), "payload_seq").dropDuplicates(
        ["payload_seq"]
    )
    run_concurrently(
        store.spark,
        lambda: write_readings(store, latest_readings, now),
        lambda: write_rejects_and_warnings(store, records),
        lambda: store.quarantined_responses.upsert(quarantined),
    )
    store.load_batches.upsert(
        outcomes.selectExpr(
            f"{batch_id}L AS batch_id",
            "count(*) AS n_responses",
            "count_if(status = 'failed') AS n_quarantined",
            "coalesce(sum(rows_loaded), 0) AS rows_loaded",
            "coalesce(sum(rows_rejected), 0) AS rows_rejected",
        ).withColumn("finished_at", audit_timestamp(now))
    )


def incremental_load(
    spark: SparkSession, data_dir: str, now: datetime = FIXED_CLOCK
) -> DataFrame:
    """Stream all landed responses into a working copy of the store and return its readings."""
    store = create_working_copy(spark, data_dir, "cities", "readings")
    responses = read_landing_stream(
        spark, table_path(data_dir, "api_payloads"), API_PAYLOADS
    )
    run_incremental_load(store, responses, new_folder(spark, "checkpoint"), now)
    return store.readings.read().select(READINGS.names)
