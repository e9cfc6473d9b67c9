"""Shared load steps: write readings, record rejected input and report the results."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from skyledger.functions.dates import audit_timestamp
from skyledger.operators.loading import (
    RESPONSE_ORDER,
    evaluate_responses,
    loadable_records,
    get_latest_readings,
)
from skyledger.operators.responses import decode_responses, unnest_daily
from skyledger.operators.validation import flag_outliers, rejected_records
from skyledger.plans.moving_averages import sync_moving_averages
from skyledger.plans.run_log import IncompleteLoadError
from skyledger.schemas import MEASURES, READING_KEY
from skyledger.session import run_concurrently
from skyledger.sources.scratch import materialize
from skyledger.sources.store import Store

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Run outcomes and row counts for a load."""

    outcomes: DataFrame  # status of each run, with its row counts or error message
    failed_runs: (
        DataFrame  # run_id and error_message of failed runs, which loaded nothing
    )
    n_runs: int
    n_failed_runs: int
    rows_loaded: int
    rows_rejected: int

    def __str__(self) -> str:
        return (
            f"loaded {self.rows_loaded} records and rejected {self.rows_rejected}; "
            f"{self.n_failed_runs} of {self.n_runs} runs failed"
        )


def write_readings(store: Store, readings: DataFrame, now: datetime | None) -> None:
    """Upsert readings with the load timestamp and refresh their moving averages.

    If a reading has a ``payload_seq``, it is persisted and the reading only overwrites a row from
    an earlier response. Reloading old responses from any job therefore never undoes a correction.
    """
    has_payload_seq = "payload_seq" in readings.columns
    if has_payload_seq:
        store.readings.add_column("payload_seq", LongType())
    to_upsert = readings
    if store.readings.has_files():
        # The readings are reused below and may depend on files that the upsert will replace.
        readings = materialize(readings)
        to_upsert = _drop_superseded(store, readings) if has_payload_seq else readings
    store.readings.upsert(to_upsert.withColumn("loaded_at", audit_timestamp(now)))
    try:
        sync_moving_averages(store, readings)
    except Exception as error:
        raise IncompleteLoadError(
            "the readings are stored, but not their moving averages"
        ) from error


def _drop_superseded(store: Store, readings: DataFrame) -> DataFrame:
    stored_seqs = (
        store.readings.read_beside(readings)
        .filter("payload_seq IS NOT NULL")
        .selectExpr(*READING_KEY, "payload_seq AS stored_seq")
    )
    return (
        readings.join(stored_seqs, READING_KEY, "left")
        .filter("(stored_seq >= payload_seq) IS NOT TRUE")
        .withColumn("payload_seq", F.coalesce("payload_seq", "stored_seq"))
        .drop("stored_seq")
    )


def write_rejects_and_warnings(store: Store, records: DataFrame) -> None:
    """Upsert the rejected records and outlier warnings found in landed responses."""
    run_concurrently(
        store.spark,
        lambda: store.rejected_records.upsert(rejected_records(records)),
        lambda: store.outlier_warnings.upsert(flag_outliers(records)),
    )


def load_evaluated_runs(
    store: Store,
    records: DataFrame,
    outcomes: DataFrame,
    order_by: Sequence[str],
    now: datetime | None,
) -> LoadReport:
    """Upsert the latest record per city and date, by ``order_by``, from the accepted runs.

    Readings are written last, so a failure in an earlier step leaves them unchanged.
    """
    value_cols = [
        name for name in (*MEASURES, "payload_seq") if name in records.columns
    ]
    loadable = loadable_records(records, outcomes)
    readings = get_latest_readings(loadable, store.cities.read(), order_by, value_cols)
    failed = outcomes.filter("status = 'failed'").select("run_id", "error_message")
    totals = outcomes.selectExpr(
        "count(*)",
        "count_if(status = 'failed')",
        "coalesce(sum(rows_loaded), 0)",
        "coalesce(sum(rows_rejected), 0)",
    )
    _, counts = run_concurrently(
        store.spark,
        lambda: store.refused_runs.upsert(
            failed.withColumn("refused_at", audit_timestamp(now))
        ),
        totals.first,
    )
    write_readings(store, readings, now)
    report = LoadReport(outcomes, failed, *counts)
    logger.log(logging.WARNING if report.n_failed_runs else logging.INFO, "%s", report)
    return report


def load_responses(
    store: Store, responses: DataFrame, now: datetime | None
) -> LoadReport:
    """Load landed responses, treating each run as all-or-nothing."""
    decoded = materialize(decode_responses(responses, text_dates=False))
    records = unnest_daily(decoded)
    outcomes, _ = run_concurrently(
        store.spark,
        lambda: materialize(evaluate_responses(decoded, store.cities.read(), "run_id")),
        lambda: write_rejects_and_warnings(store, records),
    )
    return load_evaluated_runs(store, records, outcomes, RESPONSE_ORDER, now)
