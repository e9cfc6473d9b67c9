"""Extract, transform and load as separate jobs, each reading the previous stage's output.

Each stage validates its input feed before writing anything, and a rerun adds only the rows that
are missing.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analytics.views import city_summary, publish_views
from skyledger.functions.dates import FIXED_CLOCK
from skyledger.operators.constraints import validate_feed
from skyledger.operators.copies import deduplicate_feed
from skyledger.operators.loading import (
    RECORD_ORDER,
    evaluate_runs,
    loadable_records,
    get_latest_readings,
)
from skyledger.operators.responses import (
    decode_responses,
    unnest_daily,
    response_error_message,
)
from skyledger.operators.validation import validate
from skyledger.plans.loads import LoadReport, load_evaluated_runs
from skyledger.plans.setup import create_tables
from skyledger.schemas import EXTRACTED_RECORDS, MEASURES, READING_KEY
from skyledger.session import run_concurrently
from skyledger.sources.scratch import materialize, new_folder
from skyledger.sources.store import Store, create_working_copy
from skyledger.sources.tables import Tables, append_new, table_path

# Size of the block of consecutive sequence numbers reserved for each response, one per day.
_DAYS_PER_RESPONSE = 1 << 20

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractResult:
    """The records written from valid responses, plus the invalid responses and their count."""

    records: DataFrame
    unsound: DataFrame
    n_unsound: int


@dataclass(frozen=True)
class CleanResult:
    """The valid and rejected records that were written, with a count of each."""

    records: DataFrame
    n_valid: int
    n_rejected: int


def run_extract(
    responses: DataFrame, output_dir: str, text_dates: bool = True
) -> ExtractResult:
    """Flatten responses into the ``raw_records`` table in ``output_dir``, keeping duplicate days.

    ``ingest_seq`` is derived from the response and the position within it, so it is deterministic
    and follows delivery order. Invalid responses are written to ``unsound_responses`` so that they
    are not mistaken for empty ones, and the other records of their run get a ``run_fault``.
    """
    validate_feed(responses, "api_payloads")
    decoded = materialize(
        decode_responses(responses, "fetched_at", text_dates=text_dates)
    )
    invalid_responses = decoded.filter("verdict != 'ok'").select(
        "payload_seq", "run_id", "city_name", "http_status", "verdict"
    )
    run_errors = invalid_responses.groupBy("run_id").agg(
        F.min(response_error_message()).alias("run_fault")
    )
    flagged = decoded.join(materialize(run_errors), "run_id", "left")
    records = (
        unnest_daily(flagged, "fetched_at", "run_fault")
        .withColumn(
            "ingest_seq",
            F.expr(f"try_multiply(payload_seq, {_DAYS_PER_RESPONSE}) + pos"),
        )
        .select(EXTRACTED_RECORDS.names)
    )
    invalid_path = table_path(output_dir, "unsound_responses")
    result = ExtractResult(
        *run_concurrently(
            responses.sparkSession,
            lambda: append_new(
                records, table_path(output_dir, "raw_records"), ["payload_seq", "pos"]
            ),
            lambda: append_new(invalid_responses, invalid_path, ["payload_seq"]),
            invalid_responses.count,
        )
    )
    if result.n_unsound:
        logger.warning(
            "%d unsound responses, listed in %s", result.n_unsound, invalid_path
        )
    return result


def run_clean(records: DataFrame, output_dir: str) -> CleanResult:
    """Send each distinct record to ``side=valid`` or ``side=rejected`` in a folder."""
    validate_feed(records, "raw_records")
    partition_filters = {"side=valid": "is_valid", "side=rejected": "NOT is_valid"}
    written = append_new(
        validate(deduplicate_feed(records)),
        output_dir,
        ["ingest_seq"],
        partition_filters,
    )
    counts = written.selectExpr("count_if(is_valid)", "count_if(NOT is_valid)").first()
    logger.info("%d valid and %d rejected records", *counts)
    return CleanResult(written, *counts)


def run_upsert(
    store: Store, records: DataFrame, now: datetime | None = None
) -> LoadReport:
    """Upsert raw records into the readings, keeping the latest valid record per city and day.

    All runs are validated before the write. A run with a record that cannot be stored is rejected
    entirely, and withdrawn runs are skipped.
    """
    validate_feed(records, "raw_records")
    records = records.join(store.withdrawn_runs.read(), "run_id", "left_anti")
    outcomes = materialize(evaluate_runs(records, store.cities.read()))
    return load_evaluated_runs(store, records, outcomes, RECORD_ORDER, now)


def extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one raw record per day of every valid response."""
    responses = Tables(spark, data_dir).api_payloads
    records = run_extract(responses, new_folder(spark, "extract")).records
    return records.select("payload_seq", "pos", "city_name", "reading_date", *MEASURES)


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated raw records, each flagged as valid or given a rejection reason."""
    result = run_clean(Tables(spark, data_dir).raw_records, new_folder(spark, "clean"))
    return result.records.drop("run_id", "fetched_at")


def upsert_readings(
    spark: SparkSession, data_dir: str, now: datetime = FIXED_CLOCK
) -> DataFrame:
    """Upsert the raw records and return all readings."""
    store = create_working_copy(spark, data_dir, "cities", "readings")
    run_upsert(store, Tables(spark, data_dir).raw_records, now)
    return store.readings.read()


def staged_load(
    spark: SparkSession, data_dir: str, now: datetime = FIXED_CLOCK
) -> DataFrame:
    """Run extract, clean and upsert, and return each written reading with its source response."""
    tables = Tables(spark, data_dir)
    store = create_working_copy(spark, data_dir, "cities", "readings")
    extracted = run_extract(tables.api_payloads, store.root, text_dates=False).records
    cleaned = run_clean(extracted, table_path(store.root, "clean_records")).records
    loaded = loadable_records(cleaned, run_upsert(store, cleaned, now).outcomes)
    lineage_cols = ["run_id", "payload_seq", "pos", "fetched_at"]
    # Only rows loaded from a response have a payload_seq, so avoid shuffling the rest of the history.
    stored = (
        store.readings.read()
        .filter("payload_seq IS NOT NULL")
        .select(*READING_KEY, *MEASURES)
    )
    return stored.join(
        get_latest_readings(loaded, tables.cities, values=lineage_cols), READING_KEY
    )


def load_and_query_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw records and return one summary row per city from the four SQL views."""
    tables = Tables(spark, data_dir)
    store = create_working_copy(spark, data_dir, "readings")
    create_tables(store)
    store.cities.insert_missing(tables.cities)
    run_upsert(store, tables.raw_records)
    publish_views(spark, store.root)
    return city_summary(spark)
