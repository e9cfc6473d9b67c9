"""Validate a load and select its output rows before anything is written.

Invalid records are skipped. A valid record that cannot be stored in the readings table (unknown
city, invalid date or measure overflow) fails its entire load unit, which is a run or a single
response.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import real_date
from skyledger.functions.numbers import round_to_decimal, overflows
from skyledger.functions.rules import is_valid
from skyledger.operators.copies import (
    count_where,
    latest_per_key,
    partial_distinct_counts,
)
from skyledger.operators.responses import unnest_daily, response_error_message
from skyledger.schemas import MEASURE_TYPES, MEASURES
from skyledger.sources.scratch import materialize

DELIVERY_KEY = ["city_name", "reading_date"]

# Sort keys for records with the same city and date; the highest value is the latest.
RECORD_ORDER = ("ingest_seq",)
RESPONSE_ORDER = ("payload_seq", "pos")


def evaluate_runs(records: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the load outcome for each run of raw records.

    A ``status`` of 'success' comes with ``rows_loaded`` and ``rows_rejected``, which together
    count every distinct record, and 'failed' comes with an ``error_message``. A run also fails if
    the extract stage set ``run_fault`` on its records.
    """
    valid, error = _record_checks()
    if "run_fault" in records.columns:
        error = F.coalesce("run_fault", error).alias("fault")
    counts = partial_distinct_counts(
        records, "ingest_seq", "run_id", "city_name", valid, error
    )
    return _aggregate_outcomes(counts, cities, "run_id")


def evaluate_responses(
    decoded: DataFrame, cities: DataFrame, unit_col: str
) -> DataFrame:
    """Return the load outcome per ``unit_col``. A response error fails its entire unit."""
    records = unnest_daily(decoded).groupBy(unit_col, "city_name", *_record_checks())
    responses = decoded.select(
        unit_col, "city_name", response_error_message().alias("fault")
    )
    counts = records.agg(F.expr("count(*) AS n")).unionByName(
        responses, allowMissingColumns=True
    )
    return _aggregate_outcomes(counts, cities, unit_col)


def loadable_records(
    records: DataFrame, outcomes: DataFrame, unit_col: str = "run_id"
) -> DataFrame:
    """Return the valid records from units that did not fail. All of them can be stored."""
    return records.filter(is_valid()).join(
        outcomes.filter("status = 'failed'"), unit_col, "left_anti"
    )


def readings_to_load(
    records: DataFrame, cities: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Return the ``values`` that loading raw records would write, without computing row counts."""
    failed_runs = (
        records.filter(is_valid())
        .groupBy("run_id", "city_name")
        .agg(F.bool_or(_format_error().isNotNull()).alias("has_misfit"))
        .join(cities, "city_name", "left")
        .filter("city_id IS NULL OR has_misfit")
        .selectExpr("run_id", "'failed' AS status")
    )
    loadable = loadable_records(records, materialize(failed_runs.distinct()))
    # A key's records are scattered across the feed, so map-side aggregation would hold nearly one
    # group per record. Rebalancing co-locates them in bounded partitions and splits hot keys.
    required_cols = dict.fromkeys([*DELIVERY_KEY, *RECORD_ORDER, *values])
    rebalanced = loadable.select(*required_cols).hint("rebalance", *DELIVERY_KEY)
    return get_latest_readings(rebalanced, cities, values=values)


def well_formed_records(records: DataFrame) -> DataFrame:
    """Return valid records with a valid date and no overflow, regardless of their run's outcome."""
    return records.filter(is_valid() & _format_error().isNull())


def to_readings(records: DataFrame, cities: DataFrame) -> DataFrame:
    """Look up ``city_id`` for well-formed records and cast them to the readings schema.

    Records with unknown cities are dropped; during a load, their runs have already failed.
    """
    measures = [name for name in MEASURES if name in records.columns]
    casts = {name: round_to_decimal(name, MEASURE_TYPES[name]) for name in measures}
    return (
        records.join(cities.select("city_id", "city_name"), "city_name")
        .withColumns(
            {"reading_date": F.expr("try_cast(reading_date AS date)"), **casts}
        )
        .drop("city_name")
    )


def get_latest_readings(
    records: DataFrame,
    cities: DataFrame,
    order_cols: Sequence[str] = RECORD_ORDER,
    values: Sequence[str] = tuple(MEASURES),
) -> DataFrame:
    """Return the latest well-formed record per city and date by ``order_cols``, as a reading.

    Deduplicating first leaves one row per date for the lookup and rounding, even for a hot city key.
    """
    return to_readings(
        latest_per_key(records, DELIVERY_KEY, order_cols, values), cities
    )


def _format_error() -> Column:
    is_invalid_date = F.isnull(real_date(F.col("reading_date")))
    return F.when(
        is_invalid_date, F.format_string("not a YYYY-MM-DD date: %s", "reading_date")
    ).when(
        overflows(MEASURE_TYPES),
        F.format_string("measure too large: %s %s", *DELIVERY_KEY),
    )


def _record_checks() -> list[Column]:
    valid = is_valid()
    return [valid.alias("is_valid"), F.when(valid, _format_error()).alias("fault")]


def _aggregate_outcomes(
    counts: DataFrame, cities: DataFrame, unit_col: str
) -> DataFrame:
    city_error = "if(is_valid AND city_id IS NULL, format_string('unknown city: %s', city_name), NULL)"
    return (
        counts.join(cities.select("city_id", "city_name"), "city_name", "left")
        .groupBy(unit_col)
        .agg(
            F.expr(f"min(coalesce(fault, {city_error})) AS error_message"),
            count_where("is_valid").alias("n_valid"),
            count_where("NOT is_valid").alias("n_invalid"),
        )
        .selectExpr(
            unit_col,
            "if(error_message IS NULL, 'success', 'failed') AS status",
            "if(error_message IS NULL, n_valid, NULL) AS rows_loaded",
            "if(error_message IS NULL, n_invalid, NULL) AS rows_rejected",
            "error_message",
        )
    )
