"""Reports on the landed weather API responses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import real_date, utc_date
from skyledger.operators.responses import HTTP_OK, decode_responses, with_daily
from skyledger.schemas import COORDINATES, SERVICE_FIELDS
from skyledger.sources.tables import Tables

EXPECTED_FIELDS = ["time", *SERVICE_FIELDS.values()]


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return each distinct response with 'ok' and its day count, or with its first error."""
    return decode_responses(responses).selectExpr(
        "payload_seq", "run_id", "city_name", "verdict", "array_size(days) AS n_days"
    )


def count_fields(responses: DataFrame) -> DataFrame:
    """Count the responses with and without each ``daily`` field, per UTC fetch date."""
    # Append a null field to every response to compute the daily total in the same pass.
    fields = "explode(array_append(members, NULL)) AS field"
    ok_responses = responses.filter(HTTP_OK).select(
        "payload_seq", "fetched_at", "http_status", "body"
    )
    counts = (
        with_daily(ok_responses, "map<string, string>")
        .filter("fault IS NULL")
        .selectExpr(
            "payload_seq", "fetched_at", "array_distinct(map_keys(daily)) AS members"
        )
        .distinct()
        .select(utc_date("fetched_at").alias("fetch_date"), F.expr(fields))
        .groupBy("fetch_date", "field")
        .agg(F.expr("count(*) AS n_payloads"))
    )
    n_responses = F.max("n_payloads").over(Window.partitionBy("fetch_date"))
    return counts.withColumns(
        {
            "n_without": n_responses - F.col("n_payloads"),
            "is_expected": F.col("field").isin(EXPECTED_FIELDS),
        }
    ).filter("field IS NOT NULL")


def find_date_range_mismatches(responses: DataFrame) -> DataFrame:
    """Find parseable responses with missing, unexpected or duplicate dates for their request."""
    dates = F.transform("days", real_date)
    in_range_dates = F.filter(
        dates, lambda day: day.between(F.col("start_date"), F.col("end_date"))
    )
    ok_responses = responses.filter(HTTP_OK).drop("run_id", "run_kind", "fetched_at")
    return (
        with_daily(ok_responses, "struct<time: variant>")
        .withColumn("days", F.expr("try_cast(daily.time AS array<string>)"))
        .filter("fault IS NULL AND days IS NOT NULL")
        .withColumn("asked_for", F.explode(F.array(in_range_dates)))
        .selectExpr(
            "payload_seq",
            "city_name",
            "greatest(datediff(end_date, start_date) + 1, 0) AS n_requested",
            "size(days) AS n_returned",
            "n_requested - size(array_distinct(asked_for)) AS n_missing",
            "n_returned - size(asked_for) AS n_unexpected",
            "size(asked_for) - (n_requested - n_missing) AS n_repeated",
        )
        .filter("n_missing + n_unexpected + n_repeated > 0")
        .distinct()
    )


def find_unfulfilled_requests(responses: DataFrame) -> DataFrame:
    """Find requests, keyed by city name and date range, that never received a valid response."""
    request_key = ["city_name", "start_date", "end_date"]
    return (
        decode_responses(
            responses.dropna(subset=request_key), "start_date", "end_date", "fetched_at"
        )
        .groupBy(request_key)
        .agg(
            F.expr("bool_or(verdict = 'ok') AS is_answered"),
            F.expr("count(*) AS n_attempts"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.max_by("verdict", "payload_seq").alias("last_verdict"),
        )
        .filter("NOT is_answered")
        .drop("is_answered")
    )


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed response is valid, or which error would fail its extraction."""
    return validate_responses(Tables(spark, data_dir).api_payloads)


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ``daily`` fields returned on each fetch date, to detect API schema drift."""
    return count_fields(Tables(spark, data_dir).api_payloads)


def payload_window_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report responses that parse successfully but have missing, extra or duplicate days."""
    return find_date_range_mismatches(Tables(spark, data_dir).api_payloads)


def retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List requests to retry, with city coordinates. Fetches are never retried automatically."""
    tables = Tables(spark, data_dir)
    city_coords = tables.cities.select("city_name", *COORDINATES)
    return find_unfulfilled_requests(tables.api_payloads).join(
        city_coords, "city_name", "left"
    )
