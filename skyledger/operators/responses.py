"""Decode the weather service's JSON responses and flatten them into raw records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import SERVICE_FIELDS

HTTP_OK = "coalesce(http_status < 400, false)"

_END_SENTINEL = "string(xxhash64(body))"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mistyped",
}


def _measure_fields(dtype: str) -> str:
    return ", ".join(f"{field}: {dtype}" for field in SERVICE_FIELDS.values())


# Parse time as a variant to preserve its element types; array<string> would also accept numbers.
DAILY_SCHEMA = f"struct<time: variant, {_measure_fields('array<double>')}>"


def with_daily(responses: DataFrame, daily_schema: str) -> DataFrame:
    """Add ``daily``, parsed from each response body with the given schema.

    Bodies are parsed in the scan stage. Callers deduplicate responses after dropping the bodies.
    ``fault`` is 'http_error', 'bad_json' or 'no_daily' if ``daily`` is unusable, otherwise null.
    ``mistyped_daily`` holds the field's raw JSON if any part of it did not match the schema.
    """
    # A generator keeps the optimizer from duplicating the parse in every downstream filter.
    parse_expr = F.inline(F.array(_parse_body(f"daily: {daily_schema}")))
    parsed = responses.select("*", parse_expr)

    # Reparse only the bodies that failed, to distinguish malformed JSON from type mismatches.
    matches_schema = F.isnull("mistyped")
    reparsed = parsed.withColumns(
        {
            "is_json": matches_schema | F.isnull(_parse_body()["mistyped"]),
            "mistyped_daily": F.when(
                ~matches_schema, F.from_json("body", "daily string")["daily"]
            ),
        }
    )
    is_single_object = (
        f"get(frame, 0) IS NOT NULL AND get(frame, 1).end_mark <=> {_END_SENTINEL}"
    )
    return reparsed.selectExpr(
        *responses.columns,
        "get(frame, 0).daily AS daily",
        "mistyped_daily",
        f"""CASE WHEN NOT {HTTP_OK} THEN 'http_error'
                 WHEN NOT (is_json AND {is_single_object}) THEN 'bad_json'
                 WHEN daily IS NULL OR NOT startswith(mistyped_daily, '{{') THEN 'no_daily'
            END AS fault""",
    )


def decode_responses(
    responses: DataFrame, *passthrough_cols: str, text_dates: bool = True
) -> DataFrame:
    """Return one row per distinct response with its ``verdict`` and, if that is 'ok', its arrays.

    ``days`` holds the dates, and a column named after each measure holds its values. The dates
    determine the number of days: a measure array may be longer, but not shorter.
    ``passthrough_cols`` lists additional response columns to keep. If ``text_dates`` is false,
    dates need not be JSON strings: load jobs check dates themselves, and only for valid records.
    """
    metadata_cols = ["payload_seq", "run_id", "city_name", *passthrough_cols]
    days_sql = "try_cast(daily.time AS array<string>)"
    if text_dates:
        is_string_array = (
            "schema_of_variant(daily.time) IN ('ARRAY<STRING>', 'ARRAY<VOID>')"
        )
        days_sql = f"if({is_string_array}, {days_sql}, NULL)"
    parsed = with_daily(
        responses.select(*metadata_cols, "http_status", "body"), DAILY_SCHEMA
    )
    with_dates = parsed.selectExpr("*", f"{days_sql} AS days")
    verdict = (
        F.when(F.expr("fault IS NOT NULL"), F.col("fault"))
        .when(F.expr("days IS NULL"), "no_time")
        .when(F.expr("size(days) > 0") & _has_bad_measure(), "bad_measures")
        .otherwise("ok")
    )
    array_cols = {"days": "days"} | {
        name: f"daily.{field}" for name, field in SERVICE_FIELDS.items()
    }
    decoded = with_dates.withColumn("verdict", verdict).selectExpr(
        *metadata_cols,
        "http_status",
        "verdict",
        *[
            f"if(verdict = 'ok', {source}, NULL) AS {name}"
            for name, source in array_cols.items()
        ],
    )
    return decoded.dropDuplicates(["payload_seq"])


def unnest_daily(decoded: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each valid response into one raw record per day, with its array index ``pos``."""
    return decoded.selectExpr(
        "*", "posexplode(days) AS (pos, reading_date)"
    ).selectExpr(
        "payload_seq",
        "pos",
        "run_id",
        "city_name",
        "reading_date",
        *[f"{name}[pos] AS {name}" for name in SERVICE_FIELDS],
        *passthrough_cols,
    )


def response_error_message() -> Column:
    """Return the error message for a decoded response, or null if it is valid."""
    status_sql = "coalesce(string(http_status), 'none')"
    message_sql = f"format_string('%s: response %d, HTTP status %s', verdict, payload_seq, {status_sql})"
    return F.expr(f"if(verdict = 'ok', NULL, {message_sql})")


def _parse_body(*fields: str) -> Column:
    """Parse the body as the first element of a ``frame`` array, followed by an end sentinel.

    Spark stops reading after the first JSON value. Wrapping the body exposes trailing content,
    which either fails the parse or displaces the sentinel.
    """
    wrapped_body = (
        f"""concat('{{"frame":[', body, ',{{"end_mark":"', {_END_SENTINEL}, '"}}]}}')"""
    )
    element_fields = ", ".join([*fields, "end_mark: string"])
    schema = f"frame array<struct<{element_fields}>>, mistyped string"
    return F.from_json(F.expr(wrapped_body), schema, _STRICT_JSON)


def _has_bad_measure() -> Column:
    fields = SERVICE_FIELDS.values()
    too_short = " OR ".join(
        f"coalesce(size(daily.{field}), 0) < size(days)" for field in fields
    )
    # For duplicate JSON keys the last value applies, but the typed parse keeps an earlier one if
    # the last has the wrong type. After any type mismatch, recheck each measure's last raw value.
    last_values = F.from_json("mistyped_daily", f"struct<{_measure_fields('string')}>")
    has_type_mismatch = F.exists(
        F.array(*[last_values[field] for field in fields]),
        lambda raw_json: F.isnull(F.from_json(raw_json, "array<double>", _STRICT_JSON)),
    )
    return F.expr(too_short) | (
        F.expr("mistyped_daily IS NOT NULL") & has_type_mismatch
    )
