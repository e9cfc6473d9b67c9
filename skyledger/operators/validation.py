"""Apply the data quality rules to raw records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import rules
from skyledger.functions.numbers import shortest_text


def validate(records: DataFrame) -> DataFrame:
    """Add ``is_valid`` and the ``reason`` for the first failed rule, leaving values unchanged."""
    return records.withColumns(
        {"is_valid": rules.is_valid(), "reason": rules.rejection_reason()}
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that fail validation, each with its rejection ``reason``."""
    return records.filter(~rules.is_valid()).withColumn(
        "reason", rules.rejection_reason()
    )


def flag_outliers(
    records: DataFrame,
    low: float = rules.USUAL_MAX_LOW_C,
    high: float = rules.USUAL_MAX_HIGH_C,
) -> DataFrame:
    """Return valid records with an outlier ``temp_max_c``, with ``kind`` and a log ``message``."""
    message = F.format_string(
        "WARNING: %s %s: unusually %s temp_max_c (%s)",
        F.expr("coalesce(city_name, 'None')"),
        F.expr("coalesce(reading_date, 'None')"),
        "kind",
        shortest_text("temp_max_c"),
    )
    return (
        records.filter(rules.is_valid())
        .withColumn("kind", rules.warning_kind(low, high))
        .filter("kind IS NOT NULL")
        .withColumn("message", message)
    )
