"""Change detection, version history and revision statistics for readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import real_date, service_date
from skyledger.functions.numbers import clamp
from skyledger.functions.rules import is_valid
from skyledger.operators.copies import (
    count_where,
    latest_per_key,
    partial_distinct_counts,
)
from skyledger.operators.loading import (
    DELIVERY_KEY,
    readings_to_load,
    to_readings,
    well_formed_records,
)
from skyledger.operators.versions import BLOCK_SIZE, build_versions_by_blocks
from skyledger.schemas import MEASURES, READING_KEY
from skyledger.sources.scratch import materialize
from skyledger.sources.service import BACKFILL_DAYS
from skyledger.sources.tables import Tables


def preview_load(
    records: DataFrame, cities: DataFrame, readings: DataFrame
) -> DataFrame:
    """Classify each row that a load would write as 'insert', 'update' or 'unchanged'."""
    incoming = readings_to_load(records, cities, ["ingest_seq", *MEASURES])
    stored = readings.selectExpr(
        *READING_KEY,
        "true AS is_stored",
        *[f"{name} AS old_{name}" for name in MEASURES],
    )
    changed_columns_sql = ", ".join(
        f"if(is_stored AND NOT {name} <=> old_{name}, '{name}', NULL)"
        for name in MEASURES
    )
    return (
        incoming.join(stored, READING_KEY, "left")
        .selectExpr("*", f"concat_ws(',', {changed_columns_sql}) AS changed_columns")
        .selectExpr(
            *READING_KEY,
            "ingest_seq",
            *MEASURES,
            """CASE WHEN is_stored IS NULL THEN 'insert'
                    WHEN changed_columns = '' THEN 'unchanged'
                    ELSE 'update' END AS change""",
            "changed_columns",
        )
    )


def build_version_history(
    records: DataFrame, cities: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Build the version history for each city and date.

    Consecutive records with the same rounded measures form one version. A key can have any number
    of records, so keys with more than ``block_size`` are processed in blocks of that many sequence
    numbers instead of in a single task.
    """
    return build_versions_by_blocks(
        to_typed_readings(records, cities), READING_KEY, MEASURES, block_size
    )


def to_typed_readings(records: DataFrame, cities: DataFrame) -> DataFrame:
    """Convert well-formed records of known cities to distinct readings with a ``seq`` column."""
    typed_readings = to_readings(well_formed_records(records), cities)
    return typed_readings.selectExpr(
        *READING_KEY, "ingest_seq AS seq", *MEASURES
    ).distinct()


def compute_revision_stats(
    records: DataFrame, max_age_days: int = BACKFILL_DAYS
) -> DataFrame:
    """Compute how often and how much valid records differ from the latest for their key, by age.

    Age is the number of days from the reading date to the fetch date. Ages above ``max_age_days``
    are grouped into one bucket.
    """
    valid_records = records.filter(is_valid()).dropna(subset=DELIVERY_KEY)
    compare_columns = ["ingest_seq", *MEASURES]
    latest_records = (
        latest_per_key(valid_records, DELIVERY_KEY, ["ingest_seq"], compare_columns)
        .withColumnsRenamed({name: f"final_{name}" for name in compare_columns})
        .withColumn("day", real_date(F.col("reading_date")))
    )
    joined = valid_records.join(materialize(latest_records), DELIVERY_KEY)
    partial_counts = partial_distinct_counts(
        joined.filter("day IS NOT NULL AND ingest_seq < final_ingest_seq"),
        "ingest_seq",
        clamp(F.datediff(service_date("fetched_at"), "day"), 0, max_age_days + 1).alias(
            "age_days"
        ),
        F.expr(" OR ".join(f"{name} != final_{name}" for name in MEASURES)).alias(
            "is_revised"
        ),
        F.expr("abs(temp_mean_c - final_temp_mean_c) AS change_c"),
    )
    return partial_counts.groupBy("age_days").agg(
        F.sum("n").alias("n_compared"),
        count_where("is_revised").alias("n_revised"),
        F.expr("sum(change_c * n) / sum(n) AS mean_abs_change_c"),
    )


def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an upsert of the raw records, showing new rows and changed measures."""
    tables = Tables(spark, data_dir)
    return preview_load(tables.raw_records, tables.cities, tables.readings)


def reading_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each reading, including those overwritten by upserts."""
    tables = Tables(spark, data_dir)
    return build_version_history(tables.raw_records, tables.cities)


def revisions_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revision statistics by age, to help choose the lookback window for refetching."""
    return compute_revision_stats(Tables(spark, data_dir).raw_records)
