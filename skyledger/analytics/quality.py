"""Data quality reports on validation outcomes and constraint violations in incoming data."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import rules
from skyledger.functions.dates import real_date, utc_date
from skyledger.functions.numbers import overflows
from skyledger.operators.constraints import find_duplicates
from skyledger.operators.copies import (
    count_where,
    deduplicate_by_seq,
    partial_distinct_counts,
)
from skyledger.operators.loading import DELIVERY_KEY, evaluate_runs
from skyledger.operators.validation import flag_outliers
from skyledger.schemas import MEASURE_TYPES, READING_KEY
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import Tables


def score_sources(records: DataFrame) -> DataFrame:
    """Count distinct records by validation outcome, per raw city name and UTC fetch month."""
    partial_counts = partial_distinct_counts(
        records,
        "ingest_seq",
        F.expr("coalesce(city_name, '') AS city_name"),
        F.trunc(utc_date("fetched_at"), "month").alias("fetch_month"),
        rules.outcome().alias("outcome"),
    )
    return (
        partial_counts.groupBy("city_name", "fetch_month")
        .agg(
            F.sum("n").alias("n_records"),
            count_where("outcome = 'missing_value'").alias("n_missing"),
            count_where("outcome = 'inverted_range'").alias("n_inverted"),
            count_where("outcome = 'negative_rainfall'").alias("n_negative_rain"),
            count_where("outcome IN ('clean', 'warned')").alias("n_valid"),
            count_where("outcome = 'warned'").alias("n_warned"),
        )
        .withColumn("reject_rate", F.expr("(n_records - n_valid) / n_records"))
    )


def find_unrecovered_days(
    records: DataFrame, cities: DataFrame, readings: DataFrame
) -> DataFrame:
    """Find days of known cities where every record was rejected and no reading is stored."""
    # A city-day's valid records deduplicate to one row of nulls; rejected records stay distinct.
    attempts = (
        records.withColumn("rule", rules.first_violated_rule())
        .selectExpr(
            *DELIVERY_KEY,
            "rule",
            "if(rule IS NULL, NULL, ingest_seq) AS ingest_seq",
            "if(rule IS NULL, NULL, fetched_at) AS fetched_at",
        )
        .distinct()
    )
    return (
        attempts.groupBy(DELIVERY_KEY)
        .agg(
            F.expr("bool_and(rule IS NOT NULL) AS all_rejected"),
            F.expr("count(*) AS n_attempts"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.max_by("rule", "ingest_seq").alias("last_rule"),
        )
        .withColumn(
            "reading_date",
            F.when(F.col("all_rejected"), real_date(F.col("reading_date"))),
        )
        .filter("reading_date IS NOT NULL")
        .join(cities, "city_name")
        .select(*READING_KEY, "n_attempts", "last_fetched_at", "last_rule")
        .join(readings, READING_KEY, "left_anti")
    )


def find_violations(
    city_config: DataFrame, records: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return one row per table constraint violated by each city config entry or raw record."""
    entries = city_config.withColumnRenamed("list_pos", "row_id")
    duplicate_entries = find_duplicates(entries, ["city_name"], "row_id")
    record_rules = {
        "unknown_city": F.expr("city_name IS NULL OR is_unknown"),
        "bad_date": F.col("has_bad_date"),
        "measure_overflow": F.col("has_overflow"),
        "key_repeated": F.expr("row_id > earliest"),
    }
    violations = [
        _explode_violations("city_config", entries, rules.city_entry_rules()),
        _explode_violations(
            "city_config", duplicate_entries, {"name_repeated": F.lit(True)}
        ),
        _explode_violations(
            "raw_records", _build_rule_inputs(records, cities), record_rules
        ),
    ]
    return reduce(DataFrame.union, violations).distinct()


def _build_rule_inputs(records: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each record's key with the columns needed to evaluate the rules.

    The first scan finds distinct city names and duplicate keys. The second joins against only the
    violations, so a mostly valid feed is not reshuffled, regardless of the number of cities.
    """
    key = ["run_id", *DELIVERY_KEY]
    duplicate_expr = """if(min(ingest_seq) < max(ingest_seq),
                   struct(run_id, reading_date, min(ingest_seq) AS earliest), NULL) AS repeat"""
    per_key = records.groupBy(key).agg(F.expr(duplicate_expr))
    key_summary = materialize(per_key.select("city_name", "repeat").distinct())
    duplicate_keys = key_summary.filter("repeat IS NOT NULL").select(
        "city_name", "repeat.*"
    )
    unknown_cities = (
        key_summary.select("city_name")
        .distinct()
        .join(cities, "city_name", "left_anti")
    )
    return (
        records.select(
            *key,
            F.col("ingest_seq").alias("row_id"),
            F.isnull(real_date(F.col("reading_date"))).alias("has_bad_date"),
            overflows(MEASURE_TYPES).alias("has_overflow"),
        )
        .join(duplicate_keys, key, "left")
        .join(
            materialize(unknown_cities).withColumn("is_unknown", F.lit(True)),
            "city_name",
            "left",
        )
    )


def _explode_violations(
    table: str, df: DataFrame, checks: dict[str, Column]
) -> DataFrame:
    violated_rules = F.array(
        *[F.when(is_violated, rule) for rule, is_violated in checks.items()]
    )
    return df.select(
        F.lit(table).alias("source_table"),
        "row_id",
        F.explode(violated_rules).alias("rule"),
    ).filter("rule IS NOT NULL")


def warning_log(
    spark: SparkSession,
    data_dir: str,
    low: float = rules.USUAL_MAX_LOW_C,
    high: float = rules.USUAL_MAX_HIGH_C,
) -> DataFrame:
    """Report valid raw records with ``temp_max_c`` outside ``[low, high]``, with a log message."""
    warnings = flag_outliers(Tables(spark, data_dir).raw_records, low, high)
    return deduplicate_by_seq(
        warnings.select("ingest_seq", *DELIVERY_KEY, "temp_max_c", "kind", "message")
    )


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per run how many raw records a load would write and reject, or why it would fail."""
    tables = Tables(spark, data_dir)
    return evaluate_runs(tables.raw_records, tables.cities)


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejections by rule and warnings per city name and month, to spot degrading sources."""
    return score_sources(Tables(spark, data_dir).raw_records)


def unrecovered_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report city-days that never passed validation and have no stored reading."""
    tables = Tables(spark, data_dir)
    return find_unrecovered_days(tables.raw_records, tables.cities, tables.readings)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming rows that violate a key, not-null, length, type or foreign key constraint."""
    tables = Tables(spark, data_dir)
    return find_violations(tables.city_config, tables.raw_records, tables.cities)
