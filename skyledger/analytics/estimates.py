"""Approximate aggregations that shuffle only fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import utc_date
from skyledger.operators.loading import DELIVERY_KEY
from skyledger.schemas import MEASURES, RAINFALL
from skyledger.sources.tables import Tables

QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}

_QUANTILE_ACCURACY = 2000  # 0.05% rank error
_HLL_LOG_BUCKETS = 14  # 0.8% standard error
_MAX_TRACKED_NAMES = 10_000
_COUNT_ERROR = 0.00022  # As a fraction of all rows, given _MAX_TRACKED_NAMES
_SKETCH_MERGE_GROUPS = 512  # Avoids merging all sketches in a single task


def estimate_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate percentiles of each measure per calendar month, across all cities."""
    levels = ", ".join(f"{level}D" for level in QUANTILES.values())
    summaries = readings.groupBy(
        F.trunc("reading_date", "month").alias("reading_month")
    ).agg(
        *[
            F.struct(
                F.count(name).alias("n_values"),
                F.expr(
                    f"percentile_approx({name}, array({levels}), {_QUANTILE_ACCURACY})"
                )
                .cast(f"array<{RAINFALL.simpleString()}>")
                .alias("estimates"),
            ).alias(name)
            for name in MEASURES
        ]
    )
    return (
        summaries.unpivot("reading_month", MEASURES, "measure", "summary")
        .filter("summary.n_values > 0")
        .selectExpr(
            "reading_month",
            "measure",
            "summary.n_values",
            *[f"summary.estimates[{i}] AS {name}" for i, name in enumerate(QUANTILES)],
        )
    )


def estimate_coverage(records: DataFrame) -> DataFrame:
    """Count rows and estimate distinct cities and city-days by UTC fetch day, month and overall.

    Monthly and overall estimates merge the daily HLL sketches, so the records are scanned once.
    """
    daily_sketches = (
        records.dropna(subset=DELIVERY_KEY)
        .groupBy(utc_date("fetched_at").alias("day"))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.hll_sketch_agg(F.xxhash64("city_name"), _HLL_LOG_BUCKETS).alias("cities"),
            F.hll_sketch_agg(F.xxhash64(*DELIVERY_KEY), _HLL_LOG_BUCKETS).alias(
                "city_days"
            ),
        )
    )
    return (
        daily_sketches.selectExpr(
            "*", "explode(array(string(day), left(string(day), 7), 'all')) AS period"
        )
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.expr("hll_sketch_estimate(hll_union_agg(cities)) AS approx_cities"),
            F.expr("hll_sketch_estimate(hll_union_agg(city_days)) AS approx_city_days"),
        )
    )


def estimate_frequent_names(records: DataFrame, min_share: float = 0.0025) -> DataFrame:
    """Estimate counts for city names found in at least ``min_share`` of rows with a non-null name.

    The threshold is lowered by the count error bound to avoid false negatives.
    """
    named_records = records.filter("city_name IS NOT NULL")
    return (
        named_records.groupBy(F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .agg(
            F.expr(
                f"approx_top_k(city_name, {_MAX_TRACKED_NAMES}, {_MAX_TRACKED_NAMES}) AS top"
            )
        )
        .selectExpr("inline(top) AS (city_name, n_rows)")
        .groupBy("city_name")
        .agg(F.sum("n_rows").alias("approx_rows"))
        .withColumn("total_rows", named_records.selectExpr("count(*)").scalar())
        .filter(f"approx_rows >= {min_share - _COUNT_ERROR}D * total_rows")
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of each measure, for setting and checking warning thresholds."""
    return estimate_quantiles(Tables(spark, data_dir).readings)


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct cities and city-days in the feed, to show how much is duplicated."""
    return estimate_coverage(Tables(spark, data_dir).raw_records)


def approx_most_fetched_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report heavy-hitter city names in the feed, e.g. from a backfill stuck in a loop."""
    return estimate_frequent_names(Tables(spark, data_dir).raw_records)
