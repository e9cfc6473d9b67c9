"""Rankings of cities, and each city's most extreme days."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from skyledger.functions.numbers import exact_mean, exact_ratio, exact_total
from skyledger.operators.ranking import with_rank
from skyledger.operators.series import (
    date_window,
    is_consecutive_day,
    temp_change,
    with_city_names,
)
from skyledger.schemas import RAINFALL
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import Tables

LARGE_CHANGE_C = 5

# Bucket widths for computing ranks in parallel. Each bucket spans 1,000 possible values.
RAINFALL_BUCKET_MM = 100
_CHANGE_BUCKET_C = 1


def compute_rainfall_totals(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute each city's total and mean daily rainfall over its whole history."""
    # Deriving both columns from both aggregates lets all downstream consumers reuse one shuffle.
    totals = readings.groupBy("city_id").agg(
        exact_total("rainfall_mm").alias("total"),
        F.count("rainfall_mm").alias("n_values"),
    )
    return with_city_names(totals, cities).select(
        "city_name",
        F.expr("if(n_values > 0, total, NULL) AS total_rainfall_mm"),
        exact_ratio("total", "n_values", RAINFALL).alias("avg_daily_rainfall_mm"),
    )


def rank_by_rainfall(
    readings: DataFrame, cities: DataFrame, reverse: bool = False
) -> DataFrame:
    """Rank cities by total rainfall, sorted in rank order or reversed. Null totals rank first."""
    totals = compute_rainfall_totals(readings, cities)
    ranked = with_rank(totals, "total_rainfall_mm", "rainfall_rank", RAINFALL_BUCKET_MM)
    return ranked.orderBy("rainfall_rank", "city_name", ascending=not reverse)


def rank_months_by_rainfall(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Rank cities by rainfall within each month, with the month-over-month rank change."""
    totals = (
        readings.filter("rainfall_mm IS NOT NULL")
        .groupBy("city_id", F.trunc("reading_date", "month").alias("reading_month"))
        .agg(
            F.expr("int(count(*)) AS n_days"),
            exact_total("rainfall_mm").alias("total_rainfall_mm"),
        )
    )
    named_totals = materialize(
        with_city_names(totals, cities).select("city_name", *totals.columns[1:])
    )
    ranked = with_rank(
        named_totals,
        "total_rainfall_mm",
        "rainfall_rank",
        RAINFALL_BUCKET_MM,
        within=["reading_month"],
    )
    month_window = Window.partitionBy("city_name").orderBy("reading_month")
    has_prev_month = F.lag("reading_month").over(month_window) == F.add_months(
        "reading_month", -1
    )
    rank_gain = F.lag("rainfall_rank").over(month_window) - F.col("rainfall_rank")
    return ranked.withColumn("places_gained", F.when(has_prev_month, rank_gain))


def rank_by_volatility(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Rank cities by mean absolute temperature change between consecutive dates."""
    window = date_window()
    volatility = (
        readings.withColumn(
            "swing", F.when(is_consecutive_day(window), F.abs(temp_change(window)))
        )
        .filter("swing IS NOT NULL")
        .groupBy("city_id")
        .agg(
            F.expr("count(*) AS n_changes"),
            exact_mean("swing", DecimalType(7, 3)).alias("mean_change_c"),
            F.max("swing").alias("max_change_c"),
            F.expr(f"count_if(swing >= {LARGE_CHANGE_C}) AS n_big_swings"),
        )
    )
    named_volatility = with_city_names(volatility, cities).select(
        "city_name", *volatility.columns[1:]
    )
    return with_rank(
        materialize(named_volatility),
        "mean_change_c",
        "volatility_rank",
        _CHANGE_BUCKET_C,
    )


def find_extremes(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Find each city's hottest and wettest day, sorted by name. Ties go to the earliest date."""
    extremes = readings.groupBy("city_id").agg(
        F.max("temp_max_c").alias("hottest_temp_c"),
        _earliest_date_of_max("temp_max_c").alias("hottest_date"),
        F.max("rainfall_mm").alias("wettest_day_mm"),
        _earliest_date_of_max("rainfall_mm").alias("wettest_date"),
    )
    named_extremes = with_city_names(extremes, cities)
    return named_extremes.select("city_name", *extremes.columns[1:]).orderBy(
        "city_name"
    )


def _earliest_date_of_max(measure: str) -> Column:
    # A single numeric ordering key keeps this a hash aggregate. The measure is scaled so that
    # a difference of 0.1 outweighs any difference in dates.
    return F.expr(
        f"max_by(reading_date, double({measure}) * 1e8 - unix_date(reading_date))"
    )


def find_top_days(readings: DataFrame, cities: DataFrame, top_n: int = 5) -> DataFrame:
    """Find each city's ``top_n`` hottest, coldest and wettest days. Ties go to the earlier date."""

    def select_candidates(kind: str, measure: str, sign: str) -> DataFrame:
        return readings.filter(f"{measure} IS NOT NULL").selectExpr(
            "city_id",
            f"'{kind}' AS kind",
            "reading_date",
            f"CAST({measure} AS {RAINFALL.simpleString()}) AS value",
            f"{sign}double({measure}) AS mildness",
        )

    candidates = [
        select_candidates("hottest", "temp_max_c", "-"),
        select_candidates("coldest", "temp_min_c", "+"),
        select_candidates("wettest", "rainfall_mm", "-"),
    ]
    rank_window = Window.partitionBy("city_id", "kind").orderBy(
        "mildness", "reading_date"
    )
    top_days = (
        reduce(DataFrame.union, candidates)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {top_n}")
    )
    return with_city_names(top_days, cities).select(
        "city_name", "kind", "place", "reading_date", "value"
    )


def find_record_breaking_days(readings: DataFrame) -> DataFrame:
    """Find the days on which a city set a heat or rainfall record, with the previous record."""
    prior_window = date_window().rowsBetween(Window.unboundedPreceding, -1)

    def value_if_record(measure: str) -> Column:
        value = F.col(measure)
        return (
            F.when(value <= F.max(measure).over(prior_window), None)
            .otherwise(value)
            .cast(RAINFALL)
        )

    # Keep each city's first values until after the lag, which uses them as the initial old_record.
    record_highs = readings.select(
        "city_id",
        "reading_date",
        value_if_record("temp_max_c").alias("heat"),
        value_if_record("rainfall_mm").alias("rain"),
    ).selectExpr(
        "city_id",
        "reading_date",
        "stack(2, 'heat', heat, 'rain', rain) AS (kind, value)",
    )
    record_window = date_window("city_id", "kind")
    return (
        record_highs.filter("value IS NOT NULL")
        .select(
            "city_id",
            "kind",
            "reading_date",
            "value",
            F.lag("value").over(record_window).alias("old_record"),
            F.lag("reading_date").over(record_window).alias("old_record_date"),
        )
        .filter("old_record IS NOT NULL")
    )


def city_rainfall_ranking(
    spark: SparkSession, data_dir: str, reverse: bool = False
) -> DataFrame:
    """Rank all cities by total rainfall, wettest first unless ``reverse`` is set."""
    tables = Tables(spark, data_dir)
    return rank_by_rainfall(tables.readings, tables.cities, reverse)


def monthly_rainfall_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly rainfall rankings with each city's change in rank."""
    tables = Tables(spark, data_dir)
    return rank_months_by_rainfall(tables.readings, tables.cities)


def volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities by day-to-day temperature volatility."""
    tables = Tables(spark, data_dir)
    return rank_by_volatility(tables.readings, tables.cities)


def extremes_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hottest and the wettest day on record for each city."""
    tables = Tables(spark, data_dir)
    return find_extremes(tables.readings, tables.cities)


def top_extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's five hottest, five coldest and five wettest days."""
    tables = Tables(spark, data_dir)
    return find_top_days(tables.readings, tables.cities)


def record_breaking_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every day on which a city set a new heat or rainfall record."""
    return find_record_breaking_days(Tables(spark, data_dir).readings)
