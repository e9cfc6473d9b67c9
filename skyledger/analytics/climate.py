"""Climate normals, anomalies and extreme weather events per city."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from skyledger.functions.numbers import exact_mean, exact_ratio, exact_total
from skyledger.functions.rules import is_wet
from skyledger.operators.series import find_streaks, with_city_names
from skyledger.schemas import (
    RAINFALL,
    READING_KEY,
    TEMPERATURE,
    TEMPERATURE_CHANGE,
    TOTAL,
)
from skyledger.sources.tables import Tables

# SQL predicates for the standard climate indices that count days beyond a threshold.
THRESHOLD_DAYS = {
    "n_frost_days": "temp_min_c < 0",
    "n_summer_days": "temp_max_c > 25",
    "n_tropical_nights": "temp_min_c > 20",
    "n_very_heavy_rain_days": "rainfall_mm >= 20",
}


def summarize_periods(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Aggregate each city's weather by month ('YYYY-MM'), by year ('YYYY') and overall ('all').

    Years and totals are rolled up from the months, so each reading is aggregated once.
    """
    monthly = readings.groupBy(
        "city_id", F.trunc("reading_date", "month").alias("first_day")
    ).agg(
        F.expr("count(*) AS n_days"),
        F.sum("temp_mean_c").alias("sum_of_means"),
        F.count("temp_mean_c").alias("n_means"),
        F.max("temp_max_c").alias("highest_c"),
        F.min("temp_min_c").alias("lowest_c"),
        F.sum("rainfall_mm").alias("rainfall_mm"),
        F.count_if(is_wet()).alias("n_wet_days"),
    )
    periods = "array(left(string(first_day), 7), left(string(first_day), 4), 'all')"
    summary = (
        monthly.selectExpr("*", f"explode({periods}) AS period")
        .groupBy("city_id", "period")
        .agg(
            F.sum("n_days").alias("n_days"),
            exact_ratio(F.sum("sum_of_means"), F.sum("n_means"), TEMPERATURE).alias(
                "mean_temp_c"
            ),
            F.max("highest_c").alias("highest_c"),
            F.min("lowest_c").alias("lowest_c"),
            exact_total("rainfall_mm").alias("total_rainfall_mm"),
            F.sum("n_wet_days").alias("n_wet_days"),
        )
    )
    return with_city_names(summary, cities).select("city_name", *summary.columns[1:])


def score_anomalies(
    readings: DataFrame, min_values: int = 20, max_mads: int = 5
) -> DataFrame:
    """Score each mean temperature against the median for its city and month of the year.

    ``spread_c`` is the median absolute deviation (MAD), which is robust to outliers. A reading over
    ``max_mads`` MADs from the median is an outlier if its group has at least ``min_values`` values.
    """
    city_month_window = Window.partitionBy("city_id", "month")
    is_outlier = f"n_values >= {min_values} AND spread_c > 0 AND abs(anomaly_c) > {max_mads} * spread_c"
    # A median averages at most two values, so one extra decimal place represents it exactly.
    return (
        readings.filter("temp_mean_c IS NOT NULL")
        .select(*READING_KEY, "temp_mean_c", F.month("reading_date").alias("month"))
        .withColumns(
            {
                "n_values": F.count("temp_mean_c").over(city_month_window),
                "normal_c": F.median("temp_mean_c")
                .over(city_month_window)
                .cast(DecimalType(5, 2)),
            }
        )
        .withColumn("anomaly_c", F.expr("temp_mean_c - normal_c"))
        .withColumn(
            "spread_c",
            F.median(F.abs("anomaly_c"))
            .over(city_month_window)
            .cast(DecimalType(7, 3)),
        )
        .withColumn("is_outlier", F.expr(is_outlier))
        .drop("month")
    )


def find_heat_waves(
    readings: DataFrame, percentile: int = 90, min_days: int = 3
) -> DataFrame:
    """Find streaks of days with a maximum temperature above the city's own ``percentile``."""
    city_window = Window.partitionBy("city_id")
    reaches_percentile = F.expr(f"100 * nth >= {percentile} * n_values")
    hot_days = (
        readings.filter("temp_max_c IS NOT NULL")
        .withColumn("nth", F.row_number().over(city_window.orderBy("temp_max_c")))
        .withColumn("n_values", F.count("temp_max_c").over(city_window))
        .withColumn(
            "threshold_c",
            F.min(F.when(reaches_percentile, F.col("temp_max_c"))).over(city_window),
        )
        .filter("temp_max_c > threshold_c")
    )
    return find_streaks(
        hot_days,
        [],
        F.max("threshold_c").alias("threshold_c"),
        F.max("temp_max_c").alias("peak_c"),
        exact_total(F.expr("temp_max_c - threshold_c")).alias("excess_c"),
    ).filter(f"n_days >= {min_days}")


def find_rain_spells(readings: DataFrame) -> DataFrame:
    """Find each city's streaks of wet or dry days and flag the longest of each kind."""
    days = readings.filter("rainfall_mm IS NOT NULL").withColumn("is_wet", is_wet())
    spells = find_streaks(
        days, ["is_wet"], exact_total("rainfall_mm").alias("total_rainfall_mm")
    )
    max_spell_days = F.max("n_days").over(Window.partitionBy("city_id", "is_wet"))
    return spells.select(
        "city_id",
        "start_date",
        "end_date",
        F.expr("if(is_wet, 'wet', 'dry') AS kind"),
        "n_days",
        "total_rainfall_mm",
        (F.col("n_days") == max_spell_days).alias("is_longest"),
    )


def count_extremes(readings: DataFrame) -> DataFrame:
    """Compute the standard annual climate extremes indices (ETCCDI) for each city.

    ``n_days`` is the number of readings in the year. Each rolling five-day rainfall total is
    assigned to the year in which it ends, and missing days contribute no rainfall.
    """
    day_window = Window.partitionBy("city_id").orderBy(F.unix_date("reading_date"))
    rolling_rainfall = F.sum("rainfall_mm").over(day_window.rangeBetween(-4, 0))
    return (
        readings.withColumn("rain_5d_mm", rolling_rainfall.cast(TOTAL))
        .groupBy("city_id", F.year("reading_date").alias("year"))
        .agg(
            F.expr("count(*) AS n_days"),
            *[
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in THRESHOLD_DAYS.items()
            ],
            F.max("rain_5d_mm").alias("wettest_5_days_mm"),
            exact_mean(F.when(is_wet(), F.col("rainfall_mm")), RAINFALL).alias(
                "mm_per_wet_day"
            ),
            exact_mean(F.expr("temp_max_c - temp_min_c"), TEMPERATURE_CHANGE).alias(
                "mean_range_c"
            ),
        )
    )


def climate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each city's weather by month, by year and over its whole history."""
    tables = Tables(spark, data_dir)
    return summarize_periods(tables.readings, tables.cities)


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the deviation of each daily mean temperature from its city's monthly normal."""
    return score_anomalies(Tables(spark, data_dir).readings)


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report streaks of three or more days above a city's 90th percentile maximum temperature."""
    return find_heat_waves(Tables(spark, data_dir).readings)


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each city's history into dry and wet spells."""
    return find_rain_spells(Tables(spark, data_dir).readings)


def climate_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report frost days, tropical nights, heavy rain and other indices per city and year."""
    return count_extremes(Tables(spark, data_dir).readings)
