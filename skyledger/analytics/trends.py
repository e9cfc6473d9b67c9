"""Temperature trends per city."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from skyledger.functions.dates import iso_date
from skyledger.functions.numbers import exact_mean, exact_ratio, exact_total
from skyledger.operators.ranking import with_row_index
from skyledger.operators.series import (
    MOVING_AVG_ROWS,
    date_window,
    moving_avg,
    temp_change,
    trailing_total,
    with_city_names,
)
from skyledger.schemas import MEASURES, READING_KEY, TEMPERATURE, TOTAL
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import Tables


def moving_averages(
    readings: DataFrame, cities: DataFrame, window_size: int = MOVING_AVG_ROWS
) -> DataFrame:
    """Compute the trailing average over ``window_size`` readings, ordered by city name and date."""
    return (
        _partition_series_by_city(readings, cities)
        .withColumn(
            "temp_7day_avg_c", moving_avg(date_window("city_name"), window_size)
        )
        .orderBy("city_name", "reading_date")
    )


def compute_daily_changes(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the previous reading's mean and the change from it, ordered by city name and date."""
    city_window = date_window("city_name")
    return (
        _partition_series_by_city(readings, cities)
        .withColumns(
            {
                "prev_day_temp_c": F.lag("temp_mean_c").over(city_window),
                "temp_change_c": temp_change(city_window),
            }
        )
        .orderBy("city_name", "reading_date")
    )


def _partition_series_by_city(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Range-partition mean temperatures by city name so the window and sort share one shuffle."""
    named_readings = with_city_names(readings, cities)
    return named_readings.select(
        "city_name", "reading_date", "temp_mean_c"
    ).repartitionByRange("city_name")


def label_directions(changes: DataFrame, city_name: str | None = None) -> DataFrame:
    """Label non-null changes as 'warming' (> 0) or 'cooling' (<= 0), optionally for one city."""
    if city_name is not None:
        changes = changes.filter(F.col("city_name") == city_name)
    return changes.filter("temp_change_c IS NOT NULL").select(
        "city_name",
        iso_date("reading_date"),
        "temp_change_c",
        F.expr("if(temp_change_c > 0, 'warming', 'cooling') AS direction"),
    )


def pivot_cities(averages: DataFrame, city_names: Sequence[str]) -> DataFrame:
    """Pivot the given cities' moving averages to one row per date and one column per city."""
    return (
        averages.filter(F.col("city_name").isin(*city_names))
        .groupBy("reading_date")
        .pivot("city_name", list(city_names))
        .max("temp_7day_avg_c")
        .orderBy("reading_date")
    )


def pivot_panels(
    readings: DataFrame, cities: DataFrame, panel_size: int = 4
) -> DataFrame:
    """Pivot all moving averages into panels of ``panel_size`` cities, assigned in name order."""
    slots = range(1, panel_size + 1)
    panel_assignments = materialize(
        with_row_index(
            cities.select("city_id", "city_name"), "city_name", "nth"
        ).selectExpr(
            "city_id",
            "city_name",
            f"nth DIV {panel_size} AS panel",
            f"nth % {panel_size} + 1 AS slot",
        )
    )
    panel_city_names = panel_assignments.groupBy("panel").agg(
        *[
            F.expr(f"max(city_name) FILTER (WHERE slot = {n}) AS city_{n}")
            for n in slots
        ]
    )
    panel_averages = (
        readings.join(panel_assignments.drop("city_name"), "city_id")
        .repartition("panel")
        .withColumn("average", moving_avg(date_window("panel", "slot")))
        .groupBy("panel", "reading_date")
        .agg(
            *[
                F.expr(f"max(average) FILTER (WHERE slot = {n}) AS avg_{n}")
                for n in slots
            ]
        )
    )
    return panel_averages.join(panel_city_names, "panel").select(
        "panel",
        iso_date("reading_date"),
        *[f"city_{n}" for n in slots],
        *[f"avg_{n}" for n in slots],
    )


def compute_rolling_metrics(
    readings: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute mean temperature and total rainfall over trailing calendar-day windows."""
    city_window = Window.partitionBy("city_id").orderBy("day")
    columns = []
    for days in window_days:
        temp_sum, temp_count, rainfall_sum, rainfall_count = (
            trailing_total(aggregate(measure), city_window.rangeBetween, days)
            for measure in ("temp_mean_c", "rainfall_mm")
            for aggregate in (F.sum, F.count)
        )
        columns += [
            temp_count.cast("int").alias(f"n_{days}d"),
            exact_ratio(temp_sum, temp_count, TEMPERATURE).alias(f"avg_{days}d_c"),
            F.when(rainfall_count > 0, rainfall_sum)
            .cast(TOTAL)
            .alias(f"rain_{days}d_mm"),
        ]
    return readings.withColumn("day", F.unix_date("reading_date")).select(
        *READING_KEY, *columns
    )


def compare_year_over_year(readings: DataFrame) -> DataFrame:
    """Compare each city's months with the prior year, using only days present in both years.

    Ordering by month and day puts the prior year's reading in the preceding row, so ``lag``
    avoids a self-join.
    """
    month_day_window = Window.partitionBy("city_id").orderBy(
        "month_day", "reading_date"
    )
    reading_struct = F.struct("month_day", "year", "temp_mean_c", "rainfall_mm")
    return (
        readings.filter("temp_mean_c IS NOT NULL AND rainfall_mm IS NOT NULL")
        .selectExpr(
            "*",
            "month(reading_date) * 100 + day(reading_date) AS month_day",
            "year(reading_date) AS year",
        )
        .withColumn("prior", F.lag(reading_struct).over(month_day_window))
        .filter("prior.month_day = month_day AND prior.year = year - 1")
        .groupBy("city_id", F.trunc("reading_date", "month").alias("reading_month"))
        .agg(
            F.expr("int(count(*)) AS n_pairs"),
            exact_mean(
                F.expr("temp_mean_c - prior.temp_mean_c"), DecimalType(6, 2)
            ).alias("temp_change_c"),
            exact_total("rainfall_mm").alias("rainfall_mm"),
            exact_total("prior.rainfall_mm").alias("prior_rainfall_mm"),
        )
    )


def moving_avg_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven-reading moving average of each city's daily mean temperature."""
    tables = Tables(spark, data_dir)
    return moving_averages(tables.readings, tables.cities)


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each city's mean temperature between consecutive readings."""
    tables = Tables(spark, data_dir)
    return compute_daily_changes(tables.readings, tables.cities)


def change_direction(
    spark: SparkSession, data_dir: str, city_name: str | None = None
) -> DataFrame:
    """Label non-null day-over-day changes as warming or cooling, optionally for one city."""
    return label_directions(day_over_day_change(spark, data_dir), city_name)


def pivot_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moving averages pivoted for line charts of four cities each."""
    tables = Tables(spark, data_dir)
    return pivot_panels(tables.readings, tables.cities)


def calendar_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling temperature and rainfall over 7 and 30 calendar days, regardless of gaps."""
    return compute_rolling_metrics(Tables(spark, data_dir).readings)


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year comparison for each city and month."""
    return compare_year_over_year(Tables(spark, data_dir).readings)


def scan_date_range(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 12, 2),
    end: date = date(2025, 12, 31),
) -> DataFrame:
    """Return all cities' readings from ``start`` to ``end`` without a full table scan."""
    tables = Tables(spark, data_dir)
    return with_city_names(tables.readings_between(start, end), tables.cities).select(
        "city_id", "city_name", "reading_date", *MEASURES, "loaded_at"
    )
