"""Gap and flatline detection, backfill planning and imputation for the stored time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import exact_ratio
from skyledger.functions.rules import is_complete
from skyledger.operators.series import date_window, latest_date, find_streaks
from skyledger.schemas import COORDINATES, READING_KEY, TEMPERATURE, TEMPERATURES
from skyledger.sources.service import BACKFILL_DAYS
from skyledger.sources.tables import Tables


def find_gaps(readings: DataFrame) -> DataFrame:
    """Find missing date ranges between each city's first date and the latest date of any city.

    ``is_open`` marks a gap that extends to that latest date: the city has stopped reporting.
    """
    return (
        _with_gap_end(readings)
        .filter("gap_end > reading_date")
        .selectExpr(
            "city_id",
            "date_add(reading_date, 1) AS gap_start",
            "gap_end",
            "datediff(gap_end, reading_date) AS n_days",
            "next_date IS NULL AS is_open",
        )
    )


def _with_gap_end(readings: DataFrame) -> DataFrame:
    """Add ``gap_end``: the last date of the gap after each row, or its own date if no gap follows."""
    return readings.withColumn(
        "next_date", F.lead("reading_date").over(date_window())
    ).withColumn(
        "gap_end", F.coalesce(F.date_sub("next_date", 1), latest_date(readings))
    )


def find_days_to_backfill(readings: DataFrame) -> DataFrame:
    """List missing or incomplete days from each city's first date to the latest date of any city."""
    return (
        _with_gap_end(readings)
        .withColumn("first", F.date_add("reading_date", is_complete().cast("int")))
        .filter("first <= gap_end")
        .selectExpr(
            "*", "explode(sequence(unix_date(first), unix_date(gap_end))) AS day"
        )
        .selectExpr(
            "city_id",
            "date_from_unix_date(day) AS reading_date",
            "day = unix_date(reading_date) AS is_stored",
        )
    )


def plan_gap_requests(
    readings: DataFrame, cities: DataFrame, max_days: int = BACKFILL_DAYS
) -> DataFrame:
    """Plan the fewest requests of at most ``max_days`` that cover all missing or incomplete days.

    Each request starts on the first uncovered day. Planning works on each city's gaps as ranges
    of epoch days, without exploding them into individual days.
    """
    gap_ranges = (
        _with_gap_end(readings)
        .select(
            "city_id",
            (F.unix_date("reading_date") + is_complete().cast("int")).alias("first"),
            F.unix_date("gap_end").alias("last"),
        )
        .filter("first <= last")
        .groupBy("city_id")
        .agg(F.expr("sort_array(collect_list(struct(first, last))) AS needed"))
    )
    first_uncovered = f"greatest(gap.first, try_element_at(starts, -1) + {max_days})"
    request_starts = f"""
        aggregate(needed, CAST(array() AS array<int>), (starts, gap) ->
            CASE WHEN {first_uncovered} > gap.last THEN starts
                 ELSE starts || sequence({first_uncovered}, gap.last, {max_days}) END)"""
    end = f"start + {max_days - 1}"
    ranges_per_request = f"""
        transform({request_starts}, start -> transform(
            filter(needed, gap -> gap.last >= start AND gap.first <= {end}),
            gap -> struct(greatest(gap.first, start) AS first, least(gap.last, {end}) AS last)))"""
    return (
        gap_ranges.selectExpr("city_id", f"explode({ranges_per_request}) AS parts")
        .selectExpr(
            "city_id",
            "date_from_unix_date(array_min(parts.first)) AS start_date",
            "date_from_unix_date(array_max(parts.last)) AS end_date",
            "aggregate(parts, 0, (n, part) -> n + part.last - part.first + 1) AS n_needed",
        )
        .join(cities.select("city_id", "city_name", *COORDINATES), "city_id")
    )


def impute_daily_temperatures(readings: DataFrame, max_hole_days: int = 7) -> DataFrame:
    """Return a mean temperature and its ``source`` for every date in each city's history.

    Gaps of up to ``max_hole_days`` between observations are linearly interpolated. Longer gaps,
    and leading or trailing nulls, stay null.
    """
    window = date_window()
    is_endpoint = F.isnull(F.lag("reading_date").over(window)) | F.isnull(
        F.lead("reading_date").over(window)
    )
    anchors = readings.select(
        *READING_KEY, "temp_mean_c", is_endpoint.alias("is_end")
    ).filter("is_end OR temp_mean_c IS NOT NULL")
    days = anchors.withColumns(
        {
            "span": F.datediff(F.lead("reading_date").over(window), "reading_date"),
            "next_c": F.lead("temp_mean_c").over(window),
        }
    ).selectExpr("*", "explode(sequence(0, coalesce(span, 1) - 1)) AS step")
    weighted_sum = F.expr("temp_mean_c * (span - step) + next_c * step")
    imputed_temp = F.when(F.expr("step = 0"), F.col("temp_mean_c")).when(
        F.expr(f"span - 1 <= {max_hole_days}"),
        exact_ratio(weighted_sum, "span", TEMPERATURE),
    )
    return days.withColumn("temp_mean_c", imputed_temp).selectExpr(
        "city_id",
        "date_add(reading_date, step) AS reading_date",
        "temp_mean_c",
        """CASE WHEN temp_mean_c IS NULL THEN 'missing'
                WHEN step = 0 THEN 'observed'
                ELSE 'interpolated' END AS source""",
    )


def compute_coverage(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute each city's completeness and freshness relative to the latest date of any city."""
    city_stats = readings.groupBy("city_id").agg(
        F.expr("count(*) AS n_readings"),
        F.count_if(is_complete()).alias("n_complete"),
        F.min("reading_date").alias("first_date"),
        F.max("reading_date").alias("last_date"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return (
        cities.select("city_id", "city_name", latest_date(readings).alias("horizon"))
        .join(city_stats, "city_id", "left")
        .selectExpr(
            "* EXCEPT (horizon)",
            "datediff(horizon, last_date) AS days_behind",
            "n_complete / (datediff(horizon, first_date) + 1) AS coverage",
        )
        .fillna(0, ["n_readings", "n_complete"])
    )


def find_flatlines(readings: DataFrame, min_days: int = 5) -> DataFrame:
    """Find streaks of days on which all three of a city's temperatures stayed unchanged."""
    streaks = find_streaks(
        readings.dropna(subset=TEMPERATURES), TEMPERATURES, min_days=min_days
    )
    return streaks.select("city_id", "start_date", "end_date", "n_days", *TEMPERATURES)


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date ranges missing from each city's stored series."""
    return find_gaps(Tables(spark, data_dir).readings)


def gap_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the backfill requests needed to refetch every missing or incomplete day."""
    tables = Tables(spark, data_dir)
    return plan_gap_requests(tables.readings, tables.cities)


def fill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous daily mean temperature series per city, interpolating short gaps."""
    return impute_daily_temperatures(Tables(spark, data_dir).readings)


def city_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness and freshness for every city, including those with no readings."""
    tables = Tables(spark, data_dir)
    return compute_coverage(tables.readings, tables.cities)


def flatlined_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stuck sources that validation misses: five or more days of identical temperatures."""
    return find_flatlines(Tables(spark, data_dir).readings)
