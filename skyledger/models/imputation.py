"""Impute missing daily means from the day's maximum and minimum, or from nearby cities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analytics.completeness import impute_daily_temperatures
from skyledger.functions.numbers import tenths
from skyledger.models.least_squares import fit_linear, weighted_sum
from skyledger.operators.pairing import (
    DAY_BIT,
    MONTH_NUMBER,
    common_days,
    n_common_days,
    find_nearest_matches,
    pack_calendars,
    pack_series,
    with_calendars,
    with_tiles,
)
from skyledger.schemas import READING_KEY
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import Tables

_MIDPOINT_WEIGHTS = [0.0, 0.5, 0.5]


def estimate_missing_means(readings: DataFrame) -> DataFrame:
    """Estimate the mean for readings that have a maximum and minimum but no mean.

    Uses one linear regression across all cities, or the midpoint if that has no unique solution.
    """
    features = {
        "one": F.lit(1),
        "high": tenths("temp_max_c"),
        "low": tenths("temp_min_c"),
    }
    examples = readings.dropna(subset=["temp_max_c", "temp_min_c"]).withColumns(
        {**features, "mean": tenths("temp_mean_c")}
    )
    weights = (
        fit_linear(examples.filter("temp_mean_c IS NOT NULL"), list(features), "mean")
        or _MIDPOINT_WEIGHTS
    )
    return examples.filter("temp_mean_c IS NULL").select(
        *READING_KEY,
        "temp_max_c",
        "temp_min_c",
        (weighted_sum(list(features), weights) / 10).alias("estimated_mean_c"),
    )


def estimate_from_neighbours(
    readings: DataFrame,
    cities: DataFrame,
    n_neighbours: int = 5,
    max_km: float = 100.0,
    min_common_days: int = 30,
) -> DataFrame:
    """Estimate the missing daily means within each city's date range from its nearest cities.

    A donor is a city in range with a mean for that day and enough overlapping days. Each donor's
    mean is adjusted by the average offset between the two cities, and the nearest ``n_neighbours``
    are averaged. A day without donors gets a null estimate and the ``status`` 'unfilled'.
    """
    series = pack_series(readings)
    means = readings.selectExpr(
        "city_id AS neighbour_id", "reading_date", "temp_mean_c"
    ).dropna()
    missing_days = (
        impute_daily_temperatures(readings, max_hole_days=0)
        .filter("source = 'missing'")
        .select(READING_KEY)
    )
    missing_days = materialize(missing_days)

    donors = _find_donors(
        missing_days, readings, cities, n_neighbours, max_km, max(min_common_days, 1)
    )
    pairs = with_tiles(donors.select("city_id", "neighbour_id").distinct(), cities)
    offsets = (
        common_days(pairs, series)
        .groupBy("tile", "city_id", "neighbour_id")
        .agg(F.expr("avg(own - other) / 10 AS offset_c"))
    )
    donor_readings = donors.join(offsets, ["city_id", "neighbour_id"]).join(
        means, ["neighbour_id", "reading_date"]
    )
    return (
        missing_days.join(donor_readings, READING_KEY, "left")
        .groupBy(READING_KEY)
        .agg(
            F.expr("count(neighbour_id) AS n_neighbours"),
            F.expr("avg(temp_mean_c + offset_c) AS estimated_mean_c"),
        )
        .withColumn("status", F.expr("if(n_neighbours > 0, 'filled', 'unfilled')"))
    )


def _find_donors(
    missing_days: DataFrame,
    readings: DataFrame,
    cities: DataFrame,
    n_neighbours: int,
    max_km: float,
    min_common_days: int,
) -> DataFrame:
    """For each missing day, find the nearest cities with a mean for that day and enough overlap."""
    calendars = pack_calendars(readings)
    n_observed = "aggregate(map_values(calendar), 0, (n, days) -> n + bit_count(days))"
    n_common = (
        f"aggregate(map_keys(calendar), 0, (n, month) -> n + {n_common_days('month')})"
    )
    has_day = f"(try_element_at(other_calendar, {MONTH_NUMBER}) & {DAY_BIT}) != 0"

    def find_candidates(pairs: DataFrame, days: DataFrame) -> DataFrame:
        eligible_pairs = with_calendars(pairs, calendars).filter(
            f"{n_common} >= {min_common_days}"
        )
        candidates = eligible_pairs.join(days, "city_id").filter(has_day)
        return candidates.select(*pairs.columns, "reading_date")

    # Skip cities with too few readings: they would search the full radius without finding a donor.
    fillable = missing_days.join(
        calendars.filter(f"{n_observed} >= {min_common_days}"), "city_id", "left_semi"
    )
    return materialize(
        find_nearest_matches(fillable, cities, find_candidates, n_neighbours, max_km)
    )


def impute_mean_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the mean for each stored reading that has only a maximum and minimum."""
    return estimate_missing_means(Tables(spark, data_dir).readings)


def fill_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing daily means from nearby cities, including gaps too long to interpolate."""
    tables = Tables(spark, data_dir)
    return estimate_from_neighbours(tables.readings, tables.cities)
