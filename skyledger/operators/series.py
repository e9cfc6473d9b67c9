"""Time series operators for readings with at most one row per city and date."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.numbers import exact_mean
from skyledger.schemas import TEMPERATURE

MOVING_AVG_ROWS = 7


def date_window(*partition_cols: str) -> WindowSpec:
    """Return a date-ordered window partitioned by ``partition_cols`` (default ``city_id``)."""
    return Window.partitionBy(*(partition_cols or ["city_id"])).orderBy("reading_date")


def with_city_names(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add ``city_name``, dropping rows with no matching city."""
    return df.join(cities.select("city_id", "city_name"), "city_id")


def latest_date(readings: DataFrame) -> Column:
    """Return the latest reading date as a scalar subquery."""
    return readings.select(F.max("reading_date")).scalar()


def moving_avg(window: WindowSpec, n_rows: int = MOVING_AVG_ROWS) -> Column:
    """Return the trailing average of the mean temperature over ``n_rows`` rows (not days)."""
    return exact_mean(
        "temp_mean_c", TEMPERATURE, over=window.rowsBetween(1 - n_rows, 0)
    )


def temp_change(window: WindowSpec) -> Column:
    """Return the change in mean temperature from the previous row, regardless of date gaps."""
    return F.col("temp_mean_c") - F.lag("temp_mean_c").over(window)


def trailing_total(
    agg_expr: Column,
    frame_fn: Callable[[int, int], WindowSpec],
    length: int,
    lag: int = 0,
) -> Column:
    """Return a sum or count over ``length`` steps, ending ``lag`` steps before the current row.

    ``frame_fn`` is a window's ``rowsBetween`` or ``rangeBetween``. Spark recomputes a sliding frame
    for every row, whereas the difference of two running totals costs the same at any length.
    """
    running_total = agg_expr.over(frame_fn(Window.unboundedPreceding, -lag))
    return running_total - F.zeroifnull(
        agg_expr.over(frame_fn(Window.unboundedPreceding, -lag - length))
    )


def is_consecutive_day(window: WindowSpec) -> Column:
    """Check whether the previous row is exactly one day earlier; null for a series' first row."""
    return F.datediff("reading_date", F.lag("reading_date").over(window)) == 1


def find_streaks(
    df: DataFrame, group_cols: Sequence[str], *aggregates: Column, min_days: int = 1
) -> DataFrame:
    """Return one row per maximal streak of a city's consecutive dates with equal ``group_cols``.

    Uses gaps-and-islands: date minus row number is constant within a streak and identifies it.
    Streaks shorter than ``min_days`` are dropped. If ``min_days > 1``, isolated days are filtered
    out before the aggregation, which would otherwise hold a group in memory for each of them.
    """
    window = Window.partitionBy("city_id").orderBy(*group_cols, "reading_date")
    day = F.unix_date("reading_date")
    streak_cols = {
        "streak": day - F.row_number().over(window),
        "may_count": F.lit(min_days <= 1),
    }
    for offset in (-1, 1) if min_days > 1 else ():
        is_same_streak = F.lead(day, offset).over(window) == day + offset
        for name in group_cols:
            is_same_streak &= F.lead(name, offset).over(window).eqNullSafe(F.col(name))
        streak_cols["may_count"] |= is_same_streak
    return (
        df.withColumns(streak_cols)
        .filter("may_count")
        .groupBy("city_id", *group_cols, "streak")
        .agg(
            F.min("reading_date").alias("start_date"),
            F.max("reading_date").alias("end_date"),
            F.expr("int(count(*)) AS n_days"),
            *aggregates,
        )
        .filter(f"n_days >= {min_days}")
        .drop("streak")
    )


def change_spans(changes: DataFrame) -> DataFrame:
    """Return the ``first_change`` and ``last_change`` dates for each changed city."""
    return changes.groupBy("city_id").agg(
        F.min("reading_date").alias("first_change"),
        F.max("reading_date").alias("last_change"),
    )


def get_context_rows(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the stored rows needed to recompute moving averages after ``changes``.

    For each changed city, these are the rows from the first to the last changed date, plus enough
    to fill a window on either side. Preceding rows are flagged ``is_lead_in``: they are inputs to
    later averages, but their own averages cannot change.
    """
    days_outside_sql = "greatest(datediff(first_change, reading_date), datediff(reading_date, last_change))"
    distance_window = Window.partitionBy("city_id", "is_lead_in", "is_after").orderBy(
        "days_outside"
    )
    return (
        stored.join(change_spans(changes), "city_id")
        .selectExpr(
            "*",
            "reading_date < first_change AS is_lead_in",
            "reading_date > last_change AS is_after",
            f"greatest({days_outside_sql}, 0) AS days_outside",
        )
        .withColumn("steps", F.rank().over(distance_window))
        .filter(f"steps < {MOVING_AVG_ROWS}")
        .select(*stored.columns, "is_lead_in")
    )
