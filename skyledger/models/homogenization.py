"""Detect and remove persistent level shifts in city temperatures, e.g. after a station relocation.

Weather and seasonality affect neighbours alike, so they cancel in the difference series of two
nearby cities. A step change in that series could come from either city; a step against most
neighbours is attributed to the city itself (after Menne and Williams, 2009).
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.numbers import clamp
from skyledger.operators.pairing import (
    MONTH_NUMBER,
    common_days,
    n_common_days,
    find_nearest_matches,
    pack_calendars,
    pack_series,
    with_calendars,
    with_tiles,
)
from skyledger.operators.series import date_window
from skyledger.schemas import READING_KEY, TEMPERATURE_CHANGE, TEMPERATURES
from skyledger.sources.scratch import materialize, materialize_all
from skyledger.sources.tables import Tables

MIN_SHIFT_C = 1.0
N_NEIGHBOURS = 8
MAX_KM = 150.0

# Real differences between neighbours never exceed this, so outliers are clamped to it.
_OUTLIER_LIMIT_C = 25.0

# A step is measured between the windows before and after the candidate month, which is excluded.
_SIDE_MONTHS = 4
_MIN_SIDE_DAYS = 45
_MIN_NEIGHBOURS = 2
_SIDES = {"before": (-_SIDE_MONTHS, -1), "after": (1, _SIDE_MONTHS)}
_MONTH = f"{MONTH_NUMBER} AS month"

# A shift must be abrupt: most of it must occur between the weeks just before and after its date.
_JUMP_DAYS = 21
_MIN_JUMP_SHARE = 0.75

# Including the tile in every key keeps a city in the task that aligned its series (no reshuffle).
_CITY_KEY = ["tile", "city_id"]


def find_shifts(
    readings: DataFrame,
    cities: DataFrame,
    min_shift_c: float = MIN_SHIFT_C,
    n_neighbours: int = N_NEIGHBOURS,
    max_km: float = MAX_KM,
) -> DataFrame:
    """Return one row per detected shift, with ``shift_date``, ``shift_c`` and ``n_neighbours``.

    ``shift_date`` is the first day at the new level. Each month is tested against the nearest
    cities in range that have readings before and after it. Months with fewer than two such
    reference cities are skipped.
    """
    return _detect_shifts_with_coverage(
        readings, cities, min_shift_c, n_neighbours, max_km
    )[0]


def homogenize(
    readings: DataFrame,
    cities: DataFrame,
    min_shift_c: float = MIN_SHIFT_C,
    n_neighbours: int = N_NEIGHBOURS,
    max_km: float = MAX_KM,
) -> DataFrame:
    """Adjust the readings for the shifts that ``find_shifts`` detects and add a ``status`` column.

    The status is 'adjusted', 'unchanged', or 'unexamined' if no month of the city could be tested.
    """
    shifts, examined = materialize_all(
        *_detect_shifts_with_coverage(
            readings, cities, min_shift_c, n_neighbours, max_km
        )
    )
    status = """CASE WHEN is_examined IS NULL THEN 'unexamined'
                     WHEN adjustment_c = 0 THEN 'unchanged' ELSE 'adjusted' END AS status"""
    adjusted = remove_shifts(readings, shifts)
    examined_flags = examined.withColumn("is_examined", F.lit(True))
    return adjusted.join(examined_flags, "city_id", "left").selectExpr(
        *adjusted.columns, status
    )


def _detect_shifts_with_coverage(
    readings: DataFrame,
    cities: DataFrame,
    min_shift_c: float,
    n_neighbours: int,
    max_km: float,
) -> tuple[DataFrame, DataFrame]:
    """Return the shifts and the cities that had enough reference cities in at least one month."""
    series = pack_series(readings)
    references = _select_reference_cities(readings, cities, n_neighbours, max_km)
    pairs = references.groupBy("city_id", "neighbour_id").agg(
        F.expr("collect_list(month) months")
    )
    steps = _estimate_steps(
        _compute_pair_differences(with_tiles(pairs, cities), series)
    )
    examined = (
        references.groupBy("city_id", "month")
        .count()
        .filter(f"count >= {_MIN_NEIGHBOURS}")
    )
    consensus = materialize(_find_consensus_steps(steps, min_shift_c))
    return (
        _estimate_shift_dates(_compute_pair_differences(consensus, series)),
        examined.select("city_id").distinct(),
    )


def _select_reference_cities(
    readings: DataFrame, cities: DataFrame, n_neighbours: int, max_km: float
) -> DataFrame:
    """For each city and ``month``, select the nearest cities with enough overlap to test a step."""
    calendars = pack_calendars(readings)
    has_overlap = F.expr(f"{n_common_days('month')} > 0")
    for first, last in _SIDES.values():
        n_days = " + ".join(
            n_common_days(f"month + {i}") for i in range(first, last + 1)
        )
        has_overlap &= F.expr(f"{n_days} >= {_MIN_SIDE_DAYS}")

    def find_candidates(pairs: DataFrame, months: DataFrame) -> DataFrame:
        candidates = (
            with_calendars(pairs, calendars).join(months, "city_id").filter(has_overlap)
        )
        return candidates.select(*pairs.columns, "month")

    months = _find_testable_months(readings)
    return materialize(
        find_nearest_matches(months, cities, find_candidates, n_neighbours, max_km)
    )


def _find_testable_months(readings: DataFrame) -> DataFrame:
    """Return each city's months that have enough readings before and after to detect a step."""
    months = (
        readings.dropna(subset=["temp_mean_c"])
        .groupBy("city_id", F.expr(_MONTH))
        .count()
    )
    city_window = Window.partitionBy("city_id").orderBy("month")
    day_counts = [
        F.sum("count").over(city_window.rangeBetween(*frame))
        for frame in _SIDES.values()
    ]
    is_testable = (day_counts[0] >= _MIN_SIDE_DAYS) & (day_counts[1] >= _MIN_SIDE_DAYS)
    return (
        months.withColumn("is_inner", is_testable)
        .filter("is_inner")
        .select("city_id", "month")
    )


def _compute_pair_differences(pairs: DataFrame, series: DataFrame) -> DataFrame:
    """Compute each pair's daily ``difference`` (city minus neighbour), with a ``month`` index."""
    return common_days(pairs, series).select(
        *pairs.columns,
        "reading_date",
        F.expr(_MONTH),
        clamp(F.expr("(own - other) / 10"), -_OUTLIER_LIMIT_C, _OUTLIER_LIMIT_C).alias(
            "difference"
        ),
    )


def _estimate_steps(differences: DataFrame) -> DataFrame:
    """Estimate a pair's ``step`` at each of its ``months`` with enough overlap on both sides."""
    is_selected = F.expr("array_contains(months, month) AS is_chosen")
    monthly_means = differences.groupBy(
        *_CITY_KEY, "neighbour_id", "month", is_selected
    ).agg(F.expr("count(*) AS n"), F.avg("difference").alias("level"))
    pair_window = Window.partitionBy(*_CITY_KEY, "neighbour_id").orderBy("month")
    levels = {}
    for name, frame in _SIDES.items():
        side_window = pair_window.rangeBetween(*frame)
        levels[name] = F.when(
            F.sum("n").over(side_window) >= _MIN_SIDE_DAYS, _trimmed_mean(side_window)
        )
    return (
        monthly_means.withColumns(levels)
        .selectExpr("*", "after - before AS step", "(before + after) / 2 AS midway")
        .filter("is_chosen AND step IS NOT NULL")
        .drop("is_chosen", "n", "level", *levels)
    )


def _find_consensus_steps(steps: DataFrame, min_shift_c: float) -> DataFrame:
    """Find the months in which a city shifts against most neighbours, one row per neighbour."""
    # Require a strict majority, so a shift in one neighbour is not misattributed to the city.
    month_window = Window.partitionBy(*_CITY_KEY, "month")
    confirms_shift = F.expr(f"step * signum(shift_c) >= {min_shift_c}")
    city_window = Window.partitionBy(*_CITY_KEY).orderBy("month")
    peak_month = F.max_by("month", F.expr("struct(abs(shift_c), month)"))
    return (
        steps.withColumn("shift_c", F.median("step").over(month_window))
        .withColumn("n_neighbours", F.count("step").over(month_window))
        .withColumn("votes", F.count_if(confirms_shift).over(month_window))
        .filter(f"votes >= {_MIN_NEIGHBOURS} AND 2 * votes > n_neighbours")
        .withColumn(
            "peak",
            peak_month.over(city_window.rangeBetween(-_SIDE_MONTHS, _SIDE_MONTHS)),
        )
        .filter("month = peak")
        .select(*_CITY_KEY, "neighbour_id", "peak", "shift_c", "n_neighbours", "midway")
    )


def _trimmed_mean(window: WindowSpec) -> Column:
    """Average ``level`` over the window, dropping the min and max if there are 3 or more values."""
    total, n, low, high = (
        f("level").over(window) for f in (F.sum, F.count, F.min, F.max)
    )
    return F.when(n > 2, F.try_divide(total - low - high, n - 2)).otherwise(
        F.try_divide(total, n)
    )


def _estimate_shift_dates(differences: DataFrame) -> DataFrame:
    """Date each step to the day with the most cumulative evidence for the old level before it.

    Gradual steps are dropped: they come from seasonal differences rather than a relocation.
    """
    new_level_score = clamp(F.expr("(difference - midway) / shift_c"), -1.5, 1.5)
    shift_key = [*_CITY_KEY, "peak", "shift_c", "n_neighbours"]
    shift_window = date_window(*shift_key)
    before = shift_window.rowsBetween(-_JUMP_DAYS, -1)
    after = shift_window.rowsBetween(0, _JUMP_DAYS - 1)
    return (
        differences.filter(f"abs(month - peak) <= {_SIDE_MONTHS}")
        .groupBy(*shift_key, "reading_date")
        .agg(F.avg(new_level_score).alias("evidence"))
        .withColumns(
            {
                "so_far": F.sum("evidence").over(shift_window) - F.col("evidence"),
                "jump": F.avg("evidence").over(after) - F.avg("evidence").over(before),
            }
        )
        .groupBy(*shift_key)
        .agg(F.expr("min(struct(so_far, reading_date AS shift_date, jump)) AS best"))
        .filter(f"best.jump >= {_MIN_JUMP_SHARE}")
        .select(
            "city_id",
            "best.shift_date",
            F.col("shift_c").cast(TEMPERATURE_CHANGE),
            "n_neighbours",
        )
    )


def remove_shifts(readings: DataFrame, shifts: DataFrame) -> DataFrame:
    """Return every reading with ``adjusted_*`` temperatures at the city's most recent level.

    ``adjustment_c`` is the sum of all later shifts, and ``next_shift_date`` the date of the first.
    """
    shifts_by_city = shifts.groupBy("city_id").agg(
        F.expr("collect_list(struct(shift_date, shift_c)) AS shifts")
    )
    total_tenths = (
        "aggregate(later, 0L, (total, shift) -> total + bigint(shift.shift_c * 10))"
    )
    return (
        readings.join(shifts_by_city, "city_id", "left")
        .selectExpr(
            "*", "filter(shifts, shift -> shift.shift_date > reading_date) AS later"
        )
        .withColumn(
            "adjustment_c",
            F.expr(f"nvl({total_tenths}, 0) * 0.1").cast(TEMPERATURE_CHANGE),
        )
        .selectExpr(
            *READING_KEY,
            *TEMPERATURES,
            *[f"{name} + adjustment_c AS adjusted_{name}" for name in TEMPERATURES],
            "adjustment_c",
            "array_min(later.shift_date) AS next_shift_date",
        )
    )


def temperature_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and size of each city's temperature shifts relative to its neighbours."""
    tables = Tables(spark, data_dir)
    return find_shifts(tables.readings, tables.cities)


def homogenize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings adjusted for persistent shifts, which would otherwise bias trends."""
    tables = Tables(spark, data_dir)
    return homogenize(tables.readings, tables.cities)
