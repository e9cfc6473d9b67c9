"""Next-day forecasts, trained on earlier dates and generated for a later holdout period.

Each model is a single linear regression across all cities. It corrects a baseline forecast using
features from a city's own earlier readings only, so it also applies to cities unseen in training.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import clamp, tenths
from skyledger.functions.rules import is_wet
from skyledger.models.least_squares import fit_linear, weighted_sum
from skyledger.operators.series import date_window, is_consecutive_day, trailing_total
from skyledger.schemas import READING_KEY
from skyledger.sources.tables import Tables

HOLDOUT_START = date(2025, 10, 1)

# Differences beyond this many tenths of a degree are treated as spikes and clamped.
_SPIKE_TENTHS = 50

# Ridge penalty that keeps the correction near zero until there are a few dozen training examples.
_RIDGE = 10_000


def forecast_temperatures(
    readings: DataFrame, held_out_from: date = HOLDOUT_START
) -> DataFrame:
    """Forecast each held-out mean temperature whose city also has one for the previous day.

    The baseline is the previous day's value, clamped if it is a spike. The model learns how far
    temperatures revert from the baseline towards the city's recent averages.
    """
    city_window = date_window()
    examples = (
        readings.filter("temp_mean_c IS NOT NULL")
        .withColumn("actual", tenths("temp_mean_c"))
        .withColumns(
            {
                "is_case": is_consecutive_day(city_window),
                "previous_c": F.lag("temp_mean_c").over(city_window),
                **{f"ago_{n}": F.lag("actual", n).over(city_window) for n in (1, 2, 3)},
                "week": _trailing_mean("actual", 7),
                "month": _trailing_mean("actual", 30),
            }
        )
        .filter("is_case")
        .selectExpr(
            "*", "array_sort(array(ago_1, nvl(ago_2, ago_1), ago_3))[1] AS usual"
        )
        .withColumn("guess", F.col("usual") + _clamp_difference("ago_1 - usual"))
    )
    features = {
        "to_last": _clamp_difference("ago_1 - guess"),
        "to_second_last": _clamp_difference("nvl(ago_2, guess) - guess"),
        "to_week": _clamp_difference("week - guess"),
        "to_month": _clamp_difference("month - guess"),
    }
    return _with_correction(
        examples, features, _clamp_difference("actual - guess"), held_out_from
    ).selectExpr(
        *READING_KEY,
        "temp_mean_c AS actual_c",
        "previous_c",
        "(guess + correction) / 10 AS forecast_c",
    )


def predict_rain(readings: DataFrame, held_out_from: date = HOLDOUT_START) -> DataFrame:
    """Predict the rain probability for each held-out day with a rainfall reading the day before.

    The baseline is the city's share of wet days to date. A least-squares fit minimises the
    squared error of the probability directly. Probabilities are integer percentages while fitting.
    """
    city_window = date_window()
    history_window = city_window.rowsBetween(Window.unboundedPreceding, -1)
    # Additive smoothing: four pseudo-observations, two wet, keep short histories off 0% and 100%.
    wet_share = F.floor(
        (F.sum("wet").over(history_window) + 200)
        / (F.count("wet").over(history_window) + 4)
    )
    examples = (
        readings.filter("rainfall_mm IS NOT NULL")
        .withColumn("is_wet", is_wet())
        .selectExpr(
            "*",
            "100 * bigint(is_wet) AS wet",
            "bigint(30 * log1p(greatest(rainfall_mm, 0))) depth",
        )
        .withColumns(
            {
                "is_case": is_consecutive_day(city_window),
                "guess": wet_share,
                "month": _trailing_mean("wet", 30),
                **{f"depth_{n}": F.lag("depth", n).over(city_window) for n in (1, 2)},
            }
        )
        .filter("is_case")
    )
    features = {
        "level": F.lit(100),
        "share_so_far": F.col("guess"),
        "recent_share": F.floor("month"),
        "any_rain_last": F.expr("100 * bigint(depth_1 > 0)"),
        "depth_last": F.col("depth_1"),
        "depth_second_last": F.coalesce("depth_2", "depth_1"),
    }
    return _with_correction(
        examples, features, F.expr("wet - guess"), held_out_from
    ).select(
        *READING_KEY,
        "is_wet",
        clamp(F.expr("(guess + correction) / 100"), 0.0, 1.0).alias("wet_probability"),
    )


def _trailing_mean(column: str, n_rows: int) -> Column:
    """Return the mean over up to ``n_rows`` preceding rows of the same city."""
    frame = date_window().rowsBetween
    return F.try_divide(
        trailing_total(F.sum(column), frame, n_rows, lag=1),
        trailing_total(F.count(column), frame, n_rows, lag=1),
    )


def _clamp_difference(difference: str) -> Column:
    return clamp(F.expr(f"bigint(rint({difference}))"), -_SPIKE_TENTHS, _SPIKE_TENTHS)


def _with_correction(
    examples: DataFrame,
    features: dict[str, Column],
    residual: Column,
    held_out_from: date,
) -> DataFrame:
    """Fit the training residuals and return the held-out rows with a predicted ``correction``."""
    examples = examples.withColumns({**features, "error": residual})
    is_held_out = F.col("reading_date") >= held_out_from
    weights = fit_linear(examples.filter(~is_held_out), list(features), "error", _RIDGE)
    return examples.filter(is_held_out).withColumn(
        "correction", weighted_sum(list(features), weights)
    )


def forecast_next_day_temp(
    spark: SparkSession, data_dir: str, held_out_from: date = HOLDOUT_START
) -> DataFrame:
    """Return next-day mean temperature forecasts and actual values for the holdout period."""
    return forecast_temperatures(Tables(spark, data_dir).readings, held_out_from)


def predict_rain_next_day(
    spark: SparkSession, data_dir: str, held_out_from: date = HOLDOUT_START
) -> DataFrame:
    """Return next-day rain probabilities and actual outcomes for the holdout period."""
    return predict_rain(Tables(spark, data_dir).readings, held_out_from)
