"""Decompose each city's temperature into annual seasonality and a long-term trend."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.tables import Tables

EPOCH = "2020-01-01"
DAYS_PER_YEAR = 365.25

_PREDICTORS = ["years", "cosine", "sine"]
_VARIABLES = [*_PREDICTORS, "temp"]

# Below this threshold, a predictor's variance conditional on the others is only rounding noise.
_VARIANCE_EPSILON = 1e-13


def fit_seasonal_model(readings: DataFrame, min_days: int = 730) -> DataFrame:
    """Fit an intercept, a linear trend and an annual sinusoid per city by least squares.

    A single aggregation computes the covariances, and Gaussian elimination in column expressions
    solves for the coefficients. All estimates are null if the dates make the predictors collinear.
    """
    days = f"datediff(reading_date, DATE '{EPOCH}')"
    phase = f"2 * pi() * pmod({days}, {DAYS_PER_YEAR}D) / {DAYS_PER_YEAR}D"

    def covariance(a: str, b: str) -> Column:
        # Force zero for a constant column, as merging partial aggregates can leave rounding noise.
        return F.expr(f"if(min({b}) = max({b}), 0, covar_pop({a}, {b})) AS {a}_{b}")

    moments = (
        readings.filter("temp_mean_c IS NOT NULL")
        .selectExpr(
            "city_id",
            f"{days} / {DAYS_PER_YEAR}D AS years",
            f"cos({phase}) AS cosine",
            f"sin({phase}) AS sine",
            "double(temp_mean_c) AS temp",
        )
        .groupBy("city_id")
        .agg(
            F.expr("count(*) AS n_days"),
            *[F.expr(f"avg({name}) AS mean_{name}") for name in _VARIABLES],
            *[
                covariance(a, b)
                for a, b in combinations_with_replacement(_VARIABLES, 2)
            ],
        )
        .filter(f"n_days >= {min_days}")
    )
    is_full_rank = " AND ".join(
        f"{name}_{name} > {_VARIANCE_EPSILON}" for name in _PREDICTORS
    )
    estimates = {
        "level_c": "mean_temp"
        + "".join(f" - per_{name} * mean_{name}" for name in _PREDICTORS),
        "trend_c_per_decade": "10 * per_years",
        "amplitude_c": "hypot(per_cosine, per_sine)",
        "rmse_c": "sqrt(greatest(temp_temp, 0))",
    }
    return _solve_coefficients(moments).selectExpr(
        "city_id",
        "n_days",
        *[
            f"if({is_full_rank}, {expr}, NULL) AS {name}"
            for name, expr in estimates.items()
        ],
    )


def _solve_coefficients(moments: DataFrame) -> DataFrame:
    """Add the coefficients ``per_<name>``; ``temp_temp`` becomes the residual variance."""
    for i, pivot in enumerate(_PREDICTORS):
        moments = moments.withColumns(
            {
                f"{a}_{b}": F.expr(
                    f"{a}_{b} - try_divide({pivot}_{a} * {pivot}_{b}, {pivot}_{pivot})"
                )
                for a, b in combinations_with_replacement(_VARIABLES[i + 1 :], 2)
            }
        )
    for i, name in reversed(list(enumerate(_PREDICTORS))):
        solved_terms = "".join(
            f" - {name}_{other} * per_{other}" for other in _PREDICTORS[i + 1 :]
        )
        coefficient = F.expr(f"try_divide({name}_temp{solved_terms}, {name}_{name})")
        moments = moments.withColumn(f"per_{name}", coefficient)
    return moments


def seasonal_trend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate level, trend per decade and seasonal amplitude for cities with two years of data."""
    return fit_seasonal_model(Tables(spark, data_dir).readings)
