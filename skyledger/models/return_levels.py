"""Extreme-value estimates of each city's maximum daily rainfall."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.tables import Tables

EULER_GAMMA = 0.5772156649


def fit_return_levels(
    readings: DataFrame,
    periods: Sequence[int] = (10, 50),
    min_days: int = 300,
    min_years: int = 3,
) -> DataFrame:
    """Fit a Gumbel distribution to each city's annual rainfall maxima by the method of moments.

    Years with fewer than ``min_days`` values are excluded, as they may miss the true maximum.
    """
    annual_maxima = (
        readings.groupBy("city_id", F.year("reading_date"))
        .agg(F.count("rainfall_mm").alias("n_days"), F.max("rainfall_mm").alias("peak"))
        .filter(f"n_days >= {min_days}")
    )
    return_levels = [
        f"location_mm + scale_mm * {-math.log(-math.log(1 - 1 / years))}D AS level_{years}y_mm"
        for years in periods
    ]
    return (
        annual_maxima.groupBy("city_id")
        .agg(
            F.expr("int(count(*)) AS n_years"),
            F.expr("double(sum(peak) / count(*)) AS mean_peak"),
            F.expr(
                "if(min(peak) = max(peak), 0, stddev_samp(peak)) * sqrt(6) / pi() AS scale_mm"
            ),
        )
        .filter(f"n_years >= {min_years}")
        .withColumn("location_mm", F.expr(f"mean_peak - {EULER_GAMMA}D * scale_mm"))
        .selectExpr("city_id", "n_years", "location_mm", "scale_mm", *return_levels)
    )


def rainfall_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's 10-year and 50-year return levels for daily rainfall."""
    return fit_return_levels(Tables(spark, data_dir).readings)
