"""Score incoming records against the baseline for their city and time of year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import real_date
from skyledger.functions.rules import is_complete, is_valid
from skyledger.operators.copies import deduplicate_feed
from skyledger.schemas import READING_KEY
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import Tables

# The four measures, transformed to be nearly independent and roughly symmetric.
FEATURES = {
    "mean_temp": "double(temp_mean_c)",
    "max_above_mean": "double(temp_max_c) - double(temp_mean_c)",
    "min_below_mean": "double(temp_mean_c) - double(temp_min_c)",
    "rainfall": "log1p(greatest(double(rainfall_mm), 0))",
}

# Added to the fitted variances so that a constant or rainless history does not flag every change.
_BASE_VARIANCE = dict.fromkeys(FEATURES, 0.25) | {"rainfall": 0.75}

# Prior weights: how many readings a baseline needs to outweigh its parent baseline.
_PRIOR_READINGS = {"season": 3.0, "city": 0.5}


def fit_baselines(readings: DataFrame) -> DataFrame:
    """Compute the count ``n`` and each feature's median and variance per city and ``month``.

    Both estimates use quantiles, so historical spikes do not widen the baseline.
    """
    # In a normal distribution, the 5th and 95th percentiles are 1.645 sigma from the median.
    quantiles = [
        F.expr(f"percentile({expr}, array(0.05D, 0.5D, 0.95D)) AS {name}")
        for name, expr in FEATURES.items()
    ]
    return (
        readings.filter(is_complete())
        .groupBy("city_id", F.month("reading_date").alias("month"))
        .agg(F.expr("count(*) AS n"), *quantiles)
        .selectExpr(
            "city_id",
            "month",
            "n",
            *[f"{name}[1] AS {name}" for name in FEATURES],
            *[
                f"power(({name}[2] - {name}[0]) / 3.29, 2) AS {name}_var"
                for name in FEATURES
            ],
        )
    )


def score_records(
    records: DataFrame, cities: DataFrame, baselines: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Score each distinct valid record that has a known city and a valid date.

    ``score`` is the largest absolute z-score across features, ``oddest_aspect`` names that
    feature, and ``n_history`` is the baseline's sample size for that city and month.
    """
    valid_records = (
        deduplicate_feed(records)
        .filter(is_valid() & F.isnotnull(real_date(F.col("reading_date"))))
        .withColumn("reading_date", F.expr("try_cast(reading_date AS date)"))
        .withColumn("month", F.month("reading_date"))
    )
    var_scale = (
        "(1 + 1 / (n_history + 1))"  # Doubles the variance for a month with no history
    )
    z_scores = [
        f"abs({expr} - {name}) / sqrt({var_scale} * ({name}_var + {_BASE_VARIANCE[name]})) AS {name}"
        for name, expr in FEATURES.items()
    ]
    when_clauses = " ".join(f"WHEN {name} THEN '{name}'" for name in FEATURES)
    return (
        valid_records.join(
            materialize(_smooth_monthly_baselines(baselines, cities)),
            ["city_name", "month"],
        )
        .selectExpr("ingest_seq", *READING_KEY, "n_history", *z_scores)
        .selectExpr(
            "ingest_seq",
            *READING_KEY,
            "n_history",
            f"greatest({', '.join(FEATURES)}) AS score",
            f"CASE score {when_clauses} END AS oddest_aspect",
        )
        .withColumn("is_outlier", F.col("score") > threshold)
    )


def _smooth_monthly_baselines(baselines: DataFrame, cities: DataFrame) -> DataFrame:
    """Build all city-month baselines, shrinking sparse ones toward the city, then the network."""
    pooled_exprs = ["sum(n) AS n"]
    for name in FEATURES:
        mean = f"sum(n * {name}) / sum(n)"
        variance = (
            f"sum(n * ({name}_var + {name} * {name})) / sum(n) - power({mean}, 2)"
        )
        pooled_exprs += [f"{mean} AS {name}", f"{variance} AS {name}_var"]
    pooled = F.expr(f"struct({', '.join(pooled_exprs)})")

    def shrink(level: str, field: str, prior: str) -> str:
        prior_weight = _PRIOR_READINGS[level]
        weighted = f"nvl({level}.n * {level}.{field}, 0)"
        return f"({weighted} + {prior_weight}D * {prior}) / (nvl({level}.n, 0) + {prior_weight}D)"

    monthly = baselines.selectExpr("city_id", "month", "struct(*) AS season")
    fields = [name + suffix for name in FEATURES for suffix in ("", "_var")]
    return (
        cities.select(
            "city_id", "city_name", baselines.select(pooled).scalar().alias("network")
        )
        .join(baselines.groupBy("city_id").agg(pooled.alias("city")), "city_id", "left")
        .selectExpr("*", "explode(sequence(1, 12)) AS month")
        .join(monthly, ["city_id", "month"], "left")
        .selectExpr(
            "city_id",
            "city_name",
            "month",
            "nvl(season.n, 0) AS n_history",
            *[
                f"{shrink('season', f, shrink('city', f, f'network.{f}'))} AS {f}"
                for f in fields
            ],
        )
    )


def learned_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw records against their city's stored history instead of fixed thresholds."""
    tables = Tables(spark, data_dir)
    baselines = materialize(fit_baselines(tables.readings))
    return score_records(tables.raw_records, tables.cities, baselines)
