"""Cluster cities into climate types with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import tenths
from skyledger.functions.rules import is_complete
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import Tables

FEATURES = ["mean_temp_c", "temp_sd_c", "mean_range_c", "mean_rainfall_mm"]

_MAX_ATTEMPTS = 10


def compute_climate_features(readings: DataFrame, min_days: int = 30) -> DataFrame:
    """Compute the four ``FEATURES`` for each city with at least ``min_days`` complete readings.

    Exact integer sums ensure that cities with the same values get identical feature vectors.
    """
    sums = (
        readings.filter(is_complete())
        .select(
            "city_id",
            tenths("temp_mean_c").alias("temp"),
            (tenths("temp_max_c") - tenths("temp_min_c")).alias("spread"),
            tenths("rainfall_mm").alias("rain"),
        )
        .groupBy("city_id")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("CAST(sum(temp * temp) AS decimal(17, 0)) AS squares"),
            *[F.sum(name).alias(name) for name in ("temp", "spread", "rain")],
        )
    )
    variance = (
        "double(n * squares - CAST(temp AS decimal(17, 0)) * temp) / (100 * n * n)"
    )
    return sums.filter(f"n >= {min_days}").selectExpr(
        "city_id",
        "temp / (10 * n) AS mean_temp_c",
        f"sqrt({variance}) AS temp_sd_c",
        "spread / (10 * n) AS mean_range_c",
        "rain / (10 * n) AS mean_rainfall_mm",
    )


def assign_clusters(city_features: DataFrame, k: int = 5) -> DataFrame:
    """Add a ``cluster`` column assigning each city to one of ``k`` non-empty clusters.

    With fewer than ``k`` distinct points, each gets its own cluster. Clusters are numbered from 0
    in the order of their lowest ``city_id``.
    """
    points = _standardize_features(materialize(city_features))
    distinct_points = [
        row.point for row in points.select("point").distinct().take(k + 1)
    ]
    if len(distinct_points) <= k:
        position = F.array_position(
            F.lit(distinct_points).cast("array<array<double>>"), F.col("point")
        )
        return _renumber_clusters(points.withColumn("label", position))[0]

    vectors = points.withColumn("features", array_to_vector(F.col("point")))
    # Retry, as initialization can pick too few centroids and a cluster can become empty in fitting.
    for attempt in range(_MAX_ATTEMPTS):
        k_means = KMeans(
            k=k, seed=attempt, initSteps=2 + attempt, maxIter=300, tol=1e-4
        )
        model = k_means.setPredictionCol("label").fit(vectors)
        clustered, n_clusters = _renumber_clusters(model.transform(vectors))
        if n_clusters == k:
            return clustered
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_ATTEMPTS} attempts"
    )


def _standardize_features(city_features: DataFrame) -> DataFrame:
    """Add ``point``: the features scaled to mean 0 and standard deviation 1, or 0 if constant."""
    stats = city_features.selectExpr(
        *[f"struct(avg({f}), stddev_pop({f}))" for f in FEATURES]
    ).first()
    scaled = [
        f"({name} - ({mean!r}D)) / {stddev!r}D" if stddev else "0D"
        for name, (mean, stddev) in zip(FEATURES, stats)
    ]
    return city_features.selectExpr("*", f"array({', '.join(scaled)}) AS point")


def _renumber_clusters(labelled: DataFrame) -> tuple[DataFrame, int]:
    min_city_ids = (
        labelled.groupBy("label").agg(F.min("city_id").alias("city_id")).collect()
    )
    labels = [row.label for row in sorted(min_city_ids, key=lambda row: row.city_id)]
    cluster = F.array_position(F.lit(labels).cast("array<bigint>"), F.col("label")) - 1
    return labelled.select(
        "city_id", *FEATURES, cluster.cast("int").alias("cluster")
    ), len(labels)


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into five climate types by temperature, its variability and rainfall."""
    return assign_clusters(compute_climate_features(Tables(spark, data_dir).readings))
