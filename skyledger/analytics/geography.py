"""Spatial reports on cities and their neighbours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from skyledger.functions import globe
from skyledger.functions.numbers import exact_mean, exact_ratio, exact_total
from skyledger.operators.clusters import with_cluster
from skyledger.operators.nearest import nearest_neighbours
from skyledger.operators.neighbour_medians import neighbour_medians
from skyledger.operators.neighbourhoods import Neighbourhoods, find_neighbourhoods
from skyledger.operators.pairing import common_days_by_tiles, pack_series
from skyledger.schemas import RAINFALL, READING_KEY, TEMPERATURE
from skyledger.session import run_concurrently
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import Tables

NEIGHBOUR_RADIUS_KM = 50.0
REGION_HOP_KM = 25.0
HEAVY_RAIN_MM = 20


def compute_grid_means(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Aggregate daily weather for each one-degree grid cell that has readings."""
    cells = cities.selectExpr(
        "city_id",
        "int(floor(latitude)) AS cell_lat",
        "int(floor(longitude)) AS cell_lon",
    )
    return (
        readings.join(cells, "city_id")
        .groupBy("cell_lat", "cell_lon", "reading_date")
        .agg(
            F.expr("count(*) AS n_cities"),
            exact_mean("temp_mean_c", TEMPERATURE).alias("mean_temp_c"),
            exact_mean("rainfall_mm", RAINFALL).alias("mean_rainfall_mm"),
            F.max("temp_max_c").alias("highest_c"),
        )
    )


def find_regions(cities: DataFrame, hop_km: float = REGION_HOP_KM) -> DataFrame:
    """Find connected components of cities within ``hop_km``, labelled by their lowest city id."""
    points = globe.to_cartesian_points(cities).withColumn("day", F.lit(0))
    clustered = with_cluster(points, hop_km).select("city_id", "cluster")
    regions = clustered.groupBy("cluster").agg(
        F.min("city_id").alias("region_id"), F.expr("count(*) AS region_size")
    )
    assignments = clustered.join(materialize(regions), "cluster")
    return cities.join(assignments, "city_id", "left").selectExpr(
        "city_id",
        "coalesce(region_id, city_id) AS region_id",
        "coalesce(region_size, 1) AS region_size",
    )


def find_rain_systems(
    readings: DataFrame,
    cities: DataFrame,
    min_rainfall_mm: int = HEAVY_RAIN_MM,
    hop_km: float = NEIGHBOUR_RADIUS_KM,
) -> DataFrame:
    """Cluster heavy-rain readings into events, linking those within ``hop_km`` and one day."""
    heavy_rain = materialize(
        readings.filter(f"rainfall_mm >= {min_rainfall_mm}")
        .selectExpr(*READING_KEY, "rainfall_mm", "unix_date(reading_date) AS day")
        .join(globe.to_cartesian_points(cities).drop("site"), "city_id")
    )
    return (
        with_cluster(heavy_rain, hop_km)
        .groupBy("cluster")
        .agg(
            F.min("reading_date").alias("start_date"),
            F.expr("min(struct(reading_date, city_id)).city_id AS first_city_id"),
            F.max("reading_date").alias("end_date"),
            F.expr("count(*) AS n_readings"),
            F.expr("count(DISTINCT city_id) AS n_cities"),
            exact_total("rainfall_mm").alias("total_rainfall_mm"),
            F.max("rainfall_mm").alias("peak_rainfall_mm"),
        )
        .drop("cluster")
    )


def correlate_neighbours(
    readings: DataFrame,
    cities: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    min_days: int = 30,
) -> DataFrame:
    """Compute temperature correlation and mean offset for nearby cities with enough common days."""
    city_counts = readings.dropna(subset=["temp_mean_c"]).groupBy("city_id").count()
    eligible = cities.join(
        city_counts.filter(f"count >= {min_days}"), "city_id", "left_semi"
    )
    neighbourhoods, series = run_concurrently(
        readings.sparkSession,
        lambda: find_neighbourhoods(materialize(eligible), radius_km),
        lambda: pack_series(readings),
    )
    days = common_days_by_tiles(
        neighbourhoods.city_pairs(), series, neighbourhoods.placed
    )
    return _correlate(days).filter(f"n_days >= {min_days}")


def _correlate(days: DataFrame) -> DataFrame:
    """Correlate each city pair using integer moments, so zero variance is detected exactly."""

    def comoment(x: str, y: str) -> str:
        """Build SQL for ``n * sum(x * y) - sum(x) * sum(y)``, using decimals to avoid overflow."""
        xy, x, y = (
            f"CAST(sum({term}) AS decimal(19, 0))" for term in (f"{x} * {y}", x, y)
        )
        return f"double(count(*) * {xy} - {x} * {y})"

    denominator = f"sqrt({comoment('own', 'own')} * {comoment('other', 'other')})"
    offset = exact_ratio(
        F.expr("sum(own - other) * 0.1"), F.expr("count(*)"), DecimalType(6, 2)
    )
    return days.groupBy(
        F.expr("city_id AS city_id_a"), F.expr("neighbour_id AS city_id_b")
    ).agg(
        F.expr("count(*) AS n_days"),
        F.expr(f"try_divide({comoment('own', 'other')}, {denominator}) AS correlation"),
        offset.alias("mean_offset_c"),
    )


def find_spatial_outliers(
    readings: DataFrame,
    neighbourhoods: Neighbourhoods,
    threshold_c: int = 5,
    min_neighbours: int = 3,
) -> DataFrame:
    """Find mean temperatures more than ``threshold_c`` from their neighbours' median that day."""
    return (
        neighbour_medians(readings, neighbourhoods)
        .withColumn("deviation_c", F.expr("temp_mean_c - neighbour_median_c"))
        .filter(
            f"n_neighbours >= {min_neighbours} AND abs(deviation_c) > {threshold_c}"
        )
    )


def nearest_cities(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each city's ``k`` nearest neighbours, for filling gaps or detecting duplicate cities."""
    return nearest_neighbours(Tables(spark, data_dir).cities, k)


def neighbour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings whose mean temperature is an outlier among cities within 50 km."""
    tables = Tables(spark, data_dir)
    return find_spatial_outliers(
        tables.readings, find_neighbourhoods(tables.cities, NEIGHBOUR_RADIUS_KM)
    )


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the temperature correlation between cities within 50 km of each other."""
    tables = Tables(spark, data_dir)
    return correlate_neighbours(tables.readings, tables.cities)


def grid_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily temperature and rainfall on a one-degree grid."""
    tables = Tables(spark, data_dir)
    return compute_grid_means(tables.readings, tables.cities)


def city_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into regions connected by hops of at most 25 km."""
    return find_regions(Tables(spark, data_dir).cities)


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report heavy-rain events with their spatial and temporal extent."""
    tables = Tables(spark, data_dir)
    return find_rain_systems(tables.readings, tables.cities)
