"""Reporting job: export the data for the four trend charts."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics.views import register_views
from skyledger.schemas import TOTAL
from skyledger.session import run_concurrently
from skyledger.sources.scratch import new_folder
from skyledger.sources.tables import Tables

# Queries for each chart's points, in plot order. The two time series views are already sorted by
# city and date; sorting them again would cost a second shuffle of all readings.
CHARTS = {
    "moving_avg_temp": """
        SELECT 'temp_7day_avg_c' AS series, city_name, string(reading_date) AS date_label,
               temp_7day_avg_c AS value
        FROM v_moving_avg_temp""",
    "day_over_day_change": """
        SELECT 'temp_change_c' AS series, city_name, string(reading_date) AS date_label,
               temp_change_c AS value
        FROM v_day_over_day_change
        WHERE city_name = :city_name""",
    "rainfall_ranking": """
        SELECT 'total_rainfall_mm' AS series, city_name, '' AS date_label,
               total_rainfall_mm AS value
        FROM v_city_rainfall_ranking
        ORDER BY rainfall_rank, city_name""",
    "extremes_per_city": """
        SELECT series, city_name, '' AS date_label, value
        FROM v_extremes_per_city UNPIVOT (value FOR series IN (hottest_temp_c, wettest_day_mm))
        ORDER BY city_name, series""",
}


def export_charts(
    spark: SparkSession, store_dir: str, output_dir: str, city_name: str | None = None
) -> DataFrame:
    """Write each chart's points to ``<output_dir>/<chart>``, overwriting the previous export.

    The day-over-day chart shows one city, by default the one with the lowest id. Returns the
    exported points of all charts.
    """
    if city_name is None:
        cities = Tables(spark, store_dir).cities
        city_name = cities.selectExpr("min_by(city_name, city_id)").first()[0]
    register_views(spark, store_dir)

    def export_chart(chart: str) -> DataFrame:
        points = (
            spark.sql(CHARTS[chart], args={"city_name": city_name})
            .filter("value IS NOT NULL")
            .selectExpr(
                f"'{chart}' AS chart",
                "series",
                "city_name",
                "date_label",
                f"CAST(value AS {TOTAL.simpleString()}) AS value",
            )
        )
        points.write.parquet(f"{output_dir}/{chart}", mode="overwrite")
        return spark.read.schema(points.schema).parquet(f"{output_dir}/{chart}")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(export_chart, c) for c in CHARTS]),
    )


def chart_data_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four trend charts to a scratch directory and return their data points."""
    return export_charts(spark, data_dir, new_folder(spark, "charts"))
