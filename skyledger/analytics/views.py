"""SQL views for the four trend analyses, persisted with a store and always up to date.

Spark re-resolves a view's SQL text for every query, so these views refresh the tables' file
listings on each use, in any session. A DataFrame-backed view would keep a stale file listing.
"""

from functools import partial
from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analytics.rankings import RAINFALL_BUCKET_MM
from skyledger.operators.series import MOVING_AVG_ROWS
from skyledger.session import run_concurrently
from skyledger.sources import files
from skyledger.sources.tables import table_path

# Range-partition by city name so the window and the final sort share one shuffle.
_SERIES_SQL = """(SELECT /*+ REPARTITION_BY_RANGE(city_name) */ city_name, reading_date, temp_mean_c
              FROM $readings JOIN $cities USING (city_id))"""
_CITY_DATE_WINDOW = "PARTITION BY city_name ORDER BY reading_date"
_MOVING_AVG_WINDOW = f"{_CITY_DATE_WINDOW} ROWS {MOVING_AVG_ROWS - 1} PRECEDING"

VIEWS = {
    "v_moving_avg_temp": f"""
        SELECT *, CAST(
            try_divide(sum(temp_mean_c) OVER ({_MOVING_AVG_WINDOW}), count(temp_mean_c) OVER ({_MOVING_AVG_WINDOW}))
            AS decimal(4, 1)) AS temp_7day_avg_c
        FROM {_SERIES_SQL}
        ORDER BY city_name, reading_date""",
    "v_day_over_day_change": f"""
        SELECT *, temp_mean_c - prev_day_temp_c AS temp_change_c
        FROM (SELECT *, lag(temp_mean_c) OVER ({_CITY_DATE_WINDOW}) AS prev_day_temp_c FROM {_SERIES_SQL})
        ORDER BY city_name, reading_date""",
    "v_city_rainfall_ranking": f"""
        WITH totals AS (
            SELECT city_name, if(n_values > 0, total, NULL) AS total_rainfall_mm,
                   CAST(try_divide(total, n_values) AS decimal(6, 1)) AS avg_daily_rainfall_mm
            FROM (SELECT city_id, sum(rainfall_mm) AS total, count(rainfall_mm) AS n_values
                  FROM $readings GROUP BY city_id)
            JOIN $cities USING (city_id)
        ), levels AS (
            SELECT total_rainfall_mm AS level, count(*) AS n,
                   floor(total_rainfall_mm / {RAINFALL_BUCKET_MM}) AS band
            FROM totals GROUP BY total_rainfall_mm
        ), bands AS (
            SELECT band, sum(n_all) OVER (ORDER BY band DESC NULLS FIRST) - n_all AS n_above
            FROM (SELECT band, sum(n) AS n_all FROM levels GROUP BY band)
        ), ranks AS (
            SELECT level, n_above + sum(n) OVER (PARTITION BY levels.band ORDER BY level DESC)
                          - n + 1 AS rainfall_rank
            FROM levels JOIN bands ON levels.band <=> bands.band
        )
        SELECT totals.*, rainfall_rank FROM totals JOIN ranks ON total_rainfall_mm <=> level
        ORDER BY rainfall_rank, city_name""",
    "v_extremes_per_city": """
        SELECT city_name, hottest_temp_c, hottest_date, wettest_day_mm, wettest_date
        FROM (
            SELECT city_id, max(temp_max_c) AS hottest_temp_c, max(rainfall_mm) AS wettest_day_mm,
                   max_by(reading_date, temp_max_c * 1e8 - unix_date(reading_date)) AS hottest_date,
                   max_by(reading_date, rainfall_mm * 1e8 - unix_date(reading_date)) AS wettest_date
            FROM $readings GROUP BY city_id
        ) JOIN $cities USING (city_id)
        ORDER BY city_name""",
}

# Spark optimizes away a view's ORDER BY under max, but not under max_by (order-dependent on ties).
_CITY_SUMMARY_SQL = """
    WITH latest_average AS (
        SELECT city_name, max(reading_date) AS latest_date,
               max(struct(reading_date, temp_7day_avg_c)).temp_7day_avg_c AS temp_7day_avg_c
        FROM v_moving_avg_temp
        GROUP BY city_name
    ), latest_change AS (
        SELECT city_name, max(struct(reading_date, temp_change_c)).temp_change_c AS temp_change_c
        FROM v_day_over_day_change
        GROUP BY city_name
    )
    SELECT city_name, latest_date, temp_7day_avg_c, temp_change_c,
           total_rainfall_mm, rainfall_rank, hottest_temp_c, wettest_day_mm
    FROM latest_average
    JOIN latest_change USING (city_name)
    JOIN v_city_rainfall_ranking USING (city_name)
    JOIN v_extremes_per_city USING (city_name)"""

_READING_SUMMARY_SQL = """
    SELECT city_name, reading_date, temp_7day_avg_c, temp_change_c,
           total_rainfall_mm, rainfall_rank, hottest_temp_c, wettest_day_mm
    FROM v_moving_avg_temp
    JOIN v_day_over_day_change USING (city_name, reading_date)
    JOIN v_city_rainfall_ranking USING (city_name)
    JOIN v_extremes_per_city USING (city_name)"""


def publish_views(spark: SparkSession, folder: str) -> None:
    """Persist the view definitions to a store if missing, then register them in this session."""
    path = table_path(folder, "views")
    if not files.glob_newest_first(spark, f"{path}/part-*"):
        view_map = F.create_map(
            *[F.lit(text) for view in VIEWS.items() for text in view]
        )
        definitions = spark.range(1, numPartitions=1).select(F.explode(view_map))
        definitions.toDF("name", "definition").write.parquet(path, mode="append")
    register_views(spark, folder)


def register_views(spark: SparkSession, folder: str) -> None:
    """Register the stored definitions as temporary views, falling back to ``VIEWS`` if none exist.

    Nothing is written or computed.
    """
    definition_files = files.glob_newest_first(
        spark, f"{table_path(folder, 'views')}/part-*"
    )
    views = (
        dict(spark.read.parquet(*definition_files).collect())
        if definition_files
        else VIEWS
    )
    escaped_folder = folder.replace("`", "``")
    tables = {
        name: f"parquet.`{table_path(escaped_folder, name)}`"
        for name in ("cities", "readings")
    }
    statements = [
        f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {Template(definition).substitute(tables)}"
        for name, definition in views.items()
    ]
    run_concurrently(
        spark, *[partial(spark.sql, statement) for statement in statements]
    )


def city_summary(spark: SparkSession) -> DataFrame:
    """Query the registered views for each city's latest trend, rainfall rank and extremes."""
    return spark.sql(_CITY_SUMMARY_SQL)


def reading_summary(spark: SparkSession) -> DataFrame:
    """Query the registered views for each reading's trend and its city's rank and extremes."""
    return spark.sql(_READING_SUMMARY_SQL)
