"""Maintain city trends and rankings from the stream of raw records.

For each city and date, the valid, storable record with the highest sequence number is used,
regardless of arrival order or the other records in its run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.analytics.rankings import RAINFALL_BUCKET_MM
from skyledger.functions.numbers import exact_total
from skyledger.operators.copies import latest_per_key
from skyledger.operators.loading import (
    DELIVERY_KEY,
    well_formed_records,
    get_latest_readings,
)
from skyledger.operators.ranking import with_rank
from skyledger.operators.series import (
    date_window,
    moving_avg,
    temp_change,
    with_city_names,
)
from skyledger.schemas import RAW_RECORDS, READING_KEY
from skyledger.sources.keyed_table import partition_by_id_block
from skyledger.sources.scratch import materialize
from skyledger.sources.series_table import SeriesTable
from skyledger.sources.tables import Tables, table_path
from skyledger.streaming.landing import read_landing_stream
from skyledger.streaming.live_folder import LiveFolder

_TOTALS_SCHEMA = """n_days bigint, total_rainfall_mm decimal(16,1), hottest_temp_c decimal(4,1),
             wettest_day_mm decimal(6,1)"""


def follow_trends(
    records: DataFrame, cities: DataFrame, folder: LiveFolder
) -> DataFrame:
    """Update and return the table of moving averages and day-over-day changes.

    A late or corrected reading also updates up to six following days.
    """
    value_cols = ["ingest_seq", "temp_mean_c"]
    keyed_table = folder.table(
        "city_trends",
        """city_id bigint, reading_date date, temp_mean_c decimal(4,1),
           temp_7day_avg_c decimal(4,1), temp_change_c decimal(5,1), ingest_seq bigint""",
        READING_KEY,
        folder.layout.partitions(),
    )
    trends_table = SeriesTable.of(keyed_table, folder.layout)

    def process_batch(batch: DataFrame) -> None:
        incoming = materialize(get_latest_readings(batch, cities, values=value_cols))
        existing = trends_table.around(incoming).select(
            *READING_KEY, *value_cols, "is_lead_in"
        )
        combined = existing.unionByName(incoming.withColumn("is_lead_in", F.lit(False)))
        latest_readings = latest_per_key(
            combined.repartition("city_id"),
            READING_KEY,
            ["ingest_seq"],
            [*value_cols, "is_lead_in"],
        )
        updated_trends = latest_readings.withColumns(
            {
                "temp_7day_avg_c": moving_avg(date_window()),
                "temp_change_c": temp_change(date_window()),
            }
        )
        trends_table.upsert(updated_trends.filter("NOT is_lead_in").drop("is_lead_in"))

    folder.follow(
        well_formed_records(records).select(*DELIVERY_KEY, *value_cols), process_batch
    )
    return trends_table.read().drop("ingest_seq")


def follow_summary(
    records: DataFrame, cities: DataFrame, folder: LiveFolder
) -> DataFrame:
    """Update and return the table of each city's totals, extremes and rainfall rank.

    A maximum cannot be retracted incrementally, so each batch recomputes the affected city-months
    from daily rows, then those cities' totals from monthly rows. Only ranking involves other
    cities.
    """
    value_cols = ["ingest_seq", "temp_max_c", "rainfall_mm"]
    daily_table = folder.table(
        "days",
        """city_id bigint, reading_date date, ingest_seq bigint, temp_max_c decimal(4,1),
           rainfall_mm decimal(6,1)""",
        READING_KEY,
        folder.layout.partitions(),
    )
    monthly_table = folder.table(
        "months",
        f"city_id bigint, month date, {_TOTALS_SCHEMA}",
        ["city_id", "month"],
        folder.layout.yearly().partitions("month"),
    )
    summary_table = folder.table(
        "city_summary",
        f"city_id bigint, city_name string, {_TOTALS_SCHEMA}, rainfall_rank bigint",
        ["city_id"],
        partition_by_id_block("city_id"),
    )

    def process_batch(batch: DataFrame) -> None:
        incoming = materialize(get_latest_readings(batch, cities, values=value_cols))
        changed_keys = incoming.selectExpr(
            "city_id", "trunc(reading_date, 'month') AS month"
        )
        merged_readings = daily_table.fold(
            incoming,
            lambda df: latest_per_key(df, READING_KEY, ["ingest_seq"], value_cols),
        )
        daily_totals = merged_readings.selectExpr(
            "city_id",
            "trunc(reading_date, 'month') AS month",
            "1L AS n_days",
            "rainfall_mm AS total_rainfall_mm",
            "temp_max_c AS hottest_temp_c",
            "rainfall_mm AS wettest_day_mm",
        )
        affected_days = daily_totals.join(
            changed_keys, ["city_id", "month"], "left_semi"
        )
        monthly_table.upsert(_aggregate_totals(affected_days, "city_id", "month"))
        updated_totals = _aggregate_totals(
            monthly_table.read().join(changed_keys, "city_id", "left_semi"), "city_id"
        )
        unchanged_totals = (
            summary_table.read()
            .drop("rainfall_rank")
            .join(changed_keys, "city_id", "left_anti")
        )
        totals = materialize(
            unchanged_totals.unionByName(with_city_names(updated_totals, cities))
        )
        summary_table.replace_partitions(
            with_rank(totals, "total_rainfall_mm", "rainfall_rank", RAINFALL_BUCKET_MM)
        )

    folder.follow(
        well_formed_records(records).select(*DELIVERY_KEY, *value_cols), process_batch
    )
    return summary_table.read().drop("city_id")


def _aggregate_totals(totals: DataFrame, *group_cols: str) -> DataFrame:
    return totals.groupBy(*group_cols).agg(
        F.sum("n_days").alias("n_days"),
        exact_total("total_rainfall_mm").alias("total_rainfall_mm"),
        F.max("hottest_temp_c").alias("hottest_temp_c"),
        F.max("wettest_day_mm").alias("wettest_day_mm"),
    )


def stream_city_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw records and return the moving averages and day-over-day changes."""
    records = read_landing_stream(
        spark, table_path(data_dir, "raw_records"), RAW_RECORDS
    )
    return follow_trends(
        records, Tables(spark, data_dir).cities, LiveFolder.fresh(spark)
    )


def stream_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw records and return each city's rainfall rank and extremes."""
    records = read_landing_stream(
        spark, table_path(data_dir, "raw_records"), RAW_RECORDS
    )
    return follow_summary(
        records, Tables(spark, data_dir).cities, LiveFolder.fresh(spark)
    )
