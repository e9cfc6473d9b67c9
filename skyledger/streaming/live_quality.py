"""Monitor data quality on the stream of raw records."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import rules
from skyledger.functions.dates import period_start
from skyledger.operators.copies import latest_per_key, build_seq_bitmaps
from skyledger.operators.loading import DELIVERY_KEY
from skyledger.schemas import RAW_RECORDS
from skyledger.sources.keyed_table import partition_by_week
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import table_path
from skyledger.streaming.landing import read_landing_stream
from skyledger.streaming.live_folder import LiveFolder

# Alerts store dates as unvalidated strings, so unparseable dates are partitioned as 1970-01-01.
_DELIVERED_DAY = "coalesce(try_cast(reading_date AS date), DATE '1970-01-01')"


def follow_outcome_counts(
    records: DataFrame, folder: LiveFolder, window: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Update and return distinct record counts by fetch-time window and validation outcome.

    State is stored as bitmaps of sequence numbers, so a record redelivered in any later batch is
    not counted twice.
    """
    key_cols = ["window_start", "outcome", "word"]
    bitmaps_table = folder.table(
        "seen_records",
        "window_start timestamp, outcome string, word bigint, bits bigint",
        key_cols,
        partition_by_week("fetch", "window_start"),
    )

    def process_batch(batch: DataFrame) -> None:
        bitmaps_table.fold(
            build_seq_bitmaps(batch, "ingest_seq", "window_start", "outcome"),
            lambda df: df.groupBy(key_cols).agg(F.bit_or("bits").alias("bits")),
        )

    outcomes = records.select(
        "ingest_seq",
        period_start("fetched_at", window).alias("window_start"),
        rules.outcome().alias("outcome"),
    )
    folder.follow(outcomes, process_batch)
    return (
        bitmaps_table.read()
        .groupBy("window_start", "outcome")
        .agg(F.expr("sum(bit_count(bits)) AS n_records"))
    )


def follow_outlier_alerts(records: DataFrame, folder: LiveFolder) -> DataFrame:
    """Update and return the alerts table, with one row per raw city name, date and warning kind.

    An alert is ``cleared`` while the day's latest valid record does not trigger that warning.
    """
    # Keep one row per warning. Of a day's other records, only the latest can affect an alert.
    key_cols = [*DELIVERY_KEY, "warning_seq"]
    value_cols = ["ingest_seq", "temp_max_c"]
    state_table = folder.table(
        "evidence",
        """city_name string, reading_date string, warning_seq bigint, ingest_seq bigint,
           temp_max_c double""",
        key_cols,
        folder.layout.partitions(_DELIVERED_DAY, "city_name"),
    )
    alerts_table = folder.table(
        "outlier_alerts",
        """city_name string, reading_date string, kind string, first_seq bigint,
           n_warnings bigint, latest_temp_max_c double, cleared boolean""",
        [*DELIVERY_KEY, "kind"],
        folder.layout.yearly().partitions(_DELIVERED_DAY, "city_name"),
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return latest_per_key(df, key_cols, ["ingest_seq"], value_cols)

    def process_batch(batch: DataFrame) -> None:
        incoming = materialize(deduplicate(batch))
        affected_records = state_table.fold(incoming, deduplicate).join(
            incoming, DELIVERY_KEY, "left_semi"
        )
        alerts_table.upsert(_build_alerts(affected_records))

    warning_seq = F.when(rules.warning_kind().isNotNull(), F.col("ingest_seq"))
    valid_records = records.filter(rules.is_valid()).dropna(subset=DELIVERY_KEY)
    folder.follow(
        valid_records.withColumn("warning_seq", warning_seq).select(
            *key_cols, *value_cols
        ),
        process_batch,
    )
    return alerts_table.read()


def _build_alerts(records: DataFrame) -> DataFrame:
    def build_stats_expr(kind: str) -> str:
        first_seq = f"min(ingest_seq) FILTER (WHERE kind = '{kind}')"
        return f"struct('{kind}' kind, {first_seq} first_seq, count_if(kind = '{kind}') n_warnings)"

    return (
        records.withColumn("kind", rules.warning_kind())
        .groupBy(DELIVERY_KEY)
        .agg(
            F.expr(
                f"array({build_stats_expr('high')}, {build_stats_expr('low')}) AS tallies"
            ),
            F.max_by("temp_max_c", "ingest_seq").alias("temp_max_c"),
        )
        .selectExpr(*DELIVERY_KEY, "inline(tallies)", "temp_max_c")
        .filter("n_warnings > 0")
        .withColumn("cleared", ~rules.warning_kind().eqNullSafe(F.col("kind")))
        .withColumnRenamed("temp_max_c", "latest_temp_max_c")
    )


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw records and return record counts by hour and validation outcome."""
    records = read_landing_stream(
        spark, table_path(data_dir, "raw_records"), RAW_RECORDS
    )
    return follow_outcome_counts(records, LiveFolder.fresh(spark))


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw records and return the temperature outlier alerts."""
    records = read_landing_stream(
        spark, table_path(data_dir, "raw_records"), RAW_RECORDS
    )
    return follow_outlier_alerts(records, LiveFolder.fresh(spark))
