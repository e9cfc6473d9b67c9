"""Streaming operational alerts for unhealthy load runs and weather service outages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import to_micros, micros_between, period_start
from skyledger.operators.responses import HTTP_OK
from skyledger.operators.run_states import ALLOWED_RUN_TIME, IS_TERMINAL, IS_START
from skyledger.schemas import API_PAYLOADS, RUN_EVENTS
from skyledger.sources.keyed_table import partition_by_id_block, partition_by_week
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import table_path
from skyledger.streaming.landing import read_landing_stream
from skyledger.streaming.live_folder import LiveFolder


def follow_run_alerts(
    events: DataFrame, folder: LiveFolder, allowed: timedelta = ALLOWED_RUN_TIME
) -> DataFrame:
    """Match each run's start and terminal events, and return the active alerts.

    Alerts are derived from the stored state of each run, so a late event can update or retract
    one. The 'stuck' check uses the latest event time seen as the current time.
    """
    runs_table = folder.table(
        "runs",
        """run_id bigint, started_at timestamp, last_event_at timestamp,
           ending struct<event_at: timestamp, event_seq: bigint, status: string>""",
        ["run_id"],
        partition_by_id_block("run_id"),
    )

    def aggregate_by_run(df: DataFrame) -> DataFrame:
        return df.groupBy("run_id").agg(
            F.min("started_at").alias("started_at"),
            F.max("last_event_at").alias("last_event_at"),
            F.max("ending").alias("ending"),
        )

    state_updates = events.selectExpr(
        "run_id",
        f"if({IS_START}, event_at, NULL) AS started_at",
        "event_at AS last_event_at",
        f"if({IS_TERMINAL}, struct(event_at, event_seq, status), NULL) AS ending",
    )
    folder.follow(
        state_updates,
        lambda batch: runs_table.fold(aggregate_by_run(batch), aggregate_by_run),
    )
    return _build_run_alerts(runs_table.read(), allowed)


def _build_run_alerts(runs: DataFrame, allowed: timedelta) -> DataFrame:
    max_event_time = runs.select(F.max("last_event_at")).scalar()
    alert_expr = f"""
        CASE WHEN ending.status = 'failed' THEN 'failed'
             WHEN ending IS NOT NULL AND started_at IS NULL THEN 'no_start'
             WHEN run_time > {to_micros(allowed)} THEN if(ending IS NULL, 'stuck', 'slow')
        END"""
    return (
        runs.withColumn("finished_at", F.col("ending.event_at"))
        .withColumn(
            "run_time",
            micros_between("started_at", F.coalesce("finished_at", max_event_time)),
        )
        .selectExpr("run_id", f"{alert_expr} AS alert", "started_at", "finished_at")
        .filter("alert IS NOT NULL")
    )


def follow_outages(
    responses: DataFrame, folder: LiveFolder, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Update and return the outages table.

    An outage is a sequence of failures of the same error kind, at most ``gap`` apart. A late
    failure can extend an outage or merge two, so each batch regroups the failures starting from
    the earliest outage it could affect. Earlier outages are unchanged.
    """
    failures_table = folder.table(
        "failures",
        """payload_seq bigint, run_id bigint, city_name string, fetched_at timestamp,
           error_kind string""",
        ["fetched_at", "payload_seq"],
        partition_by_week("fetch", "fetched_at"),
    )
    # Outages can merge, but each error kind retains at least one, so partition overwrite is safe.
    outages_table = folder.table(
        "outages",
        """error_kind string, first_at timestamp, last_at timestamp, n_failures bigint,
           n_runs bigint, n_cities bigint""",
        ["error_kind", "first_at"],
        {"error_class": "concat(left(error_kind, 1), 'xx')"},
    )

    def process_batch(batch: DataFrame) -> None:
        incoming = materialize(batch.distinct())
        earliest_micros = incoming.selectExpr("unix_micros(min(fetched_at))").first()[0]
        if earliest_micros is None:
            return
        failures_table.fold(incoming, DataFrame.distinct)

        existing = outages_table.read()
        is_affected = F.expr(
            f"last_at >= timestamp_micros({earliest_micros - to_micros(gap)})"
        )
        start_expr = f"least(unix_micros(min(first_at)), {earliest_micros})"
        start_micros = existing.filter(is_affected).selectExpr(start_expr).first()[0]
        recent_failures = failures_table.read().filter(
            f"fetched_at >= timestamp_micros({start_micros})"
        )
        outages_table.replace_partitions(
            existing.filter(~is_affected).unionByName(
                group_outages(recent_failures, gap).filter(is_affected)
            )
        )

    failed_responses = responses.filter(f"NOT {HTTP_OK}").selectExpr(
        "payload_seq",
        "run_id",
        "city_name",
        "fetched_at",
        "coalesce(string(http_status), 'timeout') AS error_kind",
    )
    folder.follow(failed_responses, process_batch)
    return outages_table.read()


def group_outages(failures: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize deduplicated failures into outages.

    Failures in the same time bucket of width ``gap`` always belong to the same outage. The window
    therefore sorts only buckets, a few dozen per error kind per day, however many requests fail.
    """
    bucketed = failures.withColumn("slot", period_start("fetched_at", gap))
    bucket_window = Window.partitionBy("error_kind").orderBy("slot")
    micros_since_previous = micros_between(
        F.lag("last_at").over(bucket_window), "first_at"
    )
    buckets = (
        bucketed.groupBy("error_kind", "slot")
        .agg(
            F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at")
        )
        .withColumn("is_new", micros_since_previous > to_micros(gap))
        .select(
            "error_kind",
            "slot",
            F.count_if("is_new").over(bucket_window).alias("outage"),
        )
    )
    return (
        bucketed.join(materialize(buckets), ["error_kind", "slot"])
        .groupBy("error_kind", "outage")
        .agg(
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
            F.expr("count(*) AS n_failures"),
            F.expr("count(DISTINCT run_id) AS n_runs"),
            F.expr("count(DISTINCT city_name) AS n_cities"),
        )
        .drop("outage")
    )


def stream_run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all run events and return alerts for failed, slow or stuck runs and missing starts."""
    events = read_landing_stream(spark, table_path(data_dir, "run_events"), RUN_EVENTS)
    return follow_run_alerts(events, LiveFolder.fresh(spark))


def stream_fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed responses and return the weather service outages."""
    responses = read_landing_stream(
        spark, table_path(data_dir, "api_payloads"), API_PAYLOADS
    )
    return follow_outages(responses, LiveFolder.fresh(spark))
