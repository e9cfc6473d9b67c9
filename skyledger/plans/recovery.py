"""Resume runs interrupted by a crash and replay rejected runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import FIXED_CLOCK, audit_timestamp
from skyledger.operators.constraints import validate_feed
from skyledger.operators.copies import deduplicate_by_seq
from skyledger.operators.loading import (
    DELIVERY_KEY,
    evaluate_runs,
    loadable_records,
    to_readings,
)
from skyledger.plans.cities import add_listed_cities
from skyledger.plans.loads import LoadReport, load_responses, write_readings
from skyledger.plans.run_log import log_status, merge_events, unfinished_runs
from skyledger.schemas import MEASURES, READING_KEY
from skyledger.sources.landed import filter_by_runs, read_landed
from skyledger.sources.scratch import materialize, materialize_all
from skyledger.sources.store import Store, create_working_copy
from skyledger.sources.tables import Tables


def resume_daily_runs(
    store: Store, landing: str, now: datetime | None = None
) -> LoadReport:
    """Load the landed responses of interrupted daily runs and log their final status."""
    interrupted = materialize(unfinished_runs(store))
    responses = filter_by_runs(read_landed(store.spark, landing, "daily"), interrupted)
    report = load_responses(store, responses, now)
    log_status(store, report.outcomes, now)
    return report


def resume_runs(
    store: Store, records: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Reload interrupted runs and log their final status. Must not run concurrently with a load.

    Returns their valid records, with ``written`` false for those superseded by a later record for
    the same city and date. The status is logged last, so an interrupted resume can be retried, and
    rerunning a completed one is a no-op.
    """
    validate_feed(records, "raw_records")
    records = records.join(store.withdrawn_runs.read(), "run_id", "left_anti")
    cities = store.cities.read()
    interrupted, outcomes = materialize_all(
        unfinished_runs(store), evaluate_runs(records, cities)
    )
    replayed = materialize(
        _replay(loadable_records(records, outcomes), interrupted, cities)
    )
    write_readings(
        store, replayed.filter("written").select(*READING_KEY, *MEASURES), now
    )

    final_statuses = interrupted.join(outcomes, "run_id", "left").withColumns(
        {
            "status": F.expr("coalesce(status, 'failed')"),
            "error_message": F.expr(
                "if(status IS NULL, 'no records to resume', error_message)"
            ),
        }
    )
    log_status(store, final_statuses, now)
    return replayed


def replay_rejected_runs(
    store: Store, records: DataFrame, city_list: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Add the listed cities, then load the runs rejected only because those cities were missing.

    Returns each retried run as 'loaded' or still 'refused'. ``n_written`` counts the
    ``rows_loaded`` not superseded by a later record. Runs are recorded in ``refused_runs`` before
    the cities change and are removed last, so an interrupted replay can be retried. Runs that
    still fail remain there with their error message.
    """
    validate_feed(records, "raw_records")
    records = records.join(store.withdrawn_runs.read(), "run_id", "left_anti")
    failed = evaluate_runs(records, store.cities.read()).filter("status = 'failed'")
    store.refused_runs.insert_missing(
        failed.withColumn("refused_at", audit_timestamp(now))
    )
    add_listed_cities(store, city_list, now)

    cities = store.cities.read()
    outcomes = materialize(evaluate_runs(records, cities))
    retried = materialize(
        outcomes.join(store.refused_runs.read(), "run_id", "left_semi")
    )
    replayed = _replay(loadable_records(records, outcomes), retried, cities)
    written = materialize(replayed.filter("written"))
    write_readings(store, written.select(*READING_KEY, *MEASURES), now)
    store.refused_runs.upsert(
        retried.filter("status = 'failed'").select("run_id", "error_message")
    )
    store.refused_runs.delete(retried.filter("status = 'success'"))
    return retried.join(written.groupBy("run_id").count(), "run_id", "left").selectExpr(
        "run_id",
        "if(status = 'success', 'loaded', 'refused') AS status",
        "coalesce(rows_loaded, 0) AS rows_loaded",
        "coalesce(count, 0) AS n_written",
    )


def _replay(loadable: DataFrame, runs: DataFrame, cities: DataFrame) -> DataFrame:
    run_records = materialize(
        deduplicate_by_seq(loadable.join(runs, "run_id", "left_semi"))
    )
    latest_seqs = (
        loadable.groupBy(DELIVERY_KEY)
        .agg(F.max("ingest_seq").alias("newest_seq"))
        .join(run_records, DELIVERY_KEY, "left_semi")
    )
    return to_readings(
        run_records.join(materialize(latest_seqs), DELIVERY_KEY), cities
    ).selectExpr(
        "ingest_seq",
        "run_id",
        *READING_KEY,
        *MEASURES,
        "ingest_seq = newest_seq AS written"
    )


def resume_interrupted_runs(
    spark: SparkSession, data_dir: str, now: datetime = FIXED_CLOCK
) -> DataFrame:
    """Build the run log from run events, resume interrupted runs and return their valid records."""
    tables = Tables(spark, data_dir)
    store = create_working_copy(spark, data_dir, "cities", "readings")
    merge_events(store, tables.run_events)
    return resume_runs(store, tables.raw_records, now)


def replay_refused_runs(
    spark: SparkSession, data_dir: str, now: datetime = FIXED_CLOCK
) -> DataFrame:
    """Add the listed cities, replay rejected runs from raw records and return their outcomes."""
    tables = Tables(spark, data_dir)
    store = create_working_copy(spark, data_dir, "cities", "readings")
    return replay_rejected_runs(store, tables.raw_records, tables.city_config, now)
