"""Maintain the run log, which tracks each run's start, final status and row counts."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import audit_timestamp
from skyledger.operators.run_states import apply_events
from skyledger.schemas import LOAD_RUNS
from skyledger.sources.store import Store, create_working_copy
from skyledger.sources.tables import Tables


class IncompleteLoadError(RuntimeError):
    """Raised when a load fails after writing its readings. Rerun the load to complete it."""


def merge_events(store: Store, events: DataFrame) -> None:
    """Merge start and end events into the stored run log."""
    store.load_runs.merge(events, apply_events)


def log_status(store: Store, runs: DataFrame, now: datetime | None) -> None:
    """Log each run's new ``status``, along with any row counts or error message."""
    merge_events(
        store,
        runs.withColumns({"event_at": audit_timestamp(now), "event_seq": F.lit(0)}),
    )


def unfinished_runs(store: Store) -> DataFrame:
    """Return the ``run_id`` of each run still logged as running."""
    return store.load_runs.read().filter("status = 'running'").select("run_id")


@contextmanager
def audited(store: Store, run_ids: DataFrame, now: datetime | None) -> Iterator[None]:
    """Log runs as running on entry, and as failed if the block raises.

    A killed or interrupted process logs no final status, so its runs show up as stuck. The same
    applies to ``IncompleteLoadError``, since a run logged as failed must have written no readings.
    """
    log_status(store, run_ids.withColumn("status", F.lit("running")), now)
    try:
        yield
    except IncompleteLoadError:
        raise
    except Exception as error:
        failure = {
            "status": "failed",
            "error_message": f"{type(error).__name__}: {error}",
        }
        unfinished = unfinished_runs(store).join(run_ids, "run_id", "left_semi")
        log_status(
            store,
            unfinished.withColumns({k: F.lit(v) for k, v in failure.items()}),
            now,
        )
        raise


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending run events and return the updated run log."""
    store = create_working_copy(spark, data_dir, "load_runs")
    merge_events(store, Tables(spark, data_dir).run_events)
    return store.load_runs.read().select(LOAD_RUNS.names)
