"""Reduce run events, which may be duplicated or out of order, to one state per run."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOWED_RUN_TIME = timedelta(hours=1)

IS_START = "status = 'running'"
IS_TERMINAL = "status IN ('success', 'failed')"

# Maps each result column of a terminal event to the status it applies to.
_STATUS_BY_RESULT_COLUMN = {
    "rows_loaded": "success",
    "rows_rejected": "success",
    "error_message": "failed",
}


def run_states(events: DataFrame) -> DataFrame:
    """Return each run's earliest start (``started_at``) and latest terminal event (``ending``).

    ``ending`` is a struct. Either column is null if there is no such event; runs with neither are
    dropped. If terminal events share a timestamp, the last to arrive is used.
    """
    result_cols = [name for name in _STATUS_BY_RESULT_COLUMN if name in events.columns]
    terminal_fields = ", ".join(["event_at", "event_seq", "status", *result_cols])
    return (
        events.filter(f"{IS_START} OR {IS_TERMINAL}")
        .groupBy("run_id")
        .agg(
            F.expr(f"min(event_at) FILTER (WHERE {IS_START}) AS started_at"),
            F.expr(
                f"max(struct({terminal_fields})) FILTER (WHERE {IS_TERMINAL}) AS ending"
            ),
        )
    )


def apply_events(log: DataFrame, events: DataFrame) -> DataFrame:
    """Return the run log with the events merged in.

    Existing start times are preserved. A terminal event overwrites the logged outcome, and a start
    event alone never reopens a run, so the merge is idempotent.
    """

    def build_result_sql(name: str) -> str:
        event_value = f"ending.{name}" if name in events.columns else "NULL"
        return (
            f"CASE WHEN ending IS NULL THEN {name} "
            f"WHEN ending.status = '{_STATUS_BY_RESULT_COLUMN[name]}' THEN {event_value} END AS {name}"
        )

    states = run_states(events).withColumnRenamed("started_at", "first_start")
    return log.join(states, "run_id", "full").selectExpr(
        "run_id",
        "coalesce(started_at, first_start) AS started_at",
        "coalesce(ending.event_at, finished_at) AS finished_at",
        "coalesce(ending.status, status, 'running') AS status",
        *[
            build_result_sql(name)
            for name in log.columns
            if name in _STATUS_BY_RESULT_COLUMN
        ],
    )
