"""Date and timestamp helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone that defines the weather service's day boundaries.
SERVICE_TIMEZONE = "Asia/Singapore"
SERVICE_UTC_OFFSET = timedelta(hours=8)

# Fixed current time for jobs that run on a working copy, so their results are reproducible.
FIXED_CLOCK = datetime(2026, 7, 1, tzinfo=UTC)


def real_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date, or return null. A plain cast would also accept '2026-6'."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def iso_date(column: str) -> Column:
    """Format a date as YYYY-MM-DD."""
    return F.col(column).cast("string")


def utc_date(column: str, offset: timedelta = timedelta(0)) -> Column:
    """Return the date of a timestamp in UTC, or at a fixed UTC offset."""
    seconds_sql = f"unix_seconds({column}) + {offset // timedelta(seconds=1)}"
    return F.expr(f"date_from_unix_date(int(floor(({seconds_sql}) / 86400)))")


def service_date(column: str) -> Column:
    """Return the date of a timestamp in the weather service's time zone."""
    return utc_date(column, SERVICE_UTC_OFFSET)


def period_start(column: str, duration: timedelta) -> Column:
    """Truncate a timestamp to the start of its fixed-length UTC period, such as the hour."""
    micros_sql = f"unix_micros({column})"
    return F.expr(
        f"timestamp_micros({micros_sql} - pmod({micros_sql}, {to_micros(duration)}))"
    )


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def audit_timestamp(now: datetime | None = None) -> Column:
    """Return ``now`` or the current time as a literal, so it is stable across task retries."""
    return F.lit(now or datetime.now(UTC))


def load_window(run_date: date | None = None, days: int = 1) -> tuple[date, date]:
    """Return the first and last of the ``days`` full days before ``run_date`` (default: today)."""
    if days < 1:
        raise ValueError(f"a load covers at least one day, not {days}")
    run_date = run_date or datetime.now(timezone(SERVICE_UTC_OFFSET)).date()
    return run_date - timedelta(days=days), run_date - timedelta(days=1)
