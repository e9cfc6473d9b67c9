"""A per-city time series table that finds the rows around a change without a full scan."""

from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from skyledger.operators.series import MOVING_AVG_ROWS, change_spans, get_context_rows
from skyledger.schemas import READING_KEY, schema_of
from skyledger.sources.keyed_table import KeyedTable
from skyledger.sources.layout import Layout
from skyledger.sources.scratch import materialize

_CALENDAR = schema_of(city_id=LongType(), month=DateType(), days=LongType())


@dataclass(frozen=True)
class SeriesTable(KeyedTable):
    """A keyed table with a ``calendar`` index: a bitmap per city and month of the days with a row.

    Write through ``upsert`` and ``replace_cities``, which keep the calendar in sync.
    """

    calendar: KeyedTable = field(kw_only=True)

    @classmethod
    def of(cls, table: KeyedTable, layout: Layout) -> Self:
        """Attach a calendar index to a table keyed by city and date."""
        calendar = replace(
            table,
            path=table.path.removesuffix(".parquet") + "_calendar.parquet",
            declared=_CALENDAR,
            key=["city_id", "month"],
            partitions=layout.yearly().partitions("month"),
        )
        return cls(**vars(table), calendar=calendar.recover())

    def around(self, changes: DataFrame) -> DataFrame:
        """Return ``get_context_rows`` for the changes, reading only the relevant partitions."""
        if not self.has_files():
            return get_context_rows(self.read(), changes)
        if not self.calendar.has_files():
            self.calendar.replace_partitions(_build_calendar(self.read()))
        months = _find_context_months(self.calendar.read(), changes).union(
            changes.select(READING_KEY)
        )
        return get_context_rows(self.read_beside(months), changes)

    def upsert(self, df: DataFrame) -> None:
        df = materialize(df)
        KeyedTable.upsert(self, df)
        self.calendar.fold(_build_calendar(df), _merge_day_bitmaps)

    def replace_cities(self, city_ids: DataFrame, df: DataFrame) -> None:
        """Replace the entire time series of the given cities with ``df``."""
        df = materialize(df)
        for table, updates in ((self, df), (self.calendar, _build_calendar(df))):
            stored = table.read().join(city_ids, "city_id", "left_semi")
            table.delete(stored.join(updates, list(table.key), "left_anti"))
            KeyedTable.upsert(table, updates)


def _build_calendar(df: DataFrame) -> DataFrame:
    month = "trunc(reading_date, 'month')"
    day_bit = "shiftleft(1L, day(reading_date) - 1)"
    return _merge_day_bitmaps(
        df.selectExpr("city_id", f"{month} AS month", f"{day_bit} AS days")
    )


def _merge_day_bitmaps(months: DataFrame) -> DataFrame:
    return months.groupBy("city_id", "month").agg(F.bit_or("days").alias("days"))


def _find_context_months(calendar: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the months covering each city's changes plus a moving-average window on each side."""
    start_offset = "least(greatest(datediff(first_change, month), 0), 31)"
    end_offset = "least(greatest(datediff(last_change, month) + 1, 0), 31)"
    n_before = f"bit_count(days & (shiftleft(1L, {start_offset}) - 1))"
    n_after = f"bit_count(shiftright(days, {end_offset}))"
    city_window = Window.partitionBy("city_id")
    is_needed = F.expr("month BETWEEN trunc(first_change, 'month') AND last_change")
    for n_rows, sort_order in (
        (F.expr(n_before), F.desc("month")),
        (F.expr(n_after), F.asc("month")),
    ):
        n_closer_rows = F.sum(n_rows).over(city_window.orderBy(sort_order)) - n_rows
        is_needed |= (n_rows > 0) & (n_closer_rows < MOVING_AVG_ROWS - 1)
    months = calendar.join(change_spans(changes), "city_id").withColumn(
        "is_needed", is_needed
    )
    return months.filter("is_needed").selectExpr("city_id", "month AS reading_date")
