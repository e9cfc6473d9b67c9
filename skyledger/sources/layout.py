"""Partition layout of the per-city time series tables. Writes overwrite whole partitions."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from skyledger.sources import files
from skyledger.sources.keyed_table import by_month, by_year

GRAINS = {"month": by_month, "year": by_year}


@dataclass(frozen=True)
class Layout:
    """Partitioning by time period (month or year) and by hash bucket of the city.

    Loading a day rewrites one period, and loading a city's history rewrites one bucket.
    """

    grain: str = "month"
    city_buckets: int = 4

    def __post_init__(self) -> None:
        if self.grain not in GRAINS or self.city_buckets < 1:
            raise ValueError(
                f"a layout has one of the grains {list(GRAINS)} and at least 1 bucket"
            )

    @classmethod
    def recorded(cls, spark: SparkSession, root: str) -> Self | None:
        """Return the layout recorded by the first write under ``root``, if any."""
        for name in files.list_folder(spark, f"{root}/_layout"):
            grain, city_buckets = name.split("-")
            return cls(grain, int(city_buckets))
        return None

    def unless_fixed(self, spark: SparkSession, root: str) -> "Layout":
        """Return the existing layout of ``root``, or this layout if ``root`` is new.

        Existing series tables without a layout marker are treated as monthly and unbucketed.
        """
        if recorded := self.recorded(spark, root):
            return recorded
        return (
            Layout("month", 1)
            if files.glob_newest_first(spark, f"{root}/*/reading_year=*")
            else self
        )

    def marker(self, root: str) -> str:
        """Return the path of the empty marker directory whose name records this layout."""
        return f"{root}/_layout/{self.grain}-{self.city_buckets}"

    def partitions(
        self, date_expr: str = "reading_date", city_expr: str = "city_id"
    ) -> dict[str, str]:
        """Return the partition columns, given SQL expressions for a row's date and city."""
        bucket = {
            "city_bucket": f"int(pmod(xxhash64(string({city_expr})), {self.city_buckets}))"
        }
        return GRAINS[self.grain]("reading", date_expr) | (
            bucket if self.city_buckets > 1 else {}
        )

    def yearly(self) -> "Layout":
        """Return a yearly layout with the same buckets, for tables much smaller than readings."""
        return Layout("year", self.city_buckets)


# For scratch tables, which are written in full once or twice and do not benefit from many files.
COARSE_LAYOUT = Layout("year", 2)
