"""Network-wide temperature index that is independent of which cities report on a given day.

Each reading is modelled as a date effect plus a city offset, fitted by least squares. After the
offsets are eliminated, the conjugate gradient method solves for the date effects. Only per-date
vectors, bounded by the calendar, are collected to the driver. Each iteration is one Spark
aggregation over the cities' consecutive date ranges, which are far fewer than the readings.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.components import connected_components
from skyledger.operators.series import find_streaks
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import Tables

_TOLERANCE_C = 1e-10


@dataclass(frozen=True)
class _CityCoverage:
    """Per-city reading count ``n``, ``mean``, and consecutive date ranges (``stretches``).

    Dates are indexed from 0, and each range is the half-open interval ``[first, stop)``.
    """

    cities: DataFrame
    n_dates: int

    def sum_per_date(self, *values: Column, skip_last: bool = False) -> np.ndarray:
        """Sum each per-city value over the cities that report on each date.

        Uses a difference array: each range adds its value at ``first`` and subtracts it at
        ``stop``, or one date earlier if ``skip_last`` is set.
        """
        names = [f"value_{i}" for i in range(len(values))]
        deltas = (
            self.cities.select(
                "stretches", *[v.alias(name) for v, name in zip(values, names)]
            )
            .selectExpr(*names, "inline(stretches)")
            .selectExpr(
                *names,
                f"stack(2, first, 1, stop - {int(skip_last)}, -1) AS (nth, sign)",
            )
            .groupBy("nth")
            .agg(*[F.expr(f"sum(sign * double({name}))") for name in names])
            .toArrow()
        )
        sums = np.zeros((len(values), self.n_dates + 1))
        sums[:, deltas["nth"].to_numpy()] = [
            column.to_numpy() for column in deltas.columns[1:]
        ]
        return sums.cumsum(axis=1)[:, :-1]

    def sum_of_city_means(self, date_values: np.ndarray) -> np.ndarray:
        """Average a vector over each city's dates, then sum those averages per date."""
        prefix_sums = _array_literal(np.r_[0.0, date_values.cumsum()], "double")
        total = F.aggregate(
            "stretches",
            F.lit(0.0),
            lambda acc, s: acc + prefix_sums[s.stop] - prefix_sums[s.first],
        )
        return self.sum_per_date(total / F.col("n"))[0]


def fit_network_index(readings: DataFrame) -> DataFrame:
    """Return the city count and fitted value ``index_c`` for each date.

    Offsets sum to zero among cities connected by shared dates, so the index stays on the same
    scale as the simple mean.
    """
    observed = readings.filter("temp_mean_c IS NOT NULL")
    dates = materialize(
        observed.groupBy("reading_date").agg(
            F.expr("count(*) AS n_cities"), F.expr("double(sum(temp_mean_c)) AS total")
        )
    )
    table = (
        dates.withColumn("day", F.unix_date("reading_date")).toArrow().sort_by("day")
    )
    days, n_cities, totals = (
        table[name].to_numpy() for name in ("day", "n_cities", "total")
    )
    if not days.size:
        return dates.withColumnRenamed("total", "index_c")

    date_lookup = _array_literal(
        np.searchsorted(days, np.arange(days[0], days[-1] + 1)), "int"
    )

    def to_date_index(column: str) -> Column:
        return date_lookup[F.unix_date(column) - int(days[0])]

    coverage = _CityCoverage(
        materialize(_summarize_coverage(observed, to_date_index)), len(days)
    )
    means, weights, weighted_means = coverage.sum_per_date(
        F.col("mean"), F.expr("1 / n"), F.expr("mean / n")
    )
    index = _conjugate_gradients(
        lambda values: n_cities * values - coverage.sum_of_city_means(values),
        totals - means,
        n_cities,
    )
    # Each city's 1 / n weights sum to one over the dates of its component.
    labels = _label_date_components(coverage)
    mean_offsets = np.bincount(labels, weighted_means - weights * index) / np.bincount(
        labels, weights
    )
    fitted = _array_literal(index + mean_offsets[labels], "double")
    return dates.select(
        "reading_date",
        "n_cities",
        fitted[to_date_index("reading_date")].alias("index_c"),
    )


def _summarize_coverage(
    readings: DataFrame, to_date_index: Callable[[str], Column]
) -> DataFrame:
    return (
        find_streaks(readings, [], F.sum("temp_mean_c").alias("total"))
        .withColumn("first", to_date_index("start_date"))
        .groupBy("city_id")
        .agg(
            F.expr("sum(n_days) AS n"),
            F.expr("double(sum(total)) / sum(n_days) AS mean"),
            F.expr("collect_list(struct(first, first + n_days AS stop)) AS stretches"),
        )
    )


def _label_date_components(coverage: _CityCoverage) -> np.ndarray:
    """Return a zero-based component label per date. Dates that share a city are connected."""
    # Overlapping date ranges merge into contiguous segments; only segments need a graph search.
    linked_to_next = coverage.sum_per_date(F.lit(1), skip_last=True)[0] > 0
    segment = np.r_[0, np.cumsum(~linked_to_next[:-1])]
    component = np.arange(segment[-1] + 1)
    if len(component) > 1:
        lookup = _array_literal(segment, "bigint")
        ranges = coverage.cities.selectExpr(
            "stretches[0].first AS home", "inline(stretches)"
        )
        edges = ranges.select(
            lookup[F.col("home")].alias("a"), lookup[F.col("first")].alias("b")
        )
        labels = connected_components(edges.distinct()).toArrow()
        component[labels["node"].to_numpy()] = labels["component"].to_numpy()
    return np.unique(component[segment], return_inverse=True)[1]


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs``, using ``diagonal`` as a diagonal preconditioner."""
    solution, residual = np.zeros_like(rhs), rhs
    direction, prev_rho = np.zeros_like(rhs), 1.0
    for _ in range(10 * len(rhs) + 10):
        preconditioned = residual / diagonal
        if np.abs(preconditioned).max() <= _TOLERANCE_C:
            return solution
        rho = residual @ preconditioned
        direction = preconditioned + rho / prev_rho * direction
        prev_rho = rho
        product = matvec(direction)
        step = rho / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
    raise ArithmeticError("the network index did not converge")


def _array_literal(vector: np.ndarray, element_type: str) -> Column:
    """Build an array literal from a single JSON string to avoid one call per element."""
    return F.from_json(F.lit(json.dumps(vector.tolist())), f"array<{element_type}>")


def network_temperature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily network temperature that is stable when cities join, leave or miss days."""
    return fit_network_index(Tables(spark, data_dir).readings)
