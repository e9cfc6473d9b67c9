"""Linear least squares from exact integer sums computed in a single pass."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear(
    df: DataFrame, features: Sequence[str], target: str, ridge: int = 0
) -> list[float] | None:
    """Return the least-squares feature weights, or None if the solution is not unique.

    The features and target must be non-null bigint columns. Exact sums make the weights independent
    of partitioning and distinguish a singular system from an ill-conditioned one. A positive
    ``ridge`` penalty guarantees a solution.
    """
    columns = [*features, target]
    column_pairs = list(combinations_with_replacement(columns, 2))
    # Per-partition sums fit in a bigint; only the global totals need a wider decimal type.
    sums = (
        df.groupBy(F.spark_partition_id())
        .agg(
            *[
                F.expr(f"sum({a} * {b}) AS sum_{i}")
                for i, (a, b) in enumerate(column_pairs)
            ]
        )
        .selectExpr(
            *[f"sum(CAST(sum_{i} AS decimal(28, 0)))" for i in range(len(column_pairs))]
        )
        .first()
    )
    moments = {
        frozenset(pair): Fraction(total or 0) for pair, total in zip(column_pairs, sums)
    }
    return _solve_normal_equations(
        [
            [moments[frozenset((a, b))] + ridge * (a == b) for b in columns]
            for a in features
        ]
    )


def weighted_sum(features: Sequence[str], weights: Sequence[float]) -> Column:
    """Return a column with each row's prediction: the dot product of features and weights."""
    return F.expr(
        " + ".join(f"{weight!r}D * {name}" for name, weight in zip(features, weights))
    )


def _solve_normal_equations(equations: list[list[Fraction]]) -> list[float] | None:
    """Solve by Gauss-Jordan elimination, returning None if the system is singular.

    No row swaps are needed: in normal equations, a zero pivot means no other row can supply one.
    """
    for i in range(len(equations)):
        if equations[i][i] == 0:
            return None
        pivot_row = [value / equations[i][i] for value in equations[i]]
        equations = [
            [value - row[i] * p for value, p in zip(row, pivot_row)]
            for row in equations
        ]
        equations[i] = pivot_row
    return [float(row[-1]) for row in equations]
