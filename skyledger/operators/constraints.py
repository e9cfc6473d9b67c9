"""Uniqueness and not-null constraints, which Parquet does not enforce."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import FEEDS, NOT_NULL_COLUMNS
from skyledger.sources.scratch import materialize


class ConstraintViolation(ValueError):
    """Raised when rows about to be written violate a table constraint."""


def check_constraints(
    df: DataFrame,
    table: str,
    unique_keys: Sequence[Sequence[str]],
    not_null_cols: Sequence[str],
) -> None:
    """Raise ``ConstraintViolation``, with an example, on duplicate keys or null required values."""

    def format_violations(
        invalid_rows: DataFrame, message: str, cols: Sequence[str]
    ) -> DataFrame:
        example = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
        return invalid_rows.select(
            F.concat(F.lit(f"{message} "), example).alias("finding")
        )

    any_null = " OR ".join(f"{name} IS NULL" for name in not_null_cols)
    checks = [format_violations(df.filter(any_null), "null in", not_null_cols)] + [
        format_violations(
            df.groupBy(*key).count().filter("count > 1"), "repeated key", key
        )
        for key in unique_keys
    ]
    count, example = (
        reduce(DataFrame.union, checks).selectExpr("count(*)", "min(finding)").first()
    )
    if count:
        raise ConstraintViolation(f"{table}: {count} violation(s), such as {example}")


def validate_feed(df: DataFrame, feed: str) -> None:
    """Raise ``ConstraintViolation`` if a feed has missing columns or null required values."""
    if missing_cols := [name for name in FEEDS[feed].names if name not in df.columns]:
        raise ConstraintViolation(f"{feed}: no column {', '.join(missing_cols)}")
    check_constraints(df, feed, [], NOT_NULL_COLUMNS[feed])


def find_duplicates(
    df: DataFrame, key_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Return the rows whose non-null key also occurs with a lower ``order_col`` value."""
    keyed = df.dropna(subset=list(key_cols))
    duplicate_keys = (
        keyed.groupBy(*key_cols)
        .agg(F.min(order_col).alias("earliest"), F.max(order_col).alias("latest"))
        .filter("earliest < latest")
    )
    return (
        keyed.join(materialize(duplicate_keys), list(key_cols))
        .filter(f"{order_col} > earliest")
        .select(df.columns)
    )
