"""Ranks, row numbers and percentiles over groups too large for one task.

A window over all cities would sort them in a single task. Instead, rows are split into range
buckets (``band``) that are counted in parallel, followed by a prefix sum over the bucket subtotals.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.sources.scratch import materialize


def with_range_buckets(df: DataFrame, *order_cols: str) -> DataFrame:
    """Range-partition evenly by a unique sort key and add the ascending bucket id as ``band``."""
    return materialize(
        df.repartitionByRange(*order_cols).withColumn("band", F.spark_partition_id())
    )


def with_row_index(df: DataFrame, order_col: str, output_col: str) -> DataFrame:
    """Add a consecutive 0-based row index, ordered by a unique column."""
    bucketed = with_range_buckets(df, order_col).withColumn("n", F.lit(1))
    return (
        _with_count_before(bucketed, [], order_col)
        .withColumnRenamed("n_before", output_col)
        .drop("n")
    )


def with_rank(
    df: DataFrame,
    value_col: str,
    output_col: str,
    band_width: float,
    within: Sequence[str] = (),
) -> DataFrame:
    """Rank by ``value_col`` descending, nulls first. Ties share a rank and leave a gap after it.

    Only distinct values are sorted, so any number of rows may tie. ``df`` is read twice.
    """
    value_counts = df.groupBy(*within, value_col).agg(F.expr("count(*) AS n"))
    bucketed = value_counts.selectExpr(
        "*", f"-{value_col} AS negated", f"floor(-{value_col} / {band_width}) AS band"
    )
    ranks = _with_count_before(bucketed, within, "negated")
    return _null_safe_lookup(
        df, ranks, [*within, value_col], f"n_before + 1 AS {output_col}"
    )


def nearest_rank_percentiles(
    df: DataFrame,
    within: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    band_width: float,
) -> DataFrame:
    """Compute exact percentiles of each group's non-null values, as columns ``p<percentile>``.

    Uses the nearest-rank method: the value at ascending rank ``ceil(percentile * n / 100)`` of n.
    """
    value_counts = (
        df.dropna(subset=[value_col])
        .groupBy(*within, value_col)
        .agg(F.expr("count(*) AS n"))
    )
    bucketed = value_counts.selectExpr(
        "*", f"floor({value_col} / {band_width}) AS band"
    )
    cumulative_counts = _with_count_before(bucketed, within, value_col, total="n_all")
    return cumulative_counts.groupBy(*within).agg(
        *[
            F.expr(
                f"min({value_col}) FILTER (WHERE 100 * (n_before + n) >= {p} * n_all) AS p{p}"
            )
            for p in percentiles
        ]
    )


def _with_count_before(
    df: DataFrame, within: Sequence[str], order_col: str, total: str | None = None
) -> DataFrame:
    """Replace ``band`` with ``n_before``, the exclusive prefix sum of ``n`` within each group."""
    group_window = Window.partitionBy(*within)
    bucket_window = Window.partitionBy(*within, "band").orderBy(order_col)
    subtotals = df.groupBy(*within, "band").agg(F.sum("n").alias("n"))
    offsets = subtotals.withColumns(
        {
            "through": F.sum("n").over(group_window.orderBy("band")),
            "overall": F.sum("n").over(group_window),
        }
    )
    lookup_exprs = ["through - n AS earlier_bands"] + (
        [f"overall AS {total}"] if total else []
    )
    cumulative_counts = df.withColumn("n_before", F.sum("n").over(bucket_window))
    return (
        _null_safe_lookup(cumulative_counts, offsets, [*within, "band"], *lookup_exprs)
        .withColumn("n_before", F.expr("earlier_bands + n_before - n"))
        .drop("band", "earlier_bands")
    )


def _null_safe_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], *exprs: str
) -> DataFrame:
    """Add the SQL expressions ``exprs``, evaluated on ``lookup``, using a null-safe inner join."""
    lookup = lookup.selectExpr(
        *[f"{name} AS lookup_{name}" for name in join_keys], *exprs
    )
    join_condition = F.expr(
        " AND ".join(f"{name} <=> lookup_{name}" for name in join_keys)
    )
    return df.join(lookup, join_condition).drop(
        *[f"lookup_{name}" for name in join_keys]
    )
