"""Join overlapping intervals that share a key, avoiding a per-key cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Intervals are grouped into length classes by powers of 2 ** _CLASS_BITS.
_CLASS_BITS = 5


def overlapping_pairs(
    intervals: DataFrame, keys: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Return pairs ``id_a < id_b`` with their overlap ``start``, ``end`` and ``n_shared_keys``.

    ``intervals`` has a unique ``id`` and integer bounds ``start < end``, and ``keys`` lists the
    keys of each id. Two intervals overlap if the later start falls inside the other interval.

    Each interval is indexed, per key, in the one or two time bins it spans, on a grid whose bin
    size roughly matches its length. Each start then probes its bin on every grid in use. This
    splits hot keys by time, and each bin holds only a few non-overlapping intervals.
    """
    with_grid = intervals.selectExpr(
        "*",
        f"int(ceil(length(bin(end - start)) / {_CLASS_BITS}) * {_CLASS_BITS}) AS grid",
    )
    bins = "sequence(shiftright(start, grid), shiftright(end - 1, grid))"
    grids = with_grid.select(F.collect_set("grid")).scalar()
    keyed = keys.distinct().join(with_grid, "id")

    binned = keyed.selectExpr("*", f"explode({bins}) AS slot")
    probes = keyed.withColumn("grid", F.explode(grids)).selectExpr(
        *key_cols,
        "grid",
        "shiftright(start, grid) AS slot",
        "id AS later_id",
        "start AS later_start",
        "end AS later_end",
    )
    return (
        binned.join(probes, [*key_cols, "grid", "slot"])
        .filter("(start, id) < (later_start, later_id) AND later_start < end")
        .groupBy(
            F.least("id", "later_id").alias("id_a"),
            F.greatest("id", "later_id").alias("id_b"),
            F.col("later_start").alias("start"),
            F.least("end", "later_end").alias("end"),
        )
        .agg(F.expr("count(*) AS n_shared_keys"))
    )
