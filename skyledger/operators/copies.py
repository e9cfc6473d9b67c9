"""Deduplication for feeds that redeliver rows and keys.

These operators use aggregations rather than windows, so duplicates of a hot row or key are reduced
to one per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.sources.scratch import materialize


def deduplicate_by_seq(df: DataFrame, seq_col: str = "ingest_seq") -> DataFrame:
    """Drop duplicate rows, keeping one per sequence number.

    Including the string columns in the key keeps this a hash aggregate. ``distinct`` would also
    group by the doubles, turning -0.0 into 0.0, and could leave a hot run in one task after a join.
    """
    return df.dropDuplicates(
        [seq_col, *[name for name, dtype in df.dtypes if dtype == "string"]]
    )


def deduplicate_feed(df: DataFrame, seq_col: str = "ingest_seq") -> DataFrame:
    """Deduplicate a whole stored feed, which is cheaper to scan than to group.

    Equivalent to ``deduplicate_by_seq``, but first scans only the sequence numbers to find
    candidate duplicates. Only those rows are grouped; all others are already distinct.
    """
    bit = f"shiftleft(1L, int({seq_col} & 63))"
    bitmaps = df.groupBy(F.expr(f"shiftright({seq_col}, 6) AS suspect_word")).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"bit_or({bit}) AS seen"),
        F.expr(f"bit_or({bit}) ^ bit_xor({bit}) AS even"),
    )
    # Flag the whole word unless one duplicate per even-count number accounts for its row count.
    candidates = materialize(
        bitmaps.filter("n_rows > nvl(bit_count(seen), 0)").selectExpr(
            "suspect_word",
            "if(n_rows = bit_count(seen) + bit_count(even), even, seen) AS suspect_bits",
        )
    )
    is_candidate = F.expr(
        f"shiftright({seq_col}, 6) <=> suspect_word AND NOT (suspect_bits & {bit}) <=> 0"
    )
    deduplicated = deduplicate_by_seq(
        df.join(candidates, is_candidate, "left_semi"), seq_col
    )
    return df.join(candidates, is_candidate, "left_anti").unionByName(deduplicated)


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the latest ``value_cols`` per key by ``order_cols``. Tied rows must be duplicates."""
    sort_key = (
        order_cols[0] if len(order_cols) == 1 else f"struct({', '.join(order_cols)})"
    )
    return df.groupBy(*key_cols).agg(
        *[F.expr(f"max_by({name}, {sort_key}) AS {name}") for name in value_cols]
    )


def build_seq_bitmaps(df: DataFrame, seq_col: str, *keys: Column | str) -> DataFrame:
    """Encode each key's sequence numbers as one 64-bit bitmap ``bits`` per ``word`` index."""
    return df.groupBy(*keys, F.expr(f"shiftright({seq_col}, 6) AS word")).agg(
        F.expr(f"bit_or(shiftleft(1L, int({seq_col} & 63))) AS bits")
    )


def partial_distinct_counts(
    df: DataFrame, seq_col: str, *keys: Column | str
) -> DataFrame:
    """Return partial counts ``n`` that sum to the exact distinct count of ``seq_col`` per key.

    Unlike in a regular distinct count, adjacent sequence numbers are shuffled as a single row.
    """
    return (
        build_seq_bitmaps(df, seq_col, *keys)
        .withColumn("n", F.bit_count("bits"))
        .drop("word", "bits")
    )


def count_where(condition: str) -> Column:
    """Sum the ``partial_distinct_counts`` that match a SQL condition; 0 if none match."""
    return F.expr(f"sum(if({condition}, n, 0))")
