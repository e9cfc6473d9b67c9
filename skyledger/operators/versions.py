"""Build SCD Type 2 history by collapsing each key's consecutive identical records into versions.

Input records have a unique sequence number ``seq``. Each output row has a 1-based ``version``,
its values, ``from_seq`` (its first ``seq``), ``to_seq`` (the next version's) and ``n_records``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.sources.scratch import materialize

BLOCK_SIZE = 500_000


def build_versions(
    records: DataFrame, key: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Build versions for keys whose records are known to fit in a single task."""
    seq_window = Window.partitionBy(*key).orderBy("seq")
    value_struct = F.struct(*values)
    version_starts = records.withColumns(
        {
            "is_repeat": value_struct.eqNullSafe(F.lag(value_struct).over(seq_window)),
            "position": F.row_number().over(seq_window),
            "n_all": F.count("seq").over(_whole(seq_window)),
        }
    ).filter("NOT is_repeat")
    next_position = F.coalesce(F.lead("position").over(seq_window), F.expr("n_all + 1"))
    return version_starts.select(
        *key,
        F.row_number().over(seq_window).cast("bigint").alias("version"),
        *values,
        F.col("seq").alias("from_seq"),
        F.lead("seq").over(seq_window).alias("to_seq"),
        (next_position - F.col("position")).alias("n_records"),
    )


def build_versions_by_blocks(
    records: DataFrame,
    key: Sequence[str],
    values: Sequence[str],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Build versions like ``build_versions``, handling skewed keys with any number of records.

    Only hot keys (more than ``block_size`` records) are split into blocks. For other keys, blocks
    would get sparser as the feed grows, and merging them would cost more than splitting saves.
    """
    key = list(key)
    records = materialize(records.dropna(subset=key))
    hot_keys = materialize(records.groupBy(key).count().filter(f"count > {block_size}"))
    if hot_keys.isEmpty():
        return build_versions(records, key, values)
    regular_records, hot_records = (
        records.join(hot_keys, key, how) for how in ("left_anti", "left_semi")
    )
    return build_versions(regular_records, key, values).unionByName(
        _build_hot_key_versions(hot_records, key, values, block_size)
    )


def _build_hot_key_versions(
    records: DataFrame, key: Sequence[str], values: Sequence[str], block_size: int
) -> DataFrame:
    """Build versions for keys with too many records for a single task.

    Versions are built independently for each block of sequence numbers. Only a one-row summary per
    block is compared across blocks, to merge versions that span boundaries and renumber the rest.
    """
    block_records = records.withColumn("block", F.expr(f"seq DIV {block_size}"))
    block_versions = materialize(build_versions(block_records, [*key, "block"], values))
    n_in_later_blocks = (
        "coalesce(next_version.records_before, all_records) - records_through"
    )
    return (
        block_versions.join(_seams(block_versions, key, values), [*key, "block"])
        .filter("version > 1 OR NOT continues")
        .selectExpr(
            *key,
            "versions_before + version - int(continues) AS version",
            *values,
            "from_seq",
            "coalesce(to_seq, next_version.from_seq) AS to_seq",
            f"n_records + if(to_seq IS NULL, {n_in_later_blocks}, 0) AS n_records",
        )
    )


def _seams(
    block_versions: DataFrame, key: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Find whether each block ``continues`` the previous one and where the next version starts."""
    value_struct = f"struct({', '.join(values)})"
    block_summaries = block_versions.groupBy(*key, "block").agg(
        F.expr("count(*) AS n_pieces"),
        F.expr("sum(n_records) AS n_records"),
        F.expr(
            f"min_by(struct({value_struct} AS content, from_seq, to_seq, n_records), version) head"
        ),
        F.expr(f"max_by({value_struct}, version) AS last_content"),
    )
    block_window = Window.partitionBy(*key).orderBy("block")
    cumulative_counts = block_summaries.withColumns(
        {
            "continues": F.col("head.content").eqNullSafe(
                F.lag("last_content").over(block_window)
            ),
            "records_through": F.sum("n_records").over(block_window),
            "all_records": F.sum("n_records").over(_whole(block_window)),
        }
    )
    n_new_versions = F.expr("n_pieces - int(continues)")
    first_new_version = F.expr(
        """struct(
        if(continues, head.to_seq, head.from_seq) AS from_seq,
        records_through - n_records + if(continues, head.n_records, 0) AS records_before)"""
    )
    later_blocks_window = block_window.orderBy(F.desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return cumulative_counts.select(
        *key,
        "block",
        "continues",
        "records_through",
        "all_records",
        (F.sum(n_new_versions).over(block_window) - n_new_versions).alias(
            "versions_before"
        ),
        F.last(F.when(n_new_versions > 0, first_new_version), ignorenulls=True)
        .over(later_blocks_window)
        .alias("next_version"),
    )


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
