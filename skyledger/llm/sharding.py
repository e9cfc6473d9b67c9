"""Partition a corpus into shards of bounded size using extendible hashing (Fagin et al., 1979).

A bucket holds the documents whose hash starts with its prefix. Only buckets over the size limit
are split, on the next bit, so other shards stay stable as the corpus grows. A prefix is encoded
with a leading sentinel 1 bit: the root is 1, and the children of ``p`` are ``2p`` and
``2p + 1``. The encoded prefix is the shard id.

The directory maps fixed-length prefixes to shards. A bucket that is still too large at that
length gets an additional directory level, which avoids doubling the whole directory. The
implementation uses only built-in Spark expressions.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.sources.scratch import materialize

SHARD_BYTES = 16 << 20
HASH_BITS = 62

_SPARE_BITS = 2
_BITS_PER_LEVEL = 8


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add a ``shard_id`` column to ``docs``, replacing any existing one.

    Each shard holds at most ``max_bytes`` of UTF-8 text, counting nulls as zero bytes. The
    exception is a document that exceeds the limit, alone or with duplicates of its id and text.
    Those rows share a hash and cannot be split, so they get a dedicated shard. Duplicate texts
    with different ids are distributed like any other rows.
    The result does not depend on the order or partitioning of the input.
    """
    levels = build_shard_directory(docs, max_bytes)
    hashed_df = docs.select(
        F.struct("*").alias("row"), _hash_address().alias("address")
    )

    def join_level(df: DataFrame, depth: int) -> DataFrame:
        level_df = levels[depth].toDF(f"slot_{depth}", f"shard_{depth}")
        return df.join(level_df, _hash_prefix(depth) == F.col(f"slot_{depth}"), "left")

    shard_id = F.coalesce(*[f"shard_{depth}" for depth in levels]).alias("shard_id")
    input_cols = [
        F.col("row")[name].alias(name) for name in docs.drop("shard_id").columns
    ]
    return reduce(join_level, levels, hashed_df).select(*input_cols, shard_id)


def partition_by_shard(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Assign shards, repartition by ``shard_id`` and sort by hash for a pseudorandom row order."""
    partitioned_df = assign_shards(docs, max_bytes).repartition("shard_id")
    return partitioned_df.sortWithinPartitions("shard_id", _hash_address())


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write Parquet partitioned by ``shard_id`` and read it back. ``path`` must not exist."""
    sharded_df = partition_by_shard(docs, max_bytes)
    sharded_df.write.partitionBy("shard_id").parquet(path)
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)


def build_shard_directory(
    docs: DataFrame, max_bytes: int = SHARD_BYTES
) -> dict[int, DataFrame]:
    """Return each level's non-empty ``slot`` prefixes and ``shard_id``, keyed by prefix length.

    A null ``shard_id`` means the lookup continues at the next level.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    unassigned_df = materialize(
        docs.select(_hash_address().alias("address"), n_bytes.alias("n_bytes"))
    )
    total_bytes = unassigned_df.agg(F.sum("n_bytes")).first()[0] or 0
    depth = math.ceil(total_bytes / max_bytes).bit_length() + _SPARE_BITS

    levels, prev_depth = {}, -1
    while True:
        depth = min(depth, HASH_BITS)
        levels[depth] = materialize(
            _split_buckets(unassigned_df, prev_depth + 1, depth, max_bytes)
        )
        oversized_df = levels[depth].filter("shard_id IS NULL")
        if oversized_df.isEmpty():
            return levels
        unassigned_df = materialize(
            unassigned_df.join(
                oversized_df, _hash_prefix(depth) == F.col("slot"), "semi"
            )
        )
        prev_depth, depth = depth, depth + _BITS_PER_LEVEL


def _hash_address() -> Column:
    """Return the document hash encoded as a full-length prefix."""
    bits = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)
    return bits.bitwiseOR(1 << HASH_BITS)


def _hash_prefix(depth: int) -> Column:
    return F.shiftright("address", HASH_BITS - depth)


def _split_buckets(
    df: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each ``slot`` at ``depth`` to its shallowest enclosing bucket needing no split, if any.

    A bucket is at least as large as its children, so one size roll-up determines all the splits.
    """
    slots = df.groupBy(_hash_prefix(depth).alias("slot")).agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.min("address").alias("lowest"),
        F.max("address").alias("highest"),
    )
    ancestors_expr = (
        f"transform(sequence(0, {depth - min_depth}), up -> shiftright(slot, up))"
    )
    ancestors = materialize(slots).withColumn(
        "bucket", F.explode(F.expr(ancestors_expr))
    )
    unsplit_buckets = (
        ancestors.groupBy("bucket")
        .agg(
            F.expr(
                f"sum(n_bytes) <= {max_bytes} OR min(lowest) = max(highest) AS stays_whole"
            )
        )
        .filter("stays_whole")
        .selectExpr("bucket", "bucket AS shard_id")
    )
    candidates = ancestors.join(unsplit_buckets, "bucket", "left")
    return candidates.groupBy("slot").agg(F.min("shard_id").alias("shard_id"))
