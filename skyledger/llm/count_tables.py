"""Aggregate hashed keys into a partitioned count table, and join the totals back to their senders.

Each sender (an input block or a lower-level partition) emits one row of partial counts (a "lot")
for each partition that its distinct keys fall in. A hot key would send a row from every sender to
one task. To avoid this skew, senders are salted into buckets ("lanes") of bounded size, and a
partition holds one hash range of one salt bucket. As in a tree aggregation, its subtotals feed a
level with fewer buckets and finer ranges until one bucket remains. The totals are then joined back
down level by level.

Regardless of corpus size or key frequency, each partition receives a bounded number of rows. Each
sender also emits a bounded number of rows, so they do not degenerate to one row per key.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyledger.llm.arrays import flatten_lists, to_list_array, lengths_to_offsets
from skyledger.sources.scratch import materialize

FAN_IN = 32_768
PARTIAL_COUNTS_SCHEMA = (
    "partition bigint, sender bigint, keys array<bigint>, occurrences array<int>"
)

_SUBTOTALS_SCHEMA = (
    "partition bigint, sender bigint, keys array<bigint>, occurrences array<bigint>"
)
_TOTALS_SCHEMA = "partition bigint, sender bigint, counts array<bigint>"


class AggregationLevel(NamedTuple):
    """A partitioning of the count table by key hash range and sender salt bucket."""

    n_ranges: int
    n_lanes: int

    def lots(
        self, keys: np.ndarray, occurrences: np.ndarray, sender: int | None, salt: int
    ) -> pa.RecordBatch:
        """Split a sender's sorted unsigned keys into partial-count rows, in partition order."""
        ranges, starts = np.unique(
            ((keys >> 32) * self.n_ranges) >> 32, return_index=True
        )
        offsets = np.r_[starts, len(keys)]
        return pa.record_batch(
            {
                "partition": ranges.view(np.int64) * self.n_lanes + salt % self.n_lanes,
                "sender": pa.repeat(pa.scalar(sender, pa.int64()), len(ranges)),
                "keys": to_list_array(keys.view(np.int64), offsets),
                "occurrences": to_list_array(occurrences, offsets),
            }
        )

    def materialize(self, totals: DataFrame) -> DataFrame:
        """Materialize this level's totals in row groups sized for about one sender each."""
        return materialize(totals, rows_per_group=self.n_ranges)


def plan_levels(
    n_senders: int, n_partitions: int, fan_in: int = FAN_IN
) -> list[AggregationLevel]:
    """Plan aggregation levels with at least ``n_partitions`` partitions each.

    Each salt bucket merges about ``fan_in`` senders or buckets from the previous level.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    n_salt_buckets = max(math.ceil(n_senders / fan_in), 1)
    level = AggregationLevel(math.ceil(n_partitions / n_salt_buckets), n_salt_buckets)
    return (
        [level]
        if n_salt_buckets == 1
        else [level, *plan_levels(n_salt_buckets, n_partitions, fan_in)]
    )


def aggregate_counts(lots: DataFrame, levels: list[AggregationLevel]) -> DataFrame:
    """Return each input row's ``partition`` and ``sender``, with the total ``counts`` of its keys.

    ``lots`` holds the first-level partial counts. It may be evaluated twice, so it must be
    deterministic.
    """
    level, *upper_levels = levels
    partitions = lots.groupBy("partition")
    if not upper_levels:
        return partitions.applyInArrow(_sum_and_join, _TOTALS_SCHEMA)

    def emit_subtotals(partial_counts: pa.Table) -> pa.Table:
        keys, key_indices = _factorize_keys(partial_counts)
        partition = partial_counts["partition"][0].as_py()
        salt_bucket = partition % level.n_lanes
        return pa.table(
            upper_levels[0].lots(
                keys, _sums(partial_counts, key_indices), partition, salt_bucket
            )
        )

    def join_totals(partial_counts: pa.Table, totals: pa.Table) -> pa.Table:
        _, key_indices = _factorize_keys(partial_counts)
        return _with_counts(
            partial_counts,
            flatten_lists(totals.sort_by("partition")["counts"])[key_indices],
        )

    subtotals = partitions.applyInArrow(emit_subtotals, _SUBTOTALS_SCHEMA)
    totals = upper_levels[0].materialize(aggregate_counts(subtotals, upper_levels))
    return partitions.cogroup(totals.groupBy("sender")).applyInArrow(
        join_totals, _TOTALS_SCHEMA
    )


def _sum_and_join(lots: pa.Table) -> pa.Table:
    """Sum one partition's partial counts by key, and join the totals back to the input rows."""
    key_indices = (
        pa.array(flatten_lists(lots["keys"])).dictionary_encode().indices.to_numpy()
    )
    return _with_counts(lots, _sums(lots, key_indices)[key_indices])


def _factorize_keys(lots: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a partition's sorted distinct keys, and each input key's index into them."""
    return np.unique(flatten_lists(lots["keys"]).view(np.uint64), return_inverse=True)


def _sums(lots: pa.Table, key_indices: np.ndarray) -> np.ndarray:
    return np.bincount(key_indices, flatten_lists(lots["occurrences"])).astype(np.int64)


def _with_counts(lots: pa.Table, counts: np.ndarray) -> pa.Table:
    offsets = lengths_to_offsets(pc.list_value_length(lots["keys"]).to_numpy())
    return lots.select(["partition", "sender"]).append_column(
        "counts", to_list_array(counts, offsets)
    )
