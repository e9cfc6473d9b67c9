from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.count_tables import FAN_IN, plan_levels, aggregate_counts

INT32_MAX = 2**31 - 1


def test_hot_key_is_spread_across_partitions_and_summed_exactly(spark):
    rng = np.random.default_rng(0)
    hot_key, *other_keys = rng.integers(0, 2**64, 200, np.uint64)
    keys_by_sender = [
        np.unique([hot_key, *rng.choice(other_keys, n % 9)]) for n in range(100)
    ]
    levels = plan_levels(len(keys_by_sender), n_partitions=50, fan_in=5)
    partial_counts = pa.Table.from_batches(
        levels[0].lots(keys, np.full(len(keys), INT32_MAX, np.int32), sender, sender)
        for sender, keys in enumerate(keys_by_sender)
    )
    assert len(levels) == 3
    assert max(Counter(partial_counts["partition"].to_pylist()).values()) == 5

    totals_by_sender = [[] for _ in keys_by_sender]
    for _, sender, counts in sorted(
        aggregate_counts(spark.createDataFrame(partial_counts), levels).collect()
    ):
        totals_by_sender[sender] += counts
    senders_per_key = Counter(key for keys in keys_by_sender for key in keys)
    assert totals_by_sender == [
        [senders_per_key[key] * INT32_MAX for key in keys] for keys in keys_by_sender
    ]


@pytest.mark.parametrize(
    "n_senders, depth", [(0, 1), (FAN_IN, 1), (FAN_IN + 1, 2), (10**8, 2)]
)
def test_fan_out_per_sender_is_bounded(n_senders, depth):
    levels = plan_levels(n_senders, n_partitions=max(n_senders, 1))
    assert len(levels) == depth
    assert levels[0].n_ranges <= FAN_IN
    assert levels[-1].n_lanes == 1


def test_rejects_fan_in_of_one():
    with pytest.raises(ValueError, match="fan_in"):
        plan_levels(10, 10, fan_in=1)
