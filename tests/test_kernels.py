"""The NumPy routines that run inside tasks, against plain computations."""

import tracemalloc

import numpy as np
import pyarrow as pa

from skyledger.operators.kernels import middle_values


def test_medians_in_a_crowded_district_are_exact_and_need_little_memory():
    n_cities = 256
    n_blocks = 600
    values_per_block = 200
    random = np.random.default_rng(0)
    sees = random.random((n_cities, n_blocks)) < 0.3
    np.fill_diagonal(sees, True)
    block = np.repeat(np.arange(n_blocks), values_per_block)
    values = random.integers(-300, 400, len(block))
    counts = random.integers(1, 4, len(block))
    own = values[::values_per_block][:n_cities]

    ranges = pa.table(dict(zip(["seeing_city", "seen_block"], np.nonzero(sees))))
    asking = pa.table(
        {"city_id": np.arange(n_cities), "day": np.zeros_like(own), "value": own}
    )
    offered = pa.table(
        {"block": block, "day": np.zeros_like(values), "value": values, "count": counts}
    )
    tracemalloc.start()
    result = middle_values(
        ranges, pa.concat_tables([asking, offered], promote_options="default")
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert peak_bytes < len(block) * n_cities
    assert result.num_rows == n_cities
    for row in result.to_pylist():
        seen = np.repeat(values, counts * sees[row["city_id"], block])
        others = np.delete(seen, np.argmax(seen == row["value"]))
        assert (row["n"], row["middles"]) == (len(others), 2 * np.median(others))
