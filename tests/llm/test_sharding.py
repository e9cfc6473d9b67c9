from pyspark.sql import functions as F

from skyledger.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    collect_rows,
)

MAX_SHARD_BYTES = 2000
ROWS = [
    *[(n, generate_text(n, n % 60, "é")) for n in range(200)],
    *[(n, "a third of all rows are copies of this") for n in range(200, 300)],
    *[(n, generate_text(n, 300)) for n in range(300, 340)],
    *make_edge_case_documents(1000),
]


def reference_shards(rows, shard_id=1, bit=63):
    """Recursively split oversized buckets by hash bit. Each row is (doc_id, n_bytes, hash)."""
    if (
        sum(row[1] for row in rows) <= MAX_SHARD_BYTES
        or len({row[2] for row in rows}) == 1
    ):
        return [(row[0], shard_id) for row in rows]
    low, high = (
        [row for row in rows if row[2] >> bit & 1 == bit_value] for bit_value in (0, 1)
    )
    return reference_shards(low, 2 * shard_id, bit - 1) + reference_shards(
        high, 2 * shard_id + 1, bit - 1
    )


def test_splits_only_oversized_buckets_and_uses_no_python_udfs(spark):
    docs_df = documents(spark, ROWS).withColumn("shard_id", F.lit("stale"))
    sizes_df = docs_df.selectExpr(
        "doc_id", "coalesce(octet_length(text), 0)", "xxhash64(doc_id, text)"
    )
    sharded_df = assign_shards(docs_df, MAX_SHARD_BYTES)
    assert sharded_df.columns == docs_df.columns
    assert collect_rows(sharded_df, "doc_id", "shard_id") == sort_rows(
        reference_shards(collect_rows(sizes_df))
    )
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InArrow" not in plan


def test_writes_one_file_per_shard_and_preserves_all_rows(spark, tmp_path):
    docs_df = documents(spark, ROWS)
    sharded_df = write_shards(docs_df, str(tmp_path / "shards"), 30_000)
    assert collect_rows(sharded_df.drop("shard_id")) == collect_rows(docs_df)
    shard_sizes = (
        sharded_df.groupBy("shard_id")
        .agg(F.sum(F.octet_length("text")), F.count("*"))
        .collect()
    )
    assert all(n_bytes <= 30_000 or n_rows == 1 for _, n_bytes, n_rows in shard_sizes)
    assert len([*tmp_path.glob("shards/shard_id=*/*.parquet")]) == len(shard_sizes) > 4


def test_handles_empty_input(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards")).isEmpty()
