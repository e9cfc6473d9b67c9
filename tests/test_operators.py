"""Test the operators that split large groups, using thresholds low enough to force a split."""

import random
from itertools import combinations

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.analytics.revisions import build_version_history
from skyledger.operators.components import connected_components
from skyledger.operators.copies import partial_distinct_counts
from skyledger.operators.intervals import overlapping_pairs
from skyledger.operators.ranking import (
    nearest_rank_percentiles,
    with_row_index,
    with_rank,
)
from skyledger.operators.versions import build_versions, build_versions_by_blocks
from skyledger.sources.tables import Tables
from skyledger.sql import load_statement
from tests.builders import collect_rows
from tests.comparison import assert_matches_sql


def table(spark, rows: list[tuple], *columns: str):
    return spark.createDataFrame(pd.DataFrame(rows, columns=columns))


def skewed_values(spark):
    """Build two groups in which a third of the values tie and some are null or negative."""
    value_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 > 0 THEN hash(id) % 400 END"
    return spark.range(3000).selectExpr(
        "id", "id % 2 AS side", f"{value_expr} AS value"
    )


def test_banded_ranks_match_window_rank(spark):
    df = skewed_values(spark)
    window_rank = F.rank().over(
        Window.partitionBy("side").orderBy(F.desc_nulls_first("value"))
    )
    banded = with_rank(df, "value", "rank", band_width=25, within=["side"])
    assert collect_rows(banded) == collect_rows(df.withColumn("rank", window_rank))


def test_banded_percentiles_are_exact(spark):
    df = skewed_values(spark)
    expected = []
    for side in (0, 1):
        ordered = [
            value
            for (value,) in collect_rows(df.where(f"side = {side}").dropna(), "value")
        ]
        expected.append(
            (side, *[ordered[(p * len(ordered) - 1) // 100] for p in (1, 50, 95, 100)])
        )
    actual = nearest_rank_percentiles(
        df, ["side"], "value", [1, 50, 95, 100], band_width=25
    )
    assert collect_rows(actual) == expected


def test_row_index_is_contiguous_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = session.range(500).selectExpr("md5(string(id)) AS name")
    assert [
        idx for _, idx in collect_rows(with_row_index(names, "name", "nth"))
    ] == list(range(500))


def test_partial_distinct_counts_count_each_sequence_number_once(spark):
    seqs = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 2**63 - 1]
    df = table(spark, [(seq, "key") for seq in seqs * 3], "seq", "key")
    assert partial_distinct_counts(df, "seq", "key").selectExpr("sum(n)").first()[
        0
    ] == len(seqs)


def test_connected_components_of_chain_ring_and_star_across_many_tasks(spark):
    nodes = random.Random(5).sample(range(-(10**12), 10**12), 900)
    chain = nodes[:500]
    ring = nodes[500:600]
    star = nodes[600:]
    edges = [*zip(chain, chain[1:]), *zip(ring, ring[1:] + ring[:1])]
    edges += [(star[0], node) for node in star] + edges[:20]
    labels = connected_components(table(spark, edges, "a", "b"), edges_per_task=120)
    groups = labels.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert collect_rows(groups, "nodes") == sorted(
        (sorted(group),) for group in (chain, ring, star)
    )


def test_overlapping_pairs_match_brute_force_for_skewed_interval_lengths(spark):
    rng = random.Random(6)
    starts = [rng.randrange(-3000, 3000) // 4 * 4 for _ in range(300)]
    lengths = [1, 4, 31, 32, 33, 1024, 10**9]
    intervals = [
        (i, start, start + rng.choice(lengths)) for i, start in enumerate(starts)
    ]
    keys = {
        i: {0, rng.randrange(5), rng.randrange(5)} - {i % 3} for i, _, _ in intervals
    }
    expected = [
        (a, b, max(start_a, start_b), min(end_a, end_b), len(keys[a] & keys[b]))
        for (a, start_a, end_a), (b, start_b, end_b) in combinations(intervals, 2)
        if start_a < end_b and start_b < end_a and keys[a] & keys[b]
    ]
    keys_df = table(spark, [(i, key) for i in keys for key in keys[i]] * 2, "id", "key")
    actual = overlapping_pairs(
        table(spark, intervals, "id", "start", "end"), keys_df, ["key"]
    )
    assert collect_rows(actual) == expected


def test_version_history_is_unchanged_when_skewed_cities_are_split_into_blocks(
    spark, awkward_dir
):
    tables = Tables(spark, awkward_dir)
    for block_size in (1, 200):
        actual = build_version_history(tables.raw_records, tables.cities, block_size)
        assert_matches_sql(
            actual, load_statement("analytics", "reading_versions"), awkward_dir
        )


def test_versions_spanning_multiple_blocks_are_merged(spark):
    updates = spark.range(-300, 300).selectExpr(
        "id AS seq", "pmod(id, 2) AS key", "int(pmod(hash(id DIV 5), 4) = 0) AS value"
    )
    actual = build_versions_by_blocks(updates, ["key"], ["value"], block_size=8)
    assert collect_rows(actual) == collect_rows(
        build_versions(updates, ["key"], ["value"])
    )
