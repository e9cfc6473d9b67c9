"""Connected components by iterative graph contraction."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.kernels import propose_leaders
from skyledger.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000
MIN_TASKS = 4


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the bigint edges ``a, b`` with a ``component``, ignoring self-loops.

    In each iteration, every task merges the nodes connected within its bounded partition, and the
    graph is contracted accordingly. Leaders are chosen by a reseeded hash, so even a long chain
    takes a logarithmic number of iterations (randomised contraction; Boegeholz et al., 2020).
    """
    edges = materialize(edges.filter("a != b").select("a", "b"))
    mappings = []
    while n_edges := edges.count():
        n_tasks = max(MIN_TASKS, math.ceil(n_edges / edges_per_task))
        mappings.append(
            materialize(_merge_within_tasks(edges, n_tasks, seed=len(mappings)))
        )
        contracted = _relabel(
            _relabel(edges, "a", mappings[-1]), "b", mappings[-1]
        ).filter("a != b")
        edges = materialize(
            contracted.selectExpr("least(a, b) a", "greatest(a, b) b").distinct()
        )

    labels = (
        mappings.pop() if mappings else edges.selectExpr("a AS node", "b AS component")
    )
    for mapping in reversed(mappings):
        labels = materialize(_relabel(mapping, "component", labels))
    return labels


def with_component(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node. An isolated node is its own component."""
    return _relabel(df.withColumn("component", F.col(node_col)), "component", labels)


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    mapping = labels.selectExpr(f"node AS {column}", "component AS new_label")
    return (
        df.join(mapping, column, "left")
        .withColumn(column, F.coalesce("new_label", column))
        .select(df.columns)
    )


def _merge_within_tasks(edges: DataFrame, n_tasks: int, seed: int) -> DataFrame:
    """Map each ``node`` to a ``component``: the lowest-hash leader proposed by any task."""

    def hash_sql(node_col: str) -> str:
        # This hash is a permutation on a single bigint, so node hashes never collide.
        return f"xxhash64({seed}, {node_col})"

    return (
        edges.repartitionByRange(n_tasks, "a", "b")
        .selectExpr("a", "b", f"{hash_sql('a')} AS lot_a", f"{hash_sql('b')} AS lot_b")
        .mapInArrow(propose_leaders, "node bigint, leader bigint")
        .groupBy("node")
        .agg(F.expr(f"min_by(leader, {hash_sql('leader')}) AS component"))
    )
