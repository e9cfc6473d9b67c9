"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

When split into ``max_distance // 2 + 1`` segments, two fingerprints within Hamming distance
``max_distance`` have a segment that differs in at most one bit. Masking that bit makes the
segments equal, so an equi-join on single-wildcard variants has no false negatives. Candidates
are then verified using the full Hamming distance.

Fingerprints are deduplicated before the join. Those that share a segment are grouped into blocks
of bounded size, and block pairs emit a spanning forest rather than every matching edge.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import map_texts
from skyledger.llm.identity import doc_key, deduplicate_by_doc_key
from skyledger.operators.components import connected_components, with_component
from skyledger.operators.kernels import label_components
from skyledger.session import spread
from skyledger.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BLOCK_SIZE = 1024

_SHINGLES_PER_BATCH = 65_535
_EDGES_PER_BATCH = 250_000
_SMALL_PAIR_COUNT = 16


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Fingerprints match if at most ``max_distance`` bits differ, and ``component_id`` is the
    smallest id in the connected component. Null and blank texts have fingerprint zero and are
    matched as usual. Duplicate rows are preserved. ``component_id`` is null only if every id in
    the component is null.
    """
    fingerprints = materialize(docs.select("doc_id", fingerprint(shingle_words)))
    component_ids = _min_per_component(
        fingerprints, F.col("doc_id"), max_distance, block_size
    )
    return fingerprints.join(materialize(component_ids), "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("least").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the smallest id per ``find_near_duplicate_groups`` group."""
    fingerprints = materialize(docs.select(doc_key(docs), fingerprint(shingle_words)))
    nulls_last_key = F.struct(F.isnull("doc_key.doc_id").alias("no_id"), "doc_key")
    components = _find_components(
        fingerprints, nulls_last_key, max_distance, BLOCK_SIZE
    )
    canonical_keys = components.groupBy("component").agg(
        F.min("least")["doc_key"].alias("doc_key")
    )
    return deduplicate_by_doc_key(docs, materialize(canonical_keys.select("doc_key")))


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the bigint SimHash of ``text``: the bits set in over half of its XXH64 shingle hashes.

    Text is lowercased (A-Z only) and split on ASCII whitespace. Shingles are space-joined and
    weighted by frequency. A text with fewer than ``shingle_words`` words is a single shingle.
    """

    def hash_texts(texts: pa.Array) -> pa.Array:
        word_lists = (
            text.lower().split() for text in texts.cast(pa.large_binary()).to_pylist()
        )
        packed = b"".join(
            _compute_simhash(words, shingle_words) for words in word_lists
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return map_texts(hash_texts, "bigint").alias("fingerprint")


def _compute_simhash(words: list[bytes], shingle_words: int) -> bytes:
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(width)])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _find_components(
    fingerprints: DataFrame, value: Column, max_distance: int, block_size: int
) -> DataFrame:
    """Return each distinct ``fingerprint``, its ``component`` and its minimum value (``least``)."""
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(value).alias("least"))
    )
    edges = find_spanning_edges(
        distinct_df.select("fingerprint"), max_distance, block_size
    )
    return with_component(distinct_df, "fingerprint", connected_components(edges))


def _min_per_component(
    fingerprints: DataFrame, value: Column, max_distance: int, block_size: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its component's minimum value (``least``)."""
    members = materialize(
        _find_components(fingerprints, value, max_distance, block_size)
    )
    min_values = materialize(
        members.groupBy("component").agg(F.min("least").alias("least"))
    )
    return members.drop("least").join(min_values, "component").drop("component")


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges ``a, b`` between distinct fingerprints, preserving match graph connectivity."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie from 0 to 63")
    blocks = materialize(
        _build_segment_blocks(fingerprints, max_distance // 2 + 1, block_size)
    )
    # Verify small block pairs in the join so their false positives never leave the JVM.
    candidate_filter = f"""
        (wildcard >= 0 OR block_a <= block_b) AND (size(a) * size(b) > {_SMALL_PAIR_COUNT}
        OR exists(a, x -> exists(b, y -> x != y AND bit_count(x ^ y) <= {max_distance})))"""
    candidate_pairs = (
        _explode_variants(blocks, "a", wildcard_bit=0)
        .join(_explode_variants(blocks, "b", wildcard_bit=1), ["wildcard", "variant"])
        .filter(candidate_filter)
    )
    return (
        spread(candidate_pairs, "wildcard", "variant", "block_a", "block_b")
        .select("a", "b")
        .mapInArrow(partial(_verify_candidates, max_distance), "a bigint, b bigint")
    )


def _build_segment_blocks(
    fingerprints: DataFrame, n_segments: int, block_size: int
) -> DataFrame:
    """Build blocks of ``members`` that share a segment ``value`` in bits ``low`` to ``high``."""
    bounds = pairwise(64 * i // n_segments for i in range(n_segments + 1))
    segments_expr = ", ".join(
        f"struct({low} AS low, {end - 1} AS high,"
        f" fingerprint & shiftleft(shiftrightunsigned(-1L, {64 - end + low}), {low}) AS value)"
        for low, end in bounds
    )
    segments = fingerprints.selectExpr("fingerprint", f"inline(array({segments_expr}))")
    block_counts = segments.groupBy("low", "value").agg(
        F.ceil(F.count("*") / block_size).alias("n_blocks")
    )
    return (
        segments.join(
            materialize(block_counts.filter("n_blocks > 1")), ["low", "value"], "left"
        )
        .withColumn(
            "block", F.expr("pmod(xxhash64(fingerprint), coalesce(n_blocks, 1))")
        )
        .groupBy("low", "high", "value", "block")
        .agg(F.collect_list("fingerprint").alias("members"))
    )


def _explode_variants(blocks: DataFrame, side: str, wildcard_bit: int) -> DataFrame:
    """Explode blocks into join keys: the exact value and a variant per bit of value ``wildcard_bit``.

    Values that differ by one bit match once, from opposite sides of the join. Equal values also
    match once, on a negative ``wildcard`` that identifies the segment, instead of once per variant.
    """
    positions_expr = (
        f"filter(sequence(low, high), bit -> getbit(value, bit) = {wildcard_bit})"
    )
    return blocks.withColumn(
        "wildcard", F.expr(f"explode({positions_expr} || array(~low))")
    ).selectExpr(
        "wildcard",
        "if(wildcard < 0, value, value & ~shiftleft(1L, wildcard)) AS variant",
        f"block AS block_{side}",
        f"members AS {side}",
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edges, n_edges = [], 0
    for batch in batches:
        for left, right in zip(batch["a"], batch["b"]):
            a = left.values.to_numpy()
            b = right.values.to_numpy()
            i, j = np.nonzero(
                np.bitwise_count((a[:, None] ^ b).view(np.uint64)) <= max_distance
            )
            edges.append(np.stack([a[i], b[j]]))
            n_edges += len(i) + 1
            if n_edges >= _EDGES_PER_BATCH:
                yield _build_spanning_forest(np.hstack(edges))
                edges, n_edges = [], 0
    if edges:
        yield _build_spanning_forest(np.hstack(edges))


def _build_spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    nodes = np.unique(edges)
    roots = nodes[label_components(np.searchsorted(nodes, edges), len(nodes))]
    return pa.record_batch({"a": roots[roots != nodes], "b": nodes[roots != nodes]})
