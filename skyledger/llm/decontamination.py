"""Find documents that leak benchmark items, even with passages reordered or text inserted.

A seed is an n-gram of ``min_match`` words, and every tile consists of seeds. A single scan reduces
each document to an excerpt: the seeds that pass a Bloom filter of the benchmark seeds, plus their
words. These are joined to the benchmark seeds. Where the shared seeds cover enough of an item,
greedy string tiling computes the final coverage. Only the size-bounded Bloom filter is broadcast.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import group_values_by_row, map_texts, to_struct_array
from skyledger.llm.identity import doc_key, exclude_by_doc_key
from skyledger.llm.tiling import Tile, greedy_string_tiling
from skyledger.llm.words import tokenize_normalized, hash_ngrams
from skyledger.session import spread
from skyledger.sources.scratch import materialize

MIN_MATCH = 4
MIN_COVERAGE = 0.5
MAX_FILTER_CELLS = 1 << 22
STOCK_PHRASE_ITEMS = 8

_EXCERPT_SCHEMA = "seeds array<bigint>, places array<bigint>, words array<string>"
_TILES_SCHEMA = "array<struct<in_item: bigint, in_doc: bigint, length: bigint>>"
_TILE_FIELDS = dict.fromkeys(["in_item", "in_doc", "length"], pa.int64())
# Offsets of the four Bloom filter bit indices within a seed's hash. The low bits select the cell.
_BLOOM_BIT_SHIFTS = (40, 46, 52, 58)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` for every benchmark leak.

    ``benchmark`` has ``item_id`` and ``text`` columns. A document leaks an item if tiles of at
    least ``min_match`` words cover at least ``min_coverage`` of the item's words. Tiles give their
    zero-based word offsets in the item and in the document. Case, Unicode form and punctuation are
    ignored. Null texts and texts shorter than ``min_match`` words, on either side, have no tiles.
    Duplicate documents and items count once.
    """
    _, leaks = _find_excerpts_and_leaks(docs, benchmark, min_match, min_coverage)
    return leaks.select("doc_key.doc_id", "item_id", "coverage", "tiles")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``doc_id`` and ``is_contaminated`` for every row, using the ``find_leaks`` criteria.

    ``n_items`` counts the leaked items. ``item_id`` and ``coverage`` describe the item with the
    highest coverage, with ties broken by lowest id. A clean document has a null ``item_id`` and a
    coverage of 0.
    """
    excerpts, leaks = _find_excerpts_and_leaks(docs, benchmark, min_match, min_coverage)
    leak_summary = leaks.groupBy("doc_key").agg(
        F.count("*").alias("n_items"),
        F.expr("min(struct(-coverage, item_id)).item_id AS item_id"),
        F.max("coverage").alias("coverage"),
    )
    flagged = excerpts.select("doc_key").join(
        materialize(leak_summary), "doc_key", "left"
    )
    return flagged.selectExpr(
        "doc_key.doc_id",
        "n_items IS NOT NULL AS is_contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coalesce(coverage, 0) AS coverage",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop documents that leak a benchmark item, using the ``find_leaks`` criteria."""
    _, leaks = _find_excerpts_and_leaks(docs, benchmark, min_match, min_coverage)
    return exclude_by_doc_key(docs, materialize(leaks.select("doc_key").distinct()))


def _find_excerpts_and_leaks(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> tuple[DataFrame, DataFrame]:
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be at least 1, and min_coverage above 0 and at most 1"
        )

    def build_excerpts(df: DataFrame, cells: np.ndarray | None) -> DataFrame:
        excerpt = map_texts(
            partial(_extract_excerpts, min_match, cells), _EXCERPT_SCHEMA
        ).alias("x")
        return materialize(df.select(doc_key(df), excerpt).select("doc_key", "x.*"))

    distinct_items = benchmark.selectExpr("item_id AS doc_id", "text").distinct()
    items = build_excerpts(distinct_items, None).withColumnRenamed(
        "doc_key", "item_key"
    )
    item_seeds = materialize(
        items.selectExpr(
            "item_key", "size(words) AS n_words", "posexplode(seeds) AS (at, seed)"
        )
        .groupBy("seed", "item_key", "n_words")
        .agg(
            F.expr(
                f"flatten(collect_list(sequence(at, at + {min_match - 1}))) AS touched"
            )
        )
    )
    excerpts = build_excerpts(docs, _build_bloom_filter(item_seeds))

    # Shared-seed coverage is an upper bound on tile coverage, so pruning adds no false negatives.
    candidate_docs = materialize(
        excerpts.filter("size(seeds) > 0").dropDuplicates(["doc_key"])
    )
    candidate_pairs = (
        candidate_docs.selectExpr("doc_key", "explode(array_distinct(seeds)) AS seed")
        .join(materialize(_select_join_seeds(item_seeds, min_coverage)), "seed")
        .groupBy("doc_key", "item_key", "n_words")
        .agg(
            F.expr("size(array_distinct(flatten(collect_list(touched)))) AS n_touched")
        )
        .filter(F.col("n_touched") / F.col("n_words") >= min_coverage)
    )

    @F.arrow_udf(_TILES_SCHEMA)
    def compute_tiles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pairs in batches:
            tiles = [
                _tile_pair(min_match, *[x.values for x in pair.values()])
                for pair in pairs
            ]
            yield pa.array(tiles, pa.list_(pa.struct(_TILE_FIELDS)))

    pairs = (
        materialize(candidate_pairs)
        .join(candidate_docs, "doc_key")
        .join(items.selectExpr("item_key", "words AS item_words"), "item_key")
    )
    leaks = (
        spread(pairs, "doc_key", "item_key")
        .withColumn(
            "tiles",
            compute_tiles.asNondeterministic()(
                F.struct("item_words", "words", "places")
            ),
        )
        .withColumn(
            "coverage",
            F.expr("reduce(tiles, 0L, (n, tile) -> n + tile.length) / n_words"),
        )
        .filter(F.col("coverage") >= min_coverage)
    )
    return excerpts, leaks.selectExpr(
        "doc_key", "item_key.doc_id AS item_id", "coverage", "tiles"
    )


def _select_join_seeds(item_seeds: DataFrame, min_coverage: float) -> DataFrame:
    """Select the seeds to use as join keys, pruning frequent ones that would cause join fan-out.

    If an item's frequent seeds cover less than ``min_coverage`` of it, any leak must also contain
    another of its seeds. The frequent seeds are then dropped, and the word positions they cover are
    added to the remaining seeds instead.
    """
    frequent_seeds = (
        item_seeds.groupBy("seed").count().filter(f"count >= {STOCK_PHRASE_ITEMS}")
    )
    is_frequent = F.isnotnull("count")
    item_window = Window.partitionBy("item_key")
    frequent_positions = F.collect_list(F.when(is_frequent, F.col("touched"))).over(
        item_window
    )
    return (
        item_seeds.join(frequent_seeds, "seed", "left")
        .withColumn("credited", F.array_distinct(F.flatten(frequent_positions)))
        .filter(~is_frequent | (F.size("credited") / F.col("n_words") >= min_coverage))
        .selectExpr(
            "seed", "item_key", "n_words", "array_union(touched, credited) AS touched"
        )
    )


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of the seeds. Saturation only lets more seeds into the join."""
    n_cells = min(1 << (2 * item_seeds.count()).bit_length(), MAX_FILTER_CELLS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_BIT_SHIFTS
    )
    cell_masks = item_seeds.groupBy(F.expr(f"seed & {n_cells - 1} AS cell"))
    cell_masks = cell_masks.agg(F.expr(f"bit_or({bitmask_sql}) AS bits")).toArrow()
    cells = np.zeros(n_cells, np.int64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return cells


def _extract_excerpts(
    min_match: int, cells: np.ndarray | None, texts: pa.Array
) -> pa.Array:
    """Return each text's seeds that pass the Bloom filter, if given, and the words they cover."""
    words = tokenize_normalized(texts)
    starts, seeds = hash_ngrams(words.hashes(), words.rows, min_match)
    seeds = seeds.view(np.int64)
    for shift in () if cells is None else _BLOOM_BIT_SHIFTS:
        hits = np.flatnonzero(
            cells[seeds & len(cells) - 1] >> (seeds >> shift & 63) & 1
        )
        starts, seeds = starts[hits], seeds[hits]
    covered = np.unique(starts[:, None] + np.arange(min_match))
    row_indices = words.rows[covered]
    return to_struct_array(
        seeds=group_values_by_row(seeds, words.rows[starts], len(texts)),
        places=group_values_by_row(
            covered - words.offsets[row_indices], row_indices, len(texts)
        ),
        words=group_values_by_row(
            words.strings().take(covered), row_indices, len(texts)
        ),
    )


def _tile_pair(
    min_match: int, item: pa.Array, excerpt: pa.Array, places: pa.Array
) -> list[Tile]:
    """Run greedy string tiling on an item and an excerpt, with a sentinel at each excerpt gap."""
    encoded = item.dictionary_encode()
    tokens = pc.index_in(excerpt, encoded.dictionary).fill_null(-1).to_numpy()
    gaps = np.flatnonzero(np.diff(places.to_numpy()) > 1) + 1
    tokens = np.insert(tokens, gaps, -1)
    doc_positions = np.insert(places.to_numpy(), gaps, -1)
    tiles = greedy_string_tiling(encoded.indices.to_numpy(), tokens, min_match)
    return sorted(
        tile._replace(in_text=int(doc_positions[tile.in_text])) for tile in tiles
    )
