"""Score documents with a stupid-backoff n-gram model (Brants et al., 2007), using table joins.

For each order, the documents are exploded into n-grams, the n-grams are hash-partitioned, each
partition is aggregated into its part of the count table, and that is joined back to the n-grams.
The counts are then joined to their documents, where the word scores are summed. The model is never
collected or broadcast, and no n-gram is pruned.

One row per n-gram would shuffle many times the corpus size. Documents are therefore batched into
blocks, and a row holds all of one block's distinct n-grams for one partition. A block emits each
n-gram once regardless of frequency, and ``count_tables`` bounds the number of blocks per partition.
N-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import flatten_lists, to_list_array, slice_texts
from skyledger.llm.count_tables import (
    FAN_IN,
    PARTIAL_COUNTS_SCHEMA,
    AggregationLevel,
    plan_levels,
    aggregate_counts,
)
from skyledger.llm.words import TokenizedTexts, hash_ngrams
from skyledger.session import setting
from skyledger.sources.scratch import materialize

ORDER = 3
BACKOFF = 0.4
BLOCK_BYTES = 4 << 20
NGRAMS_PER_PARTITION = 750_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BLOCKS_SCHEMA = (
    "n_words bigint, doc_ids array<bigint>, lengths array<bigint>,"
    " vocabulary array<bigint>, words array<int>"
)
_SCORES_SCHEMA = "doc_id bigint, n_words bigint, n_backoffs bigint, log10_score double"


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = ORDER,
    backoff: float = BACKOFF,
    block_bytes: int = BLOCK_BYTES,
    ngrams_per_partition: int = NGRAMS_PER_PARTITION,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_backoffs``, ``log10_score`` and ``perplexity`` per row.

    A word's score is the count of the longest seen n-gram ending at it, divided by the count of
    that n-gram's context, times ``backoff`` for each longer unseen n-gram. An out-of-vocabulary
    word backs off once more and gets a count of 1. N-grams do not cross document boundaries.

    Counts come from all texts in ``corpus``. Without a corpus, scoring is leave-one-out: each
    document is scored against all other rows of ``docs``, including its duplicates, because any
    text would look fluent under its own counts. A null or empty text has no words, a score of 0
    and a null perplexity.

    The last three arguments control task size and do not affect the scores.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1")
    leave_one_out = corpus is None
    blocks = _build_blocks(docs, block_bytes, scored=True, counted=leave_one_out)
    if corpus is not None:
        texts = corpus.select(F.lit(None).alias("doc_id"), "text")
        blocks = blocks.union(
            _build_blocks(texts, block_bytes, scored=False, counted=True)
        )
    blocks = blocks.withColumn("block", F.monotonically_increasing_id())
    blocks = materialize(blocks, rows_per_group=max(BLOCK_BYTES // block_bytes, 1))
    totals = blocks.selectExpr(
        "count(*)", "sum(n_words)", "sum(n_words) FILTER (WHERE counted)"
    )
    n_blocks, n_words, n_corpus_words = (total or 0 for total in totals.first())
    n_partitions = max(
        math.ceil(n_words / ngrams_per_partition),
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    levels = plan_levels(n_blocks, n_partitions, fan_in)

    # Delete each order's shuffle files once its counts are written, so only one set is on disk.
    with setting(docs.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        counts = [
            levels[0].materialize(_count_ngrams(blocks, n, levels))
            for n in range(order, 0, -1)
        ]

    def score(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        return _score_block(
            block, block_counts, order, backoff, n_corpus_words, leave_one_out
        )

    return (
        blocks.filter("scored")
        .groupBy("block")
        .cogroup(reduce(DataFrame.union, counts).groupBy("block"))
        .applyInArrow(score, _SCORES_SCHEMA)
        .withColumn("perplexity", F.expr("pow(10, -try_divide(log10_score, n_words))"))
    )


def _build_blocks(
    docs: DataFrame, block_bytes: int, scored: bool, counted: bool
) -> DataFrame:
    """Batch whole documents into blocks, encoding ``words`` as indices into ``vocabulary``."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["text"], block_bytes, batch.num_rows):
                words = TokenizedTexts(batch["text"][row_slice])
                encoded = pa.array(words.hashes().view(np.int64)).dictionary_encode()
                columns = {
                    "doc_ids": batch["doc_id"][row_slice],
                    "lengths": words.counts,
                    "vocabulary": encoded.dictionary,
                    "words": encoded.indices,
                }
                row = {
                    name: to_list_array(values, [0, len(values)])
                    for name, values in columns.items()
                }
                yield pa.record_batch({"n_words": [len(encoded)], **row})

    blocks = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize, _BLOCKS_SCHEMA
    )
    return blocks.withColumns({"scored": F.lit(scored), "counted": F.lit(counted)})


def _decode_block_words(
    block: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash and the index of its document within the block."""
    lengths = flatten_lists(block["lengths"])
    hashes = flatten_lists(block["vocabulary"]).view(np.uint64)[
        flatten_lists(block["words"])
    ]
    return hashes, np.repeat(np.arange(len(lengths)), lengths)


def _count_ngrams(
    blocks: DataFrame, n: int, levels: list[AggregationLevel]
) -> DataFrame:
    """Return corpus ``counts`` of each block's distinct n-grams by ``partition``, in hash order."""
    salted = blocks.drop("doc_ids").withColumn("salt", F.xxhash64("block"))
    totals = aggregate_counts(
        salted.mapInArrow(
            partial(_emit_partial_counts, n, levels[0]), PARTIAL_COUNTS_SCHEMA
        ),
        levels,
    )
    scored_block_totals = totals.filter("sender IS NOT NULL")
    return scored_block_totals.selectExpr(
        "partition", "sender AS block", "counts", f"{n} AS n"
    )


def _emit_partial_counts(
    n: int, level: AggregationLevel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's partial n-gram counts. ``sender`` is set only for blocks being scored."""
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
    ):
        (metadata,) = block.select(["block", "salt", "scored", "counted"]).to_pylist()
        keys, occurrences = np.unique(
            hash_ngrams(*_decode_block_words(block), n)[1], return_counts=True
        )
        partial_counts = (occurrences * metadata["counted"]).astype(np.int32)
        yield level.lots(
            keys,
            partial_counts,
            metadata["block"] if metadata["scored"] else None,
            metadata["salt"],
        )


def _score_block(
    block: pa.Table,
    counts: pa.Table,
    order: int,
    backoff: float,
    n_corpus_words: int,
    leave_one_out: bool,
) -> pa.Table:
    hashes, doc_indices = _decode_block_words(block)
    lengths = flatten_lists(block["lengths"])
    context_counts = np.maximum(n_corpus_words - leave_one_out * lengths, 1)[
        doc_indices
    ]
    ratio = 1 / context_counts
    backoffs = np.zeros(len(hashes), np.int64)
    for n in range(1, order + 1):
        starts, keys = hash_ngrams(hashes, doc_indices, n)
        _, key_indices = np.unique(keys, return_inverse=True)
        ngram_counts = flatten_lists(
            counts.filter(pc.field("n") == n).sort_by("partition")["counts"]
        )[key_indices]
        if leave_one_out:
            ngram_counts -= _occurrence_counts(
                doc_indices[starts] * len(keys) + key_indices
            )
        counts_by_end = np.zeros(len(hashes), np.int64)
        counts_by_end[starts + n - 1] = ngram_counts
        seen = counts_by_end > 0
        np.divide(counts_by_end, context_counts, out=ratio, where=seen)
        backoffs[starts + n - 1] += 1
        backoffs[seen] = 0
        context_counts = np.roll(counts_by_end, 1)

    scores = np.log10(ratio) + backoffs * math.log10(backoff)
    return pa.table(
        {
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "n_words": lengths,
            "n_backoffs": np.bincount(doc_indices, backoffs, len(lengths)).astype(
                np.int64
            ),
            "log10_score": np.bincount(doc_indices, scores, len(lengths)).astype(
                np.float64
            ),
        }
    )


def _occurrence_counts(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in the array."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]
