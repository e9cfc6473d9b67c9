"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the output of the previous one. ``sf_dir`` is the directory of corpus tables
described in ``skyledger.llm.queries``; the classifiers are trained on its labelled documents.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.mixing import MixtureConfig, mix_documents, compute_tempered_shares
from skyledger.llm.queries import (
    DOMAIN_SHARES,
    REJECTED_CATEGORIES,
    domain_classifier,
    read_table,
    toxicity_chain,
)
from skyledger.llm.sharding import partition_by_shard
from skyledger.llm.simhash import drop_near_duplicates
from skyledger.llm.toxicity import drop_toxic
from skyledger.sources.scratch import materialize

# Fraction of tokens retained in the mixture. Low enough to reach the target weights by
# downsampling alone, so mixing does not reintroduce duplicates.
MIXTURE_SIZE_FRACTION = 0.6


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain flags as toxic."""
    return drop_toxic(docs, toxicity_chain(spark, sf_dir), REJECTED_CATEGORIES)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample documents to the default domain shares, downweighting the largest sources."""
    config = MixtureConfig(
        DOMAIN_SHARES, compute_tempered_shares(docs), MIXTURE_SIZE_FRACTION, max_rate=1
    )
    return mix_documents(docs, domain_classifier(spark, sf_dir), config)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a ``shard_id`` and partition by shard."""
    return partition_by_shard(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
