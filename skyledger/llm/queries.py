"""Queries that run each operator with default settings on the corpus tables in a directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.backoff import score_documents
from skyledger.llm.decontamination import flag_contaminated
from skyledger.llm.domains import DomainClassifier, fit_domain_classifier
from skyledger.llm.licences import scan_licences, summarize_licences
from skyledger.llm.mixing import MixtureConfig, plan_mixture, compute_tempered_shares
from skyledger.llm.neighbours import build_index, find_nearest_neighbours
from skyledger.llm.sharding import write_shards
from skyledger.llm.simhash import find_near_duplicate_groups
from skyledger.llm.toxicity import ClassifierChain, fit_classifier_chain, score_toxicity
from skyledger.llm.urls import classify_urls
from skyledger.sources.scratch import new_folder
from skyledger.sources.tables import table_path

REJECTED_CATEGORIES = ["toxic"]

# Target token shares: high-quality text by language, and low-quality text in any language.
DOMAIN_SHARES = {"en": 0.48, "de": 0.18, "fr": 0.18, "es": 0.12, "junk": 0.04}

# Each rule is (host, path, verdict).
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

QUERY_ID_MODULUS = 50
N_NEIGHBOURS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Fit a classifier chain on the labelled documents to predict ``junk``, then ``toxic``."""
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "1 - quality junk", "toxic"
    )
    return fit_classifier_chain(
        read_table(spark, data_dir, "documents"), labels, ["junk", "toxic"]
    )


def domain_classifier(spark: SparkSession, data_dir: str) -> DomainClassifier:
    """Fit a classifier on the labelled documents to predict ``junk`` or else the language."""
    docs = read_table(spark, data_dir, "documents")
    quality = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    labels = quality.join(docs.select("doc_id", "lang"), "doc_id").selectExpr(
        "doc_id", "CASE quality WHEN 0 THEN 'junk' WHEN 1 THEN lang END AS domain"
    )
    return fit_domain_classifier(docs, labels, list(DOMAIN_SHARES))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and probability."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_chain(spark, data_dir), REJECTED_CATEGORIES)


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's fluency with a leave-one-out trigram model."""
    return score_documents(read_table(spark, data_dir, "documents"))


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the licence phrases and notices in each document."""
    return summarize_licences(scan_licences(read_table(spark, data_dir, "documents")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Unmatched pages are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents with benchmark contamination and identify the matching item."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def shard_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards to scratch space and read back their shard assignments."""
    shards = write_shards(
        read_table(spark, data_dir, "documents"), new_folder(spark, "shards")
    )
    return shards.selectExpr(
        "doc_id",
        "shard_id",
        "substr(bin(shard_id), 2) AS hash_prefix",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates for a corpus-sized mixture that uses the default domain
    shares and downweights the largest sources."""
    docs = read_table(spark, data_dir, "documents")
    classifier = domain_classifier(spark, data_dir)
    plan = plan_mixture(
        docs, classifier, MixtureConfig(DOMAIN_SHARES, compute_tempered_shares(docs))
    )
    posteriors = {
        f"p_{name}": F.col("posteriors")[i] for i, name in enumerate(classifier.domains)
    }
    return plan.withColumns(posteriors).drop("posteriors")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return find_nearest_neighbours(build_index(vectors), queries, N_NEIGHBOURS)
