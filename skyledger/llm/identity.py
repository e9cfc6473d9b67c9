"""Identify documents by a composite key, even when ids are null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def doc_key(docs: DataFrame) -> Column:
    """Return a non-null composite key of ``doc_id`` and text hash, shared only by duplicates."""
    return F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash")).alias(
        "doc_key"
    )


def exclude_by_doc_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_key`` is not in ``keys``, preserving all columns."""
    return docs.join(keys, doc_key(docs) == keys["doc_key"], "left_anti")


def deduplicate_by_doc_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep one document for each ``doc_key`` in ``keys``, preserving all columns."""
    keyed = docs.select(doc_key(docs), F.struct("*").alias("row"))
    return (
        keyed.dropDuplicates(["doc_key"])
        .join(keys, "doc_key", "left_semi")
        .select("row.*")
    )
