"""Predict each document's domain probabilities from a table of labelled examples."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    to_matrix,
    matrix_to_list_array,
    map_texts,
    to_struct_array,
)
from skyledger.llm.classifiers import (
    N_SURFACE_FEATURES,
    SoftmaxModel,
    fit_softmax,
    sample_labelled_docs,
    extract_surface_features,
)
from skyledger.llm.words import TokenizedTexts

TRAINING_ROWS = 8_000
WORD_BUCKETS = 512

_L2_PENALTY = 0.05


@dataclass(frozen=True)
class DomainClassifier:
    """A multinomial logistic regression model over hashed word frequencies and surface features."""

    domains: tuple[str, ...]
    model: SoftmaxModel

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count and its posterior probability for each domain."""
        words = TokenizedTexts(texts)
        posteriors = self.model.probabilities(_extract_features(words))
        return to_struct_array(
            n_tokens=words.counts, posteriors=matrix_to_list_array(posteriors)
        )

    def memberships(self) -> Column:
        """Return a struct of ``n_tokens`` and ``posteriors`` for the ``text`` column."""
        return map_texts(self.predict, "n_tokens bigint, posteriors array<double>")


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    training_rows: int = TRAINING_ROWS,
) -> DomainClassifier:
    """Fit a classifier on at most ``training_rows`` documents with ``doc_id, domain`` labels.

    Null and unlisted domains are ignored, and conflicting labels resolve to the earliest in
    ``domains``. A domain with no examples gets near-zero probability. An empty training set gives
    uniform probabilities.
    """
    position = F.array_position(F.lit(list(domains)), F.col("domain"))
    indexed_labels = (
        labels.filter(position > 0)
        .groupBy("doc_id")
        .agg(F.min(position - 1).alias("label"))
    )
    features = map_texts(
        lambda texts: matrix_to_list_array(_extract_features(TokenizedTexts(texts))),
        "array<float>",
    )
    sample = sample_labelled_docs(docs, indexed_labels, training_rows)
    training_data = (
        sample.select("doc_id", "label", features.alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = to_matrix(
        training_data["features"], WORD_BUCKETS + N_SURFACE_FEATURES
    )
    model = fit_softmax(
        feature_matrix, training_data["label"].to_numpy(), len(domains), _L2_PENALTY
    )
    return DomainClassifier(tuple(domains), model)


def _extract_features(words: TokenizedTexts) -> np.ndarray:
    hashes = words.hashes()
    flat_indices = words.rows * WORD_BUCKETS + (hashes % WORD_BUCKETS).view(np.int64)
    counts = np.bincount(flat_indices, minlength=words.n_texts * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    frequencies = np.sqrt(counts / np.maximum(words.counts, 1)[:, None], dtype="f4")
    return np.c_[frequencies, extract_surface_features(words, hashes)]
