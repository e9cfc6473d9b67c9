"""Predict toxicity categories with a classifier chain (Read et al., 2011).

Each category has a logistic model over a text's cue terms, its surface features and the predicted
probabilities of the preceding categories. Training uses out-of-fold probabilities, so that later
classifiers learn how reliable the earlier ones are on unseen text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    to_matrix,
    group_values_by_row,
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
from skyledger.llm.words import TokenizedTexts, tokenize_normalized
from skyledger.session import spread
from skyledger.sources.scratch import materialize

TRAINING_ROWS = 20_000
CUES_PER_CATEGORY = 512
FOLDS = 4
# Assumes a false negative (keeping a toxic document) costs twice as much as a false positive.
THRESHOLD = 1 / 3

_STEM_BYTES = (4, 6)
_RIDGE = 1.0
# Minimum log-likelihood ratio for a term's association with a category to be significant.
_MIN_SIGNIFICANCE = 8.0


@dataclass(frozen=True)
class CategoryClassifier:
    """A binary classifier for one category, with its cue indices and their log-ratio weights."""

    cues: np.ndarray
    evidence: np.ndarray
    model: SoftmaxModel

    def probability(
        self, cue_flags: np.ndarray, dense_features: np.ndarray
    ) -> np.ndarray:
        features = _build_feature_matrix(
            cue_flags[:, self.cues], self.evidence, dense_features
        )
        return self.model.probabilities(features)[:, 1]


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain: the cue vocabulary and one classifier per category, in chain order."""

    terms: np.ndarray
    links: dict[str, CategoryClassifier]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict the probability of each category for each text."""
        cue_flags, dense_features = _extract_features(self.terms, texts)
        probabilities = {}
        for category, classifier in self.links.items():
            probabilities[category] = classifier.probability(cue_flags, dense_features)
            dense_features = np.c_[dense_features, probabilities[category]]
        return to_struct_array(**probabilities)

    def probabilities(self) -> Column:
        """Return a struct column of per-category probabilities for the ``text`` column."""
        return map_texts(
            self.predict, ", ".join(f"`{name}` double" for name in self.links)
        )


def fit_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    training_rows: int = TRAINING_ROWS,
    cues_per_category: int = CUES_PER_CATEGORY,
    folds: int = FOLDS,
) -> ClassifierChain:
    """Fit a classifier chain on at most ``training_rows`` labelled documents.

    ``labels`` has ``doc_id`` and a 0/1 column for each category. A null label excludes the row from
    that category's fit, and conflicting labels resolve to 1. A category without positive examples
    gets a near-zero probability. Term counting and cue selection run in Spark; only the sample's
    cue flags and surface features are collected to the driver.
    """
    label_cols = [
        F.coalesce(F.max(labels[name].cast("int")), F.lit(-1)) for name in categories
    ]
    doc_labels = labels.groupBy("doc_id").agg(F.array(*label_cols).alias("label"))
    sample = materialize(sample_labelled_docs(docs, doc_labels, training_rows))
    terms = _select_cue_terms(sample, cues_per_category)

    encoded = map_texts(
        partial(_encode_features, terms), "present array<boolean>, surface array<float>"
    )
    rows = sample.select("doc_id", "label", encoded.alias("x")).select(
        "doc_id", "label", "x.*"
    )
    rows = rows.toArrow().sort_by("doc_id")
    category_labels = to_matrix(rows["label"], len(categories)).T
    cue_flags = to_matrix(rows["present"], len(terms))
    dense_features = to_matrix(rows["surface"], N_SURFACE_FEATURES)

    classifiers = {}
    for category, y in zip(categories, category_labels):
        classifiers[category] = _fit_category_classifier(cue_flags, dense_features, y)
        if len(classifiers) < len(categories):
            dense_features = np.c_[
                dense_features, predict_out_of_fold(cue_flags, dense_features, y, folds)
            ]
    return ClassifierChain(terms, classifiers)


def predict_out_of_fold(
    cue_flags: np.ndarray, dense_features: np.ndarray, y: np.ndarray, folds: int
) -> np.ndarray:
    """Predict each row's probability with a classifier fitted on the other folds."""
    predictions = np.zeros(len(y), np.float32)
    for fold in range(folds):
        held_out = np.arange(len(y)) % folds == fold
        classifier = _fit_category_classifier(
            cue_flags, dense_features, np.where(held_out, -1, y)
        )
        predictions[held_out] = classifier.probability(
            cue_flags[held_out], dense_features[held_out]
        )
    return predictions


def score_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    reject_categories: Sequence[str],
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``is_toxic`` and a ``p_<name>`` per category for every row of ``docs``.

    A document is toxic if any of ``reject_categories`` exceeds the threshold. Texts are not
    truncated, null texts are treated as empty, and duplicate rows are preserved.
    """
    scored = docs.select("doc_id", chain.probabilities().alias("p"))
    return scored.select(
        "doc_id",
        _exceeds_threshold(scored["p"], reject_categories, threshold).alias("is_toxic"),
        *[scored["p"][name].alias(f"p_{name}") for name in chain.links],
    )


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    reject_categories: Sequence[str],
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` would flag as toxic, without a shuffle."""
    return docs.filter(
        ~_exceeds_threshold(chain.probabilities(), reject_categories, threshold)
    )


def _exceeds_threshold(
    probabilities: Column, categories: Sequence[str], threshold: float
) -> Column:
    return (
        F.array_max(F.array(*[probabilities[name] for name in categories])) > threshold
    )


def _select_cue_terms(sample: DataFrame, cues_per_category: int) -> np.ndarray:
    """Select each category's top terms by the z-score of their positive rate over the base rate."""
    explode_labels = "posexplode(label) AS (category, truth)"
    by_category = (
        sample.selectExpr(explode_labels).filter("truth >= 0").groupBy("category")
    )
    term = F.explode(map_texts(_distinct_terms, "array<bigint>")).alias("term")
    counts = (
        spread(sample)
        .select("label", term)
        .selectExpr("term", explode_labels)
        .filter("truth >= 0")
        .groupBy("category", "term")
        .agg(F.count("*").alias("n"), F.sum("truth").alias("n_positive"))
        .filter("n_positive > 1")
        .join(F.broadcast(by_category.agg(F.avg("truth").alias("rate"))), "category")
        .withColumn("excess", F.expr("(n_positive - n * rate) / sqrt(n)"))
    )
    rank = F.row_number().over(
        Window.partitionBy("category").orderBy(F.desc("excess"), "term")
    )
    top_terms = counts.withColumn("rank", rank).filter(
        f"excess > 0 AND rank <= {cues_per_category}"
    )
    return np.unique(top_terms.select("term").toArrow()["term"].to_numpy())


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return case-insensitive hashes of each word and its stems, with their row indices."""
    words = tokenize_normalized(texts)
    terms = np.stack(
        [words.hashes(), *[words.hashes(n) + n for n in _STEM_BYTES]], axis=1
    )
    return terms.ravel().view(np.int64), np.repeat(words.rows, terms.shape[1])


def _distinct_terms(texts: pa.Array) -> pa.Array:
    terms, rows = _hash_terms(texts)
    pairs = pa.table({"row": rows, "term": terms}).group_by(
        ["row", "term"], use_threads=False
    )
    pairs = pairs.aggregate([]).sort_by("row")
    return group_values_by_row(
        pairs["term"].to_numpy(), pairs["row"].to_numpy(), len(texts)
    )


def _extract_features(
    cue_terms: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cue presence flags and surface features of each text."""
    terms, rows = _hash_terms(texts)
    cue_indices = pc.index_in(terms, pa.array(cue_terms)).fill_null(-1).to_numpy()
    cue_flags = np.zeros((len(texts), len(cue_terms)), bool)
    cue_flags[rows[cue_indices >= 0], cue_indices[cue_indices >= 0]] = True
    words = TokenizedTexts(texts)
    return cue_flags, extract_surface_features(words, words.hashes())


def _encode_features(cue_terms: np.ndarray, texts: pa.Array) -> pa.Array:
    cue_flags, surface = _extract_features(cue_terms, texts)
    return to_struct_array(
        present=matrix_to_list_array(cue_flags), surface=matrix_to_list_array(surface)
    )


def _build_feature_matrix(
    cue_flags: np.ndarray, cue_weights: np.ndarray, dense_features: np.ndarray
) -> np.ndarray:
    """Build a classifier's features, adding the max cue weight so rare cues share a coefficient."""
    weighted_cues = cue_flags * cue_weights
    return np.c_[weighted_cues, weighted_cues.max(axis=1, initial=0), dense_features]


def _fit_category_classifier(
    cue_flags: np.ndarray, dense_features: np.ndarray, y: np.ndarray
) -> CategoryClassifier:
    """Fit on the labelled rows (``y`` is not -1), scaling each significant cue by its log ratio.

    Only positively associated cues are used, so benign words cannot mask an insult. An empty text
    is added as an extra negative example.
    """
    is_labelled = y >= 0
    base_rate = ((y == 1).sum() + 0.5) / (is_labelled.sum() + 1)
    n_pos = cue_flags[y == 1].sum(axis=0)
    n_neg = cue_flags[y == 0].sum(axis=0)
    term_rate = (n_pos + 0.1 * base_rate) / (n_pos + n_neg + 0.1)
    llr = n_pos * np.log(term_rate / base_rate) + n_neg * np.log(
        (1 - term_rate) / (1 - base_rate)
    )
    cue_indices = np.flatnonzero((term_rate > base_rate) & (llr >= _MIN_SIGNIFICANCE))
    cue_weights = np.log((n_pos / base_rate + 1) / (n_neg / (1 - base_rate) + 1))[
        cue_indices
    ].astype("f4")
    features = _build_feature_matrix(
        cue_flags[:, cue_indices][is_labelled], cue_weights, dense_features[is_labelled]
    )
    model = fit_softmax(
        np.pad(features, [(0, 1), (0, 0)]), np.r_[y[is_labelled], 0], 2, _RIDGE
    )
    return CategoryClassifier(cue_indices, cue_weights, model)
