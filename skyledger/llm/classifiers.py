"""Shared text classifier utilities: bounded sampling, surface features and model fitting."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import map_texts
from skyledger.llm.words import TokenizedTexts, hash_ngrams
from skyledger.session import spread

N_SURFACE_FEATURES = 7

_DEDUP_SHINGLE_WORDS = 5
_MAX_ITERATIONS = 150


def _byte_class(char: str) -> int:
    is_symbol = char.isprintable() and not char.isalnum() and char not in " .,"
    class_matches = [char.isupper(), char.isdigit(), is_symbol, char == "\n"]
    return class_matches.index(True) + 1 if char.isascii() and any(class_matches) else 0


_BYTE_CLASSES = bytes(_byte_class(chr(byte)) for byte in range(256))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` documents by hash, returning ``doc_id``, ``label`` and ``text``.

    ``labels`` must have one ``label`` per ``doc_id``. Near-duplicates with the same label are
    deduplicated, so a heavily duplicated text neither dominates training nor leaks across a
    held-out split.
    """
    sampled_labels = (
        labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return (
        spread(texts)
        .withColumn("min_hash", map_texts(_compute_min_hashes, "bigint"))
        .groupBy("min_hash", "label")
        .agg(F.min(F.struct("doc_id", "text")).alias("first"))
        .select("first.doc_id", "label", "first.text")
    )


def _compute_min_hashes(texts: pa.Array) -> pa.Array:
    """Return each text's MinHash. A text too short for a shingle gets a hash of its words."""
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    min_hashes = np.zeros(words.n_texts, np.uint64)
    np.add.at(min_hashes, words.rows, hashes)
    starts, shingles = hash_ngrams(hashes, words.rows, _DEDUP_SHINGLE_WORDS)
    np.minimum.at(min_hashes, words.rows[starts], shingles)
    return pa.array(min_hashes.view(np.int64))


def extract_surface_features(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Extract surface features that do not depend on a text's meaning.

    These are the fractions of uppercase letters, digits, symbols and line breaks, the fractions of
    words that repeat the previous word or any earlier word, and the text length.
    """
    classes = np.frombuffer(words.raw.translate(_BYTE_CLASSES), np.uint8)
    n_bytes = np.maximum(np.diff(words.byte_offsets), 1)
    n_words = np.maximum(words.counts, 1)
    fractions = [
        np.diff(
            np.searchsorted(np.flatnonzero(classes == byte_class), words.byte_offsets)
        )
        / n_bytes
        for byte_class in (1, 2, 3, 4)
    ]
    doc_word_keys = (words.rows.astype(np.uint64) << 40) | (hashes >> 24)
    for keys in (doc_word_keys, np.sort(doc_word_keys)):
        repeated_word_rows = words.rows[1:][keys[1:] == keys[:-1]]
        fractions.append(
            np.bincount(repeated_word_rows, minlength=words.n_texts) / n_words
        )
    return np.c_[
        4 * np.sqrt(np.stack(fractions, axis=1)), np.log1p(words.counts) / 4
    ].astype("f4")


@dataclass(frozen=True)
class SoftmaxModel:
    """A multinomial logistic regression model."""

    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each row of features."""
        logits = features @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_softmax(
    features: np.ndarray, labels: np.ndarray, n_classes: int, l2_penalty: float
) -> SoftmaxModel:
    """Minimize the summed log loss plus ``l2_penalty`` times half the sum of squared weights.

    A class with no examples gets near-zero probability. An empty training set gives uniform
    probabilities.
    """
    feature_means = features.sum(axis=0) / max(len(features), 1)
    one_hot = np.eye(n_classes)[labels]

    def build_model(parameters: np.ndarray, dtype: type) -> SoftmaxModel:
        weights = parameters[:-1]
        return SoftmaxModel(
            weights.astype(dtype), parameters[-1] - feature_means @ weights
        )

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        predicted = build_model(parameters, np.float32).probabilities(features)
        errors = predicted - one_hot
        weights = parameters[:-1]
        loss = (
            l2_penalty * (weights**2).sum() / 2
            - np.log(predicted[one_hot > 0] + 1e-300).sum()
        )
        weight_gradient = (errors.astype(np.float32).T @ features).T - np.outer(
            feature_means, errors.sum(axis=0)
        )
        return loss, np.vstack(
            [weight_gradient + l2_penalty * weights, errors.sum(axis=0)]
        )

    initial_parameters = np.zeros((features.shape[1] + 1, n_classes))
    return build_model(
        _minimize_lbfgs(loss_and_gradient, initial_parameters), np.float64
    )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a convex objective returning (loss, gradient)."""
    loss, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(point + step))[0] > loss + 1e-4 * np.vdot(
            gradient, step
        ):
            step /= 2
            if np.abs(step).max() < 1e-9:
                return point
        if np.vdot(step, grad_delta := trial[1] - gradient) > 1e-12:
            history.append((step, grad_delta))
        point, improvement, (loss, gradient) = point + step, loss - trial[0], trial
        if improvement <= 1e-5 * max(loss, 1):
            break
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(np.vdot(step, result) / np.vdot(step, grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= np.vdot(step, grad_delta) / np.vdot(grad_delta, grad_delta)
    for step, grad_delta in history:
        result += (
            alphas.pop() - np.vdot(grad_delta, result) / np.vdot(step, grad_delta)
        ) * step
    return result
