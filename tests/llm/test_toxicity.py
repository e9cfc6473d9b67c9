"""Tests for toxicity filtering. Nonsense words stand in for real insults and threats."""

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.queries import read_table
from skyledger.llm.toxicity import (
    drop_toxic,
    fit_classifier_chain,
    predict_out_of_fold,
    score_toxicity,
)
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    collect_rows,
    table,
)

CATEGORIES = ["insult", "threat", "abuse"]


def example(number):
    is_insult = number % 5 == 0
    is_threat = number % 7 == 0
    text = (
        generate_text(number, 10 + number % 90)
        + " GRÜBLE" * is_insult
        + " zarkon" * is_threat
    )
    return (number, text), (
        number,
        int(is_insult),
        int(is_threat),
        int(is_insult or is_threat),
    )


def make_labels_df(spark, rows):
    return table(
        spark, rows, doc_id=pa.int64(), **dict.fromkeys(CATEGORIES, pa.int32())
    )


@pytest.fixture(scope="module")
def chain(spark):
    docs, labels = zip(*map(example, range(400)))
    edge_case_labels = [
        (None, 1, 1, 1),
        (900, None, None, 0),
        (901, 0, 0, 0),
        (5, 0, 0, 0),
        labels[1],
    ]
    docs = documents(spark, [*docs, *make_edge_case_documents(900)])
    return fit_classifier_chain(
        docs, make_labels_df(spark, [*labels, *edge_case_labels]), CATEGORIES
    )


def test_predicts_all_categories_on_held_out_documents(spark, chain):
    docs, labels = zip(*map(example, range(1000, 1200)))
    scored_df = score_toxicity(documents(spark, docs), chain, ["abuse"])
    prediction_exprs = ["int(p_insult > 0.5)", "int(p_threat > 0.5)", "int(is_toxic)"]
    assert collect_rows(scored_df.selectExpr("doc_id", *prediction_exprs)) == sort_rows(
        labels
    )


def test_last_classifier_uses_upstream_predictions(chain):
    upstream_weights = chain.links["abuse"].model.weights[-2:]
    assert (upstream_weights[:, 1] > upstream_weights[:, 0]).all()


def test_out_of_fold_predictions_do_not_leak_labels():
    labels = np.random.default_rng(0).integers(0, 2, 200)
    row_id_features = 10 * np.eye(200, dtype="f4")
    predictions = predict_out_of_fold(
        np.zeros((200, 0), bool), row_id_features, labels, folds=4
    )
    assert np.mean((predictions > 0.5) == labels) < 0.65


def test_keeps_edge_case_rows_and_drops_long_text_ending_in_insult(spark, chain):
    docs_df = documents(
        spark,
        [*make_edge_case_documents(0), (50, generate_text(1, 70_000) + " grüble")],
    )
    filtered_df = drop_toxic(docs_df, chain, ["insult", "threat"])
    assert filtered_df.columns == docs_df.columns
    assert collect_rows(filtered_df, "doc_id", "text") == sort_rows(
        make_edge_case_documents(0)
    )


def test_detects_unicode_variants_of_insult(spark, chain):
    variants = [
        "«GRÜBLE»",
        "gru\N{COMBINING DIAERESIS}ble",
        "g\N{ZERO WIDTH SPACE}rüble",
    ]
    docs_df = documents(
        spark,
        [(n, f"{generate_text(n, 50)} {word}") for n, word in enumerate(variants)],
    )
    assert drop_toxic(docs_df, chain, ["insult", "threat"]).isEmpty()


def test_untrained_chain_flags_no_documents(spark):
    untrained_chain = fit_classifier_chain(
        documents(spark, []), make_labels_df(spark, []), CATEGORIES
    )
    assert (
        drop_toxic(
            documents(spark, [example(0)[0]]), untrained_chain, CATEGORIES
        ).count()
        == 1
    )
    assert score_toxicity(documents(spark, []), untrained_chain, CATEGORIES).isEmpty()


def test_held_out_accuracy_on_sample_data(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, str(data_root / "sf0.1"), t) for t in ("documents", "labels")
    )
    labels_df = labels_df.selectExpr("doc_id", "1 - quality AS junk", "toxic")
    fitted_chain = fit_classifier_chain(
        docs_df, labels_df.filter("doc_id % 4 != 0"), ["junk", "toxic"]
    )
    held_out_df = labels_df.filter("doc_id % 4 = 0 AND junk = 0")
    scored_df = score_toxicity(
        docs_df.join(held_out_df, "doc_id"), fitted_chain, ["toxic"]
    )
    predictions_df = scored_df.join(held_out_df, "doc_id").selectExpr(
        "toxic", "int(is_toxic) AS hit"
    )
    positive_rate_by_label = dict(predictions_df.groupBy("toxic").avg("hit").collect())
    assert positive_rate_by_label[1] > 0.95 and positive_rate_by_label[0] < 0.005
