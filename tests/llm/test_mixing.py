import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.domains import fit_domain_classifier
from skyledger.llm.mixing import (
    MixtureConfig,
    mix_documents,
    plan_mixture,
    compute_tempered_shares,
)
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    collect_rows,
    table,
)

DOMAINS = ["law", "art", "sea", "absent"]


def get_domain(doc_id):
    return DOMAINS[(doc_id % 10 > 6) + (doc_id % 10 > 8)]


SINGLE_DOMAIN_DOCS = [
    (n, generate_text(n, 20 + n % 50, get_domain(n), 40), f"s{min(n % 7, 2)}")
    for n in range(1000)
]
MIXED_DOMAIN_DOCS = [
    (n, f"{generate_text(n, 20, 'law', 40)} {generate_text(n, 20, 'art', 40)}")
    for n in range(1000, 1100)
]
ROWS = (
    SINGLE_DOMAIN_DOCS
    + MIXED_DOMAIN_DOCS
    + [row for row in make_edge_case_documents(2000) if len(row[1] or "") < 1000]
)


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), domain=pa.string())


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [(n, get_domain(n)) for n in range(200)] + [
        (0, "sea"),
        (1, None),
        (None, "art"),
    ]
    docs_df = documents(spark, SINGLE_DOMAIN_DOCS + make_edge_case_documents(2000))
    return fit_domain_classifier(
        docs_df, make_labels_df(spark, [*labels, (2000, "unlisted")]), DOMAINS
    )


def expected_tokens(plan):
    return sum(row.rate * row.n_tokens * np.array(row.posteriors) for row in plan)


def test_expected_and_sampled_tokens_match_target_shares(spark, classifier):
    config = MixtureConfig(
        {"law": 0.3, "art": 0.4, "sea": 0.3}, {"s2": 0.5}, volume=1.2, max_rate=6
    )
    plan = plan_mixture(documents(spark, ROWS), classifier, config).collect()
    token_budget = 1.2 * sum(row.n_tokens for row in plan)
    held_out_rows = [row for row in plan if row.doc_id in range(200, 1000)]
    assert len(plan) == len(ROWS)
    assert all(row.domain == get_domain(row.doc_id) for row in held_out_rows)
    assert any(
        max(row.posteriors) < 0.8 for row in plan if row.doc_id in range(1000, 1100)
    )
    assert all(0 <= row.rate <= (6 if row.n_tokens else 0) for row in plan)
    assert all(abs(row.copies - row.rate) < 1 for row in plan)
    assert expected_tokens(plan) / token_budget == pytest.approx(
        [0.3, 0.4, 0.3, 0], abs=0.005
    )
    s2_rows = [
        row
        for row in plan
        if row.doc_id in range(1000) and SINGLE_DOMAIN_DOCS[row.doc_id][2] == "s2"
    ]
    assert sum(
        row.copies * row.n_tokens for row in s2_rows
    ) / token_budget == pytest.approx(0.5, abs=0.03)


def test_infeasible_target_is_sampled_at_max_rate(spark, classifier):
    config = MixtureConfig(
        {"law": 0.2, "sea": 0.7, "absent": 0.1}, volume=0.5, max_rate=1
    )
    plan = plan_mixture(
        documents(spark, SINGLE_DOMAIN_DOCS), classifier, config
    ).collect()
    rates = [
        np.mean([row.rate for row in plan if row.domain == name])
        for name in DOMAINS[:3]
    ]
    assert rates == pytest.approx([0.1 / 0.68, 0, 1], abs=0.03)


def test_copy_counts_match_plan_regardless_of_partitioning(spark, classifier):
    docs_df = documents(
        spark, SINGLE_DOMAIN_DOCS[:100] + make_edge_case_documents(2000)
    )
    config = MixtureConfig({"law": 0.5, "art": 0.5}, volume=2)
    plan = plan_mixture(docs_df.repartition(5), classifier, config).collect()
    mixed_df = mix_documents(docs_df, classifier, config)
    assert mixed_df.columns == docs_df.columns
    assert collect_rows(mixed_df, "doc_id") == sort_rows(
        (r.doc_id,) for r in plan for _ in range(r.copies)
    )


def test_tempering_downweights_large_sources_and_preserves_total_share(spark):
    sizes = {"a": 64, "b": 16, "c": 10, None: 10}
    docs_df = documents(
        spark, [(0, "x" * size, source) for source, size in sizes.items()]
    )
    sqrt_sizes = {"a": 8, "b": 4, "c": 10**0.5}
    expected = {
        source: 0.9 * weight / sum(sqrt_sizes.values())
        for source, weight in sqrt_sizes.items()
    }
    assert dict(compute_tempered_shares(docs_df).collect()) == pytest.approx(expected)


@pytest.mark.parametrize(
    "sizes", [[500] + [1] * 999, [1, 4] * 1500], ids=["one hot", "all small"]
)
def test_applies_tempered_rates_to_high_cardinality_sources(spark, sizes):
    sizes = np.array(sizes)
    sources = np.repeat(np.arange(len(sizes)), sizes)
    docs_df = documents(
        spark,
        [(n, generate_text(0, 30), f"s{source}") for n, source in enumerate(sources)],
    )
    untrained_classifier = fit_domain_classifier(
        docs_df, make_labels_df(spark, []), DOMAINS
    )
    config = MixtureConfig(
        dict.fromkeys(DOMAINS, 0.25), compute_tempered_shares(docs_df)
    )
    plan = (
        plan_mixture(docs_df, untrained_classifier, config).orderBy("doc_id").collect()
    )
    expected = sizes**-0.5 * sizes.sum() / np.sqrt(sizes).sum()
    assert np.array([row.rate for row in plan]) == pytest.approx(
        expected[sources], rel=0.02
    )


@pytest.mark.parametrize(
    "shares, fault",
    [
        ([("a", 0.7), ("b", 0.7)], "add up"),
        ([("a", -0.1)], "negative"),
        ([("a", 0.1), ("a", 0.1)], "named once"),
    ],
)
def test_rejects_invalid_source_shares(spark, shares, fault):
    with pytest.raises(ValueError, match=fault):
        MixtureConfig(
            {"law": 1}, table(spark, shares, source=pa.string(), share=pa.float64())
        )


def test_handles_empty_input_and_rejects_invalid_configs(spark):
    docs_df = documents(spark, [])
    untrained_classifier = fit_domain_classifier(
        docs_df, make_labels_df(spark, []), DOMAINS
    )
    assert plan_mixture(
        docs_df,
        untrained_classifier,
        MixtureConfig({"law": 1}, compute_tempered_shares(docs_df)),
    ).isEmpty()
    with pytest.raises(ValueError, match="add up"):
        MixtureConfig({"law": 0.5})
    with pytest.raises(ValueError, match="does not know"):
        plan_mixture(docs_df, untrained_classifier, MixtureConfig({"sky": 1}))
