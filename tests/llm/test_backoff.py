import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from skyledger.llm.backoff import score_documents
from skyledger.session import setting
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    words_of,
)

ROWS = [
    *[(n, generate_text(n, n % 40, vocabulary=12) + f" rare{n}") for n in range(60)],
    *make_edge_case_documents(100),
]


def count_ngrams(texts, order):
    counts = Counter()
    for words in map(words_of, texts):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(zip(*[words[shift:] for shift in range(n)]))
    return counts


def reference_score(text, counts, held_out_counts, order):
    words = words_of(text)
    log_score = 0.0
    n_backoffs = 0
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(end - order, 0) : end])
        while ngram and counts[ngram] == held_out_counts[ngram]:
            ngram, n_backoffs = ngram[1:], n_backoffs + 1
        ngram_count = counts[ngram] - held_out_counts[ngram] if ngram else 1
        log_score += math.log10(
            ngram_count / max(counts[ngram[:-1]] - held_out_counts[ngram[:-1]], 1)
        )
    return len(words), n_backoffs, log_score + n_backoffs * math.log10(0.4)


def assert_scores(result_df, expected):
    def sort_scores(rows):
        return sorted(rows, key=lambda row: (repr(row[:3]), row[3]))

    rows = sort_scores(result_df.collect())
    assert len(rows) == len(expected)
    for row, expected_row in zip(rows, sort_scores(expected)):
        perplexity = (
            10 ** (-expected_row[3] / expected_row[1]) if expected_row[1] else None
        )
        assert tuple(row) == pytest.approx((*expected_row, perplexity))


def test_leave_one_out_scores_match_reference(spark):
    counts = count_ngrams([text for _, text in ROWS], 3)
    expected = [
        (n, *reference_score(text, counts, count_ngrams([text], 3), 3))
        for n, text in ROWS
    ]
    result_df = score_documents(
        documents(spark, ROWS), block_bytes=300, ngrams_per_partition=7000
    )
    assert_scores(result_df, expected)


def test_multilevel_aggregation_preserves_scores(spark):
    corpus = [(n, generate_text(1000 + n, 60, vocabulary=14)) for n in range(10)]
    counts = count_ngrams([text for _, text in corpus], 2)
    expected = [(n, *reference_score(text, counts, Counter(), 2)) for n, text in ROWS]
    docs_df = documents(spark, ROWS)
    corpus_df = documents(spark, corpus)
    assert_scores(
        score_documents(docs_df, corpus_df, 2, block_bytes=300, fan_in=4), expected
    )


def test_scores_documents_against_separate_corpus(spark):
    corpus = [(n, generate_text(1000 + n, 15, vocabulary=14)) for n in range(10)] + [
        (10, None)
    ]
    counts = count_ngrams([text for _, text in corpus], 2)
    expected = [(n, *reference_score(text, counts, Counter(), 2)) for n, text in ROWS]
    assert_scores(
        score_documents(documents(spark, ROWS), documents(spark, corpus), 2), expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_words(spark, rows):
    assert_scores(
        score_documents(documents(spark, rows)), [(n, 0, 0, 0.0) for n, _ in rows]
    )


def test_scratch_table_row_groups_hold_about_one_block(spark, tmp_path):
    docs_df = documents(
        spark, [(n, generate_text(n, 100, vocabulary=50)) for n in range(60)]
    ).coalesce(1)
    with (
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "1"),
        pytest.MonkeyPatch.context() as patch,
    ):
        patch.setattr("skyledger.sources.scratch._own_folder", lambda _: str(tmp_path))
        assert score_documents(docs_df).count() == 60
    footers = [pq.read_metadata(path) for path in tmp_path.glob("*/*.parquet")]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert (
        max(g.column(i).num_values for g in row_groups for i in range(g.num_columns))
        <= 300
    )
