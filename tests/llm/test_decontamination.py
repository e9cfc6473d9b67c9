import unicodedata

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import decontamination
from skyledger.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from skyledger.llm.queries import benchmark_leaks, read_table
from skyledger.llm.tiling import greedy_string_tiling
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    collect_rows,
    table,
    words_of,
)

BENCHMARK_WORDS = [f"q{n}" for n in range(24)]
BENCHMARK_ITEMS = [
    (1, " ".join(BENCHMARK_WORDS)),
    (1, " ".join(BENCHMARK_WORDS)),
    (2, None),
    (3, "One"),
    (4, " ".join(BENCHMARK_WORDS[:12])),
]
DOCS = [
    (0, f"{generate_text(0, 70_000)} {', '.join(BENCHMARK_WORDS).upper()}"),
    (
        1,
        " ".join(
            [
                *BENCHMARK_WORDS[18:],
                "and",
                *BENCHMARK_WORDS[12:18],
                *BENCHMARK_WORDS[:5],
                generate_text(1, 50),
            ]
        ),
    ),
    (2, " ".join(BENCHMARK_WORDS[12:])),
    (3, " ".join(BENCHMARK_WORDS[13:] * 3)),
    (4, " ".join(reversed(BENCHMARK_WORDS))),
    *make_edge_case_documents(100),
]


def reference_tiles(pattern, text, min_match):
    pattern = list(pattern)
    text = list(text)
    tiles = []
    for length in range(len(pattern), min_match - 1, -1):
        for i in range(len(pattern) - length + 1):
            for j in range(len(text) - length + 1):
                if None not in pattern[i : i + length] == text[j : j + length]:
                    pattern[i : i + length] = text[j : j + length] = [None] * length
                    tiles.append((i, j, length))
    return tiles


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string(), doc_id=pa.string())


@settings(deadline=None, database=None, max_examples=300)
@given(*[st.lists(st.integers(0, 2), max_size=25)] * 2, st.integers(1, 4))
def test_tiles_match_brute_force(pattern, text, min_match):
    tiles = greedy_string_tiling(np.array(pattern, int), np.array(text, int), min_match)
    assert tiles == reference_tiles(pattern, text, min_match)


@pytest.mark.parametrize(
    ("limit", "value"), [("MAX_FILTER_CELLS", 1), ("STOCK_PHRASE_ITEMS", 2)]
)
def test_leaks_match_brute_force_regardless_of_pruning_limits(
    spark, monkeypatch, limit, value
):
    monkeypatch.setattr(decontamination, limit, value)
    docs = [(n, generate_text(n, 2 * n, vocabulary=5)) for n in range(40)]
    items = [(n, generate_text(-n, 2 + n, vocabulary=5)) for n in range(1, 12)]
    expected = []
    for doc_id, text in docs:
        for item_id, item in items:
            tiles = sorted(reference_tiles(words_of(item), words_of(text), 3))
            if (
                coverage := sum(tile[2] for tile in tiles) / len(words_of(item))
            ) >= 0.6:
                expected.append((doc_id, item_id, coverage, tiles))
    leaks_df = find_leaks(documents(spark, docs), benchmark(spark, items), 3, 0.6)
    assert sorted(map(tuple, leaks_df.collect())) == expected != []


def test_flags_full_reordered_and_half_matches_but_not_lower_coverage(spark):
    docs_df = documents(spark, [*DOCS, DOCS[2]])
    contaminated = [
        (0, True, 2, 1, 1.0),
        (1, True, 1, 1, 17 / 24),
        *[(2, True, 1, 1, 0.5)] * 2,
    ]
    clean = [(doc_id, False, 0, None, 0.0) for doc_id, _ in DOCS[3:]]
    assert collect_rows(
        flag_contaminated(docs_df, benchmark(spark, BENCHMARK_ITEMS))
    ) == sort_rows(contaminated + clean)
    decontaminated_df = drop_contaminated(docs_df, benchmark(spark, BENCHMARK_ITEMS))
    assert decontaminated_df.columns == docs_df.columns
    assert collect_rows(decontaminated_df, "doc_id", "text") == sort_rows(DOCS[3:])


def test_detects_case_and_unicode_variants_of_accented_item(spark):
    item = "L'été où Jürgen maß la Straße, señor Muñoz déjà rêvait"
    variants = [
        item.upper(),
        unicodedata.normalize("NFD", item),
        item.replace("'", "\N{RIGHT SINGLE QUOTATION MARK}").replace(
            " ", "\N{NO-BREAK SPACE}"
        ),
        "\N{SOFT HYPHEN}".join(item),
    ]
    leaks_df = find_leaks(
        documents(spark, [*enumerate(variants)]), benchmark(spark, [(1, item)])
    )
    assert collect_rows(leaks_df, "doc_id", "coverage") == [
        (n, 1.0) for n in range(len(variants))
    ]


def test_flags_match_eight_gram_overlap_on_sample_data(spark, data_root):
    def extract_eight_grams(text):
        words = words_of((text or "").casefold())
        return zip(*[words[shift:] for shift in range(8)])

    data_dir = str(data_root / "sf0.1")
    items, docs = (
        read_table(spark, data_dir, name).collect()
        for name in ("benchmark", "documents")
    )
    benchmark_ngrams = {
        ngram for item in items for ngram in extract_eight_grams(item.text)
    }
    expected = {
        doc.doc_id
        for doc in docs
        if not benchmark_ngrams.isdisjoint(extract_eight_grams(doc.text))
    }
    flagged_df = benchmark_leaks(spark, data_dir).filter("is_contaminated")
    assert {row.doc_id for row in flagged_df.collect()} == expected != set()


def test_handles_empty_benchmark_or_corpus(spark):
    assert (
        drop_contaminated(documents(spark, DOCS[1:4]), benchmark(spark, [])).count()
        == 3
    )
    assert flag_contaminated(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
    ).isEmpty()
