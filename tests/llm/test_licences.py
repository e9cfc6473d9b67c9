from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import licence_bodies as bodies
from skyledger.llm.licence_texts import PHRASES
from skyledger.llm.licences import scan_licences, summarize_licences
from skyledger.llm.queries import read_table
from skyledger.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    collect_rows,
    words_of,
)

TOKENS = st.lists(st.integers(0, 2), max_size=12)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TOKENS, max_size=4), TOKENS)
def test_matching_statistics_and_occurrences_match_brute_force(sequences, tokens):
    automaton = SuffixAutomaton(sequences)
    for position, (state, length) in enumerate(
        automaton.matching_statistics(tokens), 1
    ):
        expected = {
            (sequence_id, end): n
            for sequence_id, sequence in enumerate(sequences)
            for end in range(1, len(sequence) + 1)
            for n in range(1, min(end, position) + 1)
            if sequence[end - n : end] == tokens[position - n : position]
        }
        assert length == max(expected.values(), default=0)
        assert automaton.occurrences(state, length, 1) == expected


def test_phrases_match_brute_force(spark, data_root):
    sample_df = read_table(spark, str(data_root / "sf0.01"), "documents")
    texts = [
        "CC-BY cc cc by",
        "all rights",
        "reserved cc",
        "by ccé by; General\nPUBLIC (license)",
    ]
    rows = (
        collect_rows(sample_df, "doc_id", "text")
        + make_edge_case_documents(-100)
        + [*enumerate(texts, -10)]
    )
    rows.append((-1, generate_text(0, 70_000) + " All rights reserved."))
    expected = []
    for doc_id, text in rows:
        words = words_of(text)
        matches = {
            start: PHRASES[phrase]
            for start in range(len(words))
            for phrase in {" ".join(words[start : start + n]) for n in (2, 3)}
            & PHRASES.keys()
        }
        offset_bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted({*matches.values()}))
        expected.append((doc_id, len(words), len(matches), *offset_bounds, labels))
    summary_df = summarize_licences(scan_licences(documents(spark, rows)))
    assert collect_rows(summary_df.drop("labels", "score")) == sort_rows(expected)


def test_notice_matching_tolerates_edits_and_prefers_highest_coverage(spark):
    # These notices are altered on purpose.
    edited = (
        "x y Redistribution and use in source and compiled forms, with or without any kind of"
        " modification, are permitted provided that the following conditions are met: z"
    )
    fragmented = edited.replace("any kind of", generate_text(0, 40))
    texts = [
        edited,
        fragmented,
        "GNU General Public License, version 3",
        "CC BY-NC-SA",
        "the mit",
    ]
    scanned_df = scan_licences(documents(spark, [*enumerate(texts)]))
    assert scanned_df.filter("doc_id = 0").first().notices == [(2, 26, "bsd", 20 / 21)]
    assert collect_rows(
        summarize_licences(scanned_df), "doc_id", "labels", "score"
    ) == [
        (0, "bsd", 20 / 21),
        (1, "", 0.0),
        (2, "gpl,gpl-3.0", 1.0),
        (3, "cc-by,cc-by-nc-sa", 1.0),
        (4, "", 0.0),
    ]


def collect_notices(spark, texts):
    scanned_df = scan_licences(documents(spark, [*enumerate(texts)]))
    return [row.notices for row in scanned_df.orderBy("doc_id").collect()]


def test_licence_bodies_are_labelled_with_full_spans(spark):
    bsd = bodies.BSD_TWO_CLAUSES + bodies.BSD_THIRD_CLAUSE + bodies.BSD_DISCLAIMER
    # The truncated and edited licences are synthetic test data.
    labels = {
        bodies.APACHE_TERMS: "apache-2.0",
        bodies.MIT_TERMS: "mit",
        bodies.MIT_GRANT + bodies.MIT_TERMS.replace("AUTHORS", "MAKERS"): "mit",
        bsd: "bsd",
        bsd[bsd.index("1.") :]: "bsd",
        bodies.ISC: "isc",
        bodies.MPL_HEADER: "mpl-2.0",
    }
    actual = [[span[:3] for span in spans] for spans in collect_notices(spark, labels)]
    assert actual == [
        [(0, len(words_of(text)), label)] for text, label in labels.items()
    ]


def test_distinguishes_similar_licences(spark):
    labels = {
        bodies.APACHE_TERMS: "apache-2.0",
        bodies.BSD_TWO_CLAUSES + bodies.BSD_DISCLAIMER: "bsd",
        bodies.UNLICENSE: "unlicense",
        bodies.GPL_2_HEADER: "gpl-2.0",
        bodies.GPL_3_HEADER: "gpl-3.0",
        bodies.LGPL_2_1_HEADER: "lgpl",
        bodies.GPL_3_HEADER.replace("GNU", "GNU Lesser"): "lgpl",
        bodies.GPL_3_HEADER.replace("GNU", "GNU Affero"): "agpl",
    }
    expected = [
        [(0, len(words_of(text)), label, 1.0)] for text, label in labels.items()
    ]
    assert collect_notices(spark, labels) == expected


def test_handles_empty_input(spark):
    assert summarize_licences(scan_licences(documents(spark, []))).isEmpty()
