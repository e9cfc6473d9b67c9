"""Detect licence notices in documents, tolerating word substitutions, insertions and deletions.

All templates are indexed in one suffix automaton. Streaming a document through it gives the longest
match ending at each word. Sufficiently long matches that appear in the same order in the document
and a template are chained, and a chain that meets the coverage threshold identifies the licence.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyledger.llm.arrays import map_texts, to_struct_array
from skyledger.llm.licence_texts import NOTICES, PHRASES
from skyledger.llm.suffix_automaton import SuffixAutomaton
from skyledger.llm.words import TokenizedTexts

MIN_MATCH = 3
MAX_GAP = 12
MIN_COVERAGE = 0.75

_SPAN_SCHEMA = (
    "struct<first_word: bigint, end_word: bigint, label: string, coverage: double>"
)
_SPAN_FIELDS = {
    "first_word": pa.int64(),
    "end_word": pa.int64(),
    "label": pa.string(),
    "coverage": pa.float64(),
}


class Match(NamedTuple):
    """An exact match between a document and a template, with its starting word offset in each."""

    in_doc: int
    in_wording: int
    length: int


class Span(NamedTuple):
    """A half-open word range in a document, with the matched template's label and coverage."""

    first_word: int
    end_word: int
    label: str
    coverage: float


def scan_licences(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
    min_match: int = MIN_MATCH,
    max_gap: int = MAX_GAP,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the spans matching ``phrases`` and ``notices`` per row.

    Phrases must match word for word. A notice is reported where matches of at least ``min_match``
    words, at most ``max_gap`` apart, cover at least ``min_coverage`` of its template. Overlapping
    notices are ranked by descending coverage, span length and template length, then by position
    and label. Selected spans can be replaced by a match of a longer template with the same label,
    so the span of an edited licence is not truncated to its opening sentence.
    Null and empty texts have no words and no spans. Duplicate rows are preserved.
    """
    scanner = _Scanner(phrases, notices, min_match, max_gap, min_coverage)
    scan_result = map_texts(
        scanner.scan,
        f"n_words bigint, phrases array<{_SPAN_SCHEMA}>, notices array<{_SPAN_SCHEMA}>",
    )
    return docs.select("doc_id", scan_result.alias("found")).select("doc_id", "found.*")


def summarize_licences(scanned_df: DataFrame) -> DataFrame:
    """Summarize the phrase offsets, labels and maximum coverage of each scanned document."""

    def build_labels_expr(spans_expr: str) -> str:
        return f"array_join(array_sort(array_distinct(({spans_expr}).label)), ',')"

    return scanned_df.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.first_word) AS first_word",
        "array_max(phrases.first_word) AS last_word",
        f"{build_labels_expr('phrases')} AS base_labels",
        f"{build_labels_expr('phrases || notices')} AS labels",
        "coalesce(array_max((phrases || notices).coverage), 0D) AS score",
    )


class _Scanner:
    """Finds licence spans using a suffix automaton of all templates, with phrases indexed first."""

    def __init__(
        self,
        phrases: Mapping[str, str],
        notices: Mapping[str, str],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        words = TokenizedTexts(pa.array([*phrases, *notices], pa.string()))
        encoded = words.strings().dictionary_encode()
        tokens = np.split(encoded.indices.to_numpy(), words.offsets[1:-1])
        self.automaton = SuffixAutomaton([sequence.tolist() for sequence in tokens])
        self.vocabulary = encoded.dictionary
        self.lengths = words.counts.tolist()
        self.labels = [*phrases.values(), *notices.values()]
        self.n_phrases = len(phrases)
        self.min_match = min_match
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        self.shortest = max(min([min_match, *self.lengths]), 1)

    def scan(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        phrases = [[] for _ in range(len(texts))]
        notices = [[] for _ in range(len(texts))]
        for (row, tmpl_id), matches in self._matches(words).items():
            if tmpl_id < self.n_phrases:
                phrases[row] += self._whole(tmpl_id, matches)
            else:
                notices[row] += [
                    (s, self.lengths[tmpl_id]) for s in self._chains(tmpl_id, matches)
                ]
        dtype = pa.list_(pa.struct(_SPAN_FIELDS))
        return to_struct_array(
            n_words=words.counts,
            phrases=pa.array([sorted(spans) for spans in phrases], dtype),
            notices=pa.array(
                [_select_non_overlapping_spans(spans) for spans in notices], dtype
            ),
        )

    def _matches(self, words: TokenizedTexts) -> dict[tuple[int, int], list[Match]]:
        """Return the maximal exact matches for each (row, template ID) pair."""
        lengths = defaultdict(dict)
        for row, offset, tokens in self._known_runs(words):
            statistics = self.automaton.matching_statistics(tokens)
            for end, (state, max_length) in enumerate(statistics, offset + 1):
                if max_length >= self.shortest:
                    occurrences = self.automaton.occurrences(
                        state, max_length, self.shortest
                    )
                    for (tmpl_id, tmpl_end), length in occurrences.items():
                        if length >= min(self.min_match, self.lengths[tmpl_id]):
                            lengths[row, tmpl_id][
                                end - length, tmpl_end - length
                            ] = length
        return {
            pair: sorted(
                Match(*starts, length) for starts, length in match_lengths.items()
            )
            for pair, match_lengths in lengths.items()
        }

    def _known_runs(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (row, offset, tokens) per in-vocabulary run; unknown words reset the automaton."""
        tokens = pc.index_in(words.strings(), self.vocabulary).fill_null(-1).to_numpy()
        known_indices = np.flatnonzero(tokens >= 0)
        rows = words.rows[known_indices]
        bounds = np.flatnonzero(
            np.diff(known_indices + rows, prepend=-2, append=-2) != 1
        )
        is_long_enough = np.diff(bounds) >= self.shortest
        starts = bounds[:-1][is_long_enough]
        stops = bounds[1:][is_long_enough]
        offsets = known_indices[starts] - words.offsets[rows[starts]]
        known_tokens = tokens[known_indices].tolist()
        for row, offset, start, stop in np.c_[
            rows[starts], offsets, starts, stops
        ].tolist():
            yield row, offset, known_tokens[start:stop]

    def _whole(self, tmpl_id: int, matches: list[Match]) -> list[Span]:
        label = self.labels[tmpl_id]
        length = self.lengths[tmpl_id]
        starts = [match.in_doc for match in matches if match.length == length]
        return [Span(start, start + length, label, 1.0) for start in starts]

    def _chains(self, tmpl_id: int, matches: list[Match]) -> Iterator[Span]:
        """Yield the span of the best chain ending at each match, if it meets ``min_coverage``."""
        n_words = self.lengths[tmpl_id]
        chains: list[tuple[Match, int, int]] = []
        for match in matches:
            chains = [
                c
                for c in chains
                if match.in_doc - c[0].in_doc - c[0].length <= self.max_gap
            ]
            best = (match.length, match.in_doc)
            for prev, n_matched, first_word in chains:
                doc_gap = match.in_doc - prev.in_doc - prev.length
                tmpl_gap = match.in_wording - prev.in_wording - prev.length
                n_added = match.length + min(doc_gap, tmpl_gap, 0)
                if n_added > 0 and tmpl_gap <= self.max_gap:
                    best = max(best, (n_matched + n_added, first_word))
            chains.append((match, *best))
            if (coverage := best[0] / n_words) >= self.min_coverage:
                yield Span(
                    best[1], match.in_doc + match.length, self.labels[tmpl_id], coverage
                )


def _select_non_overlapping_spans(candidates: list[tuple[Span, int]]) -> list[Span]:
    """Greedily select the top-ranked non-overlapping spans and return them in document order.

    Candidates are (span, template length) pairs. A second pass replaces selected spans with an
    overlapping span from a longer template, if all share its label and it matches more words than
    they do combined.
    """
    sizes = dict(sorted(candidates))
    n_matched = {span: round(span.coverage * size) for span, size in sizes.items()}
    ranked = sorted(
        sizes, key=lambda s: (-s.coverage, s.first_word - s.end_word, -sizes[s], s)
    )
    span_by_position: dict[int, Span] = {}
    for span in ranked:
        if span_by_position.keys().isdisjoint(
            positions := range(span.first_word, span.end_word)
        ):
            span_by_position.update(dict.fromkeys(positions, span))
    selected = set(span_by_position.values())
    for span in sorted(ranked, key=lambda s: -n_matched[s]):
        positions = range(span.first_word, span.end_word)
        overlapping = selected.intersection(map(span_by_position.get, positions))
        can_replace = all(
            s.label == span.label and sizes[s] < sizes[span] for s in overlapping
        )
        if (
            overlapping
            and can_replace
            and n_matched[span] > sum(n_matched[s] for s in overlapping)
        ):
            selected -= overlapping
            selected.add(span)
            span_by_position.update(dict.fromkeys(positions, span))
    return sorted(selected)
