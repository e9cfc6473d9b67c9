"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from bisect import bisect_left
from typing import NamedTuple

import numpy as np

from skyledger.llm.words import HASH_BASE, mix64

_BASE_INVERSE = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))


class Tile(NamedTuple):
    """A matching token span, given by its start offsets in the pattern and text and its length."""

    in_pattern: int
    in_text: int
    length: int


class _TokenSequence:
    """A token sequence with a marked-token mask and prefix sums for O(1) window hashing."""

    def __init__(self, tokens: np.ndarray):
        self.tokens, self.marked = tokens, tokens < 0
        terms = (
            mix64(tokens.astype(np.uint64) + 1)
            * np.full(len(tokens), _BASE_INVERSE).cumprod()
        )
        self._sums = np.r_[np.uint64(0), terms.cumsum()]
        self._powers = np.full(len(tokens), HASH_BASE).cumprod()

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and hash of each window of unmarked tokens."""
        marked_counts = np.concatenate([[0], self.marked.cumsum()])
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._powers[starts],
        )


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest unmarked common substring of at least ``min_match`` tokens.

    Ties are broken by the earliest position in the pattern, then in the text.
    Tokens are integers, and negative tokens never match.
    """
    pattern_seq = _TokenSequence(pattern)
    text_seq = _TokenSequence(text)

    def has_no_match(length: int) -> bool:
        return set(pattern_seq.windows(length)[1].tolist()).isdisjoint(
            text_seq.windows(length)[1].tolist()
        )

    tiles = []
    lengths = range(min_match, min(len(pattern), len(text)) + 1)
    while n_feasible := bisect_left(lengths, True, key=has_no_match):
        tiles += _mark_matches(pattern_seq, text_seq, lengths[n_feasible - 1])
        lengths = lengths[: n_feasible - 1]
    return tiles


def _mark_matches(
    pattern_seq: _TokenSequence, text_seq: _TokenSequence, length: int
) -> list[Tile]:
    """Verify hash matches token by token, then mark and return those that are still unmarked."""
    tiles = []
    text_starts, text_hashes = text_seq.windows(length)
    for pattern_start, window_hash in zip(*pattern_seq.windows(length)):
        pattern_span = slice(pattern_start, pattern_start + length)
        for text_start in (
            ()
            if pattern_seq.marked[pattern_span].any()
            else text_starts[text_hashes == window_hash]
        ):
            text_span = slice(text_start, text_start + length)
            if not text_seq.marked[text_span].any() and np.array_equal(
                pattern_seq.tokens[pattern_span], text_seq.tokens[text_span]
            ):
                pattern_seq.marked[pattern_span] = text_seq.marked[text_span] = True
                tiles.append(Tile(int(pattern_start), int(text_start), length))
                break
    return tiles
