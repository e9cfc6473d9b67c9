"""A generalised suffix automaton that accepts every substring of a set of token sequences."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """A suffix automaton built online (Blumer et al., 1985). State 0 is the empty string.

    Each state represents substrings with the same end positions. ``longest`` is the length of its
    longest substring, ``link`` is its suffix link, and ``ends`` lists its end positions as
    (sequence index, exclusive end offset).
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.link]
        for sequence_index, sequence in enumerate(sequences):
            for state, length in self.matching_statistics(sequence):
                while state:
                    self.ends[state].append((sequence_index, length))
                    state = self.link[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each token."""
        transitions = self.moves
        link = self.link
        longest = self.longest
        state = length = 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = link[state]
                length = longest[state]
            state = transitions[state].get(token, 0)
            length = length + 1 if state else 0
            yield state, length

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Map each end position to its longest matching suffix length, if at least ``min_length``."""
        match_lengths: dict[tuple[int, int], int] = {}
        while state and (length := min(length, self.longest[state])) >= min_length:
            for end_position in self.ends[state]:
                match_lengths.setdefault(end_position, length)
            state = self.link[state]
        return match_lengths

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._exact_successor(last, token)
        new_state = self._add_state({}, 0, self.longest[last] + 1)
        while last >= 0 and token not in self.moves[last]:
            self.moves[last][token] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._exact_successor(last, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the successor on ``token`` of length ``longest[state] + 1``, cloning if needed."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            {**self.moves[target]}, self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add_state(self, transitions: dict[int, int], link: int, longest: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.link) - 1
