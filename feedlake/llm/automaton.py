"""A generalised suffix automaton that indexes all substrings of multiple token sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Suffix automaton built online (Blumer et al., 1985), restarting at the root per sequence."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        prefixes = []
        for seq_idx, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, (seq_idx, end)))
        self._ends: list[set[tuple[int, int]]] = [set() for _ in self._moves]
        for state, end_position in prefixes:
            while state > 0:
                self._ends[state].add(end_position)
                state = self._link[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the length and state of the longest indexed substring ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._link[state]
                length = self._longest[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield length, state

    def occurrences(
        self, length: int, state: int, min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Find every position where at least the last ``min_length`` tokens of a match occur.

        Yields the sequence index, the exclusive end position and the match length.
        """
        seen: set[tuple[int, int]] = set()
        while length >= min_length:
            yield from (
                (seq_idx, end, length) for seq_idx, end in self._ends[state] - seen
            )
            seen, state = self._ends[state], self._link[state]
            length = self._longest[state]

    def _extend(self, last: int, token: int) -> int:
        if token in self._moves[last]:
            return self._follow(last, token)
        new_state = self._add(self._longest[last] + 1, 0, {})
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._follow(last, token)
        return new_state

    def _follow(self, state: int, token: int) -> int:
        """Return the transition's target state, cloned if it also represents longer substrings."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add(
            self._longest[state] + 1, self._link[target], dict(self._moves[target])
        )
        while state >= 0 and self._moves[state][token] == target:
            self._moves[state][token] = clone
            state = self._link[state]
        self._link[target] = clone
        return clone

    def _add(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._longest.append(max_length)
        self._link.append(suffix_link)
        self._moves.append(transitions)
        return len(self._moves) - 1
