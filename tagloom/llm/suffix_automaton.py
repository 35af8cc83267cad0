"""Find the maximal common substrings of two texts in linear time, even for highly repetitive input."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


class SuffixAutomaton:
    """Automaton that accepts every substring of `symbols` (Blumer et al., 1985).

    Each state represents the substrings that have the same set of end positions.
    """

    def __init__(self, symbols: Sequence[int]):
        transitions = [{}]
        links = [-1]
        lengths = [0]
        first_ends = [0]
        last = 0

        def add_state(
            state_transitions: dict[int, int], link: int, length: int, first_end: int
        ) -> int:
            transitions.append(state_transitions)
            links.append(link)
            lengths.append(length)
            first_ends.append(first_end)
            return len(transitions) - 1

        for end, symbol in enumerate(symbols, 1):
            state, last = last, add_state({}, 0, end, end)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = links[state]
            if state < 0:
                continue
            target = links[last] = transitions[state][symbol]
            if lengths[target] > lengths[state] + 1:
                clone = add_state(
                    dict(transitions[target]),
                    links[target],
                    lengths[state] + 1,
                    first_ends[target],
                )
                while state >= 0 and transitions[state][symbol] == target:
                    transitions[state][symbol] = clone
                    state = links[state]
                links[target] = links[last] = clone
        self._moves = transitions
        self._links = links
        self._lengths = lengths
        self._first_ends = first_ends

    def maximal_matches(self, text: Sequence[int]) -> Iterator[tuple[int, int, int]]:
        """Yield (start in `text`, length, first start in `symbols`) for each match not contained in a longer one."""
        state = length = 0
        for position, symbol in enumerate([*text, None]):
            if length and symbol not in self._moves[state]:
                yield position - length, length, self._first_ends[state] - length
            while state and symbol not in self._moves[state]:
                state = self._links[state]
                length = self._lengths[state]
            if symbol in self._moves[state]:
                state = self._moves[state][symbol]
                length = length + 1
