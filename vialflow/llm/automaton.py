"""Generalised suffix automaton (Blumer et al., 1985) for substring matching across sequences."""

from collections.abc import Hashable, Iterable, Iterator


class SuffixAutomaton:
    """Substring index in which each state represents the substrings with the same end positions.

    These are the suffixes of one string of ``longest[state]`` tokens that are longer than the
    longest string of the suffix link ``link[state]``. State 0, the root, is the empty string.
    """

    def __init__(self, sequences: Iterable[Iterable[Hashable]]):
        self.moves: list[dict] = [{}]
        self.link = [-1]
        self.longest = [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

    def stream(self, tokens: Iterable[Hashable]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each token."""
        transitions, state, length = self.moves, 0, 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = self.link[state]
                length = self.longest[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def shortest_first(self) -> list[int]:
        """Return the non-root states sorted by length, so each comes after its suffix link."""
        return sorted(range(1, len(self.longest)), key=self.longest.__getitem__)

    def _extend(self, state: int, token: Hashable) -> int:
        if token in self.moves[state]:
            return self._exact_target(state, token)
        new_state = self._add_state({}, 0, self.longest[state] + 1)
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, state: int, token: Hashable) -> int:
        """Return a transition's target state, cloning it if needed to split off longer strings."""
        target = self.moves[state][token]
        length = self.longest[state] + 1
        if self.longest[target] == length:
            return target
        clone = self._add_state(dict(self.moves[target]), self.link[target], length)
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add_state(self, transitions: dict, suffix_link: int, max_length: int) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.longest) - 1
