"""A generalised suffix automaton that recognises every substring of a set of token sequences."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator

ROOT = 0
NO_STATE = -1


class SuffixAutomaton:
    """A suffix automaton over multiple token sequences (Blumer et al., 1985 and 1987).

    Construction takes linear time and creates at most two states per token.

    Each state represents the substrings that share the same set of end positions, which are
    suffixes of one another. The longest has ``longest[state]`` tokens, and the suffix link
    ``link[state]`` points to the state of the next shorter suffix outside this set.
    """

    def __init__(self, sequences: Iterable[Iterable[Hashable]]):
        self.moves: list[dict[Hashable, int]] = [{}]
        self.link = [NO_STATE]
        self.longest = [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

    def _add_state(
        self, max_length: int, link: int, transitions: dict[Hashable, int]
    ) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _extend(self, last: int, token: Hashable) -> int:
        if token in self.moves[last]:
            return self._exact_successor(last, token)
        new_state = self._add_state(self.longest[last] + 1, ROOT, {})
        while last != NO_STATE and token not in self.moves[last]:
            self.moves[last][token] = new_state
            last = self.link[last]
        if last != NO_STATE:
            self.link[new_state] = self._exact_successor(last, token)
        return new_state

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` followed by ``token``.

        Clones the transition's target state if necessary.
        """
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            self.longest[state] + 1, self.link[target], {**self.moves[target]}
        )
        self.link[target] = clone
        while state != NO_STATE and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def matches(self, tokens: Iterable[Hashable]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each token."""
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        state, length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def window_states(self, sequence: Iterable[Hashable], width: int) -> Iterator[int]:
        """Yield the state for each sliding window of ``width`` tokens.

        ``sequence`` must be one of the sequences the automaton was built from.
        """
        state = ROOT
        for count, token in enumerate(sequence, 1):
            state = self.moves[state][token]
            if count >= width:
                while self.longest[self.link[state]] >= width:
                    state = self.link[state]
                yield state
