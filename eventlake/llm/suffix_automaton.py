"""A generalised suffix automaton over word ids (Blumer et al., 1987)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Recognises every substring of the given items in amortised constant time per word.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. A state
    represents at most one string of each length, so a (state, length) pair identifies a window.
    """

    def __init__(self, items: Sequence[Sequence[int]], window: int):
        self._moves: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for item in items:
            state = _ROOT
            for word in item:
                state = self._extend(state, word)
        self.shortest_window = min([window, *(len(item) for item in items if item)])
        self._window = window
        self._index_windows(items)

    def longest_matches(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest item substring ending at each word."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        state = length = 0
        for word in words:
            while state != _ROOT and word not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if word in transitions[state]:
                state = transitions[state][word]
                length = length + 1
            yield state, length

    def windows_ending(self, state: int, length: int) -> list[tuple[int, int]]:
        """Return the windows that are suffixes of a match as ``items_of`` keys, longest first."""
        windows = [(self._full[state], self._window)] if length >= self._window else []
        state = self._short[state]
        while state != _ROOT:
            if self._longest[state] <= length:
                windows.append((state, self._longest[state]))
            state = self._short[self._link[state]]
        return windows

    def _extend(self, last_state: int, word: int) -> int:
        if word in self._moves[last_state]:
            return self._solid_target(last_state, word)
        new_state = self._add_state({}, _ROOT, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._solid_target(state, word)
        return new_state

    def _solid_target(self, state: int, word: int) -> int:
        """Return the state whose longest string is that of ``state`` followed by ``word``.

        Clones the transition's target state if needed.
        """
        target = self._moves[state][word]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._link[target], length)
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._link) - 1

    def _index_windows(self, items: Sequence[Sequence[int]]) -> None:
        """Index items by window and record each state's nearest full-window and short-item suffix."""
        num_states = len(self._link)
        states_by_length = sorted(range(1, num_states), key=self._longest.__getitem__)
        self._full, self._short = [_ROOT] * num_states, [_ROOT] * num_states
        for state in states_by_length:
            if self._longest[state] >= self._window:
                self._full[state] = self._full[self._link[state]] or state

        self.items_of: dict[tuple[int, int], list[int]] = defaultdict(list)
        for item_index, item in enumerate(items):
            for state, length in self.longest_matches(item):
                if length >= self._window:
                    self.items_of[self._full[state], self._window].append(item_index)
                elif length == len(item):
                    self.items_of[state, length].append(item_index)
                    self._short[state] = state
        for state in states_by_length:
            self._short[state] = self._short[state] or self._short[self._link[state]]
