"""A suffix automaton over sequences of symbols."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence


class SuffixAutomaton:
    """Recognises every run of consecutive symbols of the sequences added so far.

    A state stands for the runs that end at the same places. ``_longest`` is the length of
    the longest of them, and ``_shorter`` the state of its longest suffix that also ends
    elsewhere. Memory grows with the number of symbols added.
    """

    def __init__(self) -> None:
        self._next: list[dict[Hashable, int]] = [{}]
        self._longest = [0]
        self._shorter = [-1]

    def add(self, sequence: Iterable[Hashable]) -> None:
        """Make every run of ``sequence`` known."""
        state = 0
        for symbol in sequence:
            state = self._append(state, symbol)

    def matching_statistics(self, sequence: Sequence[Hashable]) -> list[int]:
        """For every place, the length of the longest known run that ends there."""
        steps, longest, shorter = self._next, self._longest, self._shorter
        state = length = 0
        out = []
        for symbol in sequence:
            while state and symbol not in steps[state]:
                state = shorter[state]
                length = longest[state]
            if symbol in steps[state]:
                state = steps[state][symbol]
                length += 1
            out.append(length)
        return out

    def _append(self, end: int, symbol: Hashable) -> int:
        """The state of the run at ``end`` followed by ``symbol``, made if it is missing."""
        if symbol in self._next[end]:
            return self._exactly(end, symbol)
        new = self._state({}, self._longest[end] + 1, 0)
        while end >= 0 and symbol not in self._next[end]:
            self._next[end][symbol] = new
            end = self._shorter[end]
        if end >= 0:
            self._shorter[new] = self._exactly(end, symbol)
        return new

    def _exactly(self, start: int, symbol: Hashable) -> int:
        """The state behind ``symbol``, split off if it also stands for longer runs."""
        target = self._next[start][symbol]
        length = self._longest[start] + 1
        if self._longest[target] == length:
            return target
        part = self._state(dict(self._next[target]), length, self._shorter[target])
        self._shorter[target] = part
        while start >= 0 and self._next[start].get(symbol) == target:
            self._next[start][symbol] = part
            start = self._shorter[start]
        return part

    def _state(self, steps: dict[Hashable, int], longest: int, shorter: int) -> int:
        self._next.append(steps)
        self._longest.append(longest)
        self._shorter.append(shorter)
        return len(self._next) - 1
