"""Finds the words of a lexicon in text, misspelled ones included.

All entries share a trie, and the trie is crossed with the Levenshtein
automata of its entries: a state is the set of trie nodes that the letters
read so far lead to, each with the fewest edits needed.  States are worked out
when a word first needs them and kept, so almost every letter costs one
look-up, and most words end in the empty state after a few letters.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

# States and words that are remembered; beyond that, they are forgotten and worked out again.
REMEMBERED = 200_000

State = frozenset[tuple[int, int]]


class Match(NamedTuple):
    entry: int
    edits: int


def edits_allowed(letters: int) -> int:
    """Letters that may be missing, added or changed in a word of this length."""
    return 0 if letters < 5 else 1 if letters < 9 else 2


class Spellings:
    """Matches words with ``entries``, each a whole word or, ending in ``*``, the beginning of one."""

    def __init__(self, entries: Sequence[str]):
        self._children: list[dict[str, int]] = [{}]
        self._allowed, self._open, self._entry = [0], [False], [-1]
        for number, entry in enumerate(entries):
            text = entry.removesuffix("*")
            allowed = edits_allowed(len(text))
            node = 0
            self._allowed[0] = max(self._allowed[0], allowed)
            for letter in text:
                node = self._children[node].setdefault(letter, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._allowed.append(0)
                    self._open.append(False)
                    self._entry.append(-1)
                self._allowed[node] = max(self._allowed[node], allowed)
            self._entry[node] = number
            self._open[node] |= text != entry
        self._budget = [edits_allowed(len(e.removesuffix("*"))) for e in entries]
        self._start = self._close({0: 0})
        self._forget()

    def _forget(self) -> None:
        self._steps: dict[State, dict[str, State]] = {}
        self._known: dict[str, Match | None] = {}

    def _close(self, reached: dict[int, int]) -> State:
        """Add what is reached by leaving out letters of an entry."""
        todo = list(reached.items())
        for node, edits in todo:
            if edits == reached[node] < self._allowed[node]:
                for child in self._children[node].values():
                    if edits < min(self._allowed[child], reached.get(child, 99) - 1):
                        reached[child] = edits + 1
                        todo.append((child, edits + 1))
        return frozenset(reached.items())

    def _step(self, state: State, letter: str) -> State:
        reached: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self._allowed[node] and edits < reached.get(node, 99):
                reached[node] = edits

        for node, edits in state:
            # The rest of a word doesn't matter once its beginning is found.
            reach(node, edits if self._open[node] and edits <= self._budget[self._entry[node]] else edits + 1)
            for other, child in self._children[node].items():
                reach(child, edits + (other != letter))
        return self._close(reached)

    def find(self, word: str) -> Match | None:
        """The entry nearest to the word: fewest edits, then first in order; None if none is near enough."""
        if word in self._known:
            return self._known[word]
        if len(self._known) + len(self._steps) > REMEMBERED:
            self._forget()
        state = self._start
        for letter in word:
            steps = self._steps.setdefault(state, {})
            if letter not in steps:
                steps[letter] = self._step(state, letter)
            state = steps[letter]
            if not state:
                break
        near = ((edits, self._entry[node]) for node, edits in state if self._entry[node] >= 0 and edits <= self._budget[self._entry[node]])
        edits, entry = min(near, default=(0, -1))
        self._known[word] = found = Match(entry, edits) if entry >= 0 else None
        return found
