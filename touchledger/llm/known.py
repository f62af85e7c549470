"""Ids of words that were encoded before, so that a task encodes each distinct word once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain, compress, repeat

import numpy as np


def take_ids(ids: np.ndarray, sizes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the words at ``places`` in a row, and how many each has, from those of some words in a row."""
    taken = sizes[places]
    shift = (np.cumsum(sizes) - sizes)[places] - (np.cumsum(taken) - taken)
    return ids[np.repeat(shift, taken) + np.arange(taken.sum())], taken


class KnownWords:
    """The ids of distinct words in one array, with each word's place in it.

    ``encode`` gives all ids of some words in a row, and how many each has.
    Once there are more than ``most`` words, all are forgotten.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int):
        self._encode, self._most = encode, most
        self._forget()

    def _forget(self) -> None:
        self._place: dict[str, int] = {}
        self._ids, self._sizes = np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)

    def places(self, words: Sequence[str]) -> np.ndarray:
        """The place of each word, for :meth:`ids_at` before the next call; new words are encoded."""
        if len(self._place) > self._most:
            self._forget()
        place = self._place
        found = np.fromiter(map(place.get, words, repeat(-1)), np.int64, len(words))
        missing = found < 0
        if missing.any():
            unknown = list(compress(words, missing.tolist()))
            new = list(dict.fromkeys(unknown))
            ids, sizes = self._encode(new)
            place.update(zip(new, range(len(place), len(place) + len(new)), strict=True))
            self._ids, self._sizes = np.concatenate([self._ids, ids]), np.concatenate([self._sizes, sizes])
            found[missing] = np.fromiter(map(place.__getitem__, unknown), np.int64, len(unknown))
        return found

    def ids_at(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words at ``places`` in a row, and how many each has."""
        return take_ids(self._ids, self._sizes, places)

    def encode(self, lists: Sequence[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words of some lists in a row, and where each list's ids end."""
        ids, sizes = self.ids_at(self.places(list(chain.from_iterable(lists))))
        return ids, np.append(0, np.cumsum(sizes))[np.cumsum([len(words) for words in lists])]
