"""Words and word shingles of whole texts, as 64-bit hashes in numpy arrays.

Words are the runs of bytes between ASCII white space (space and 0x09-0x0D)
after lower-casing A-Z; other letters keep their case.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


# Characters whose words are held as Python objects at one time; they take some twenty times the room of the text.
HELD_CHARS = 2_000_000


def runs(texts: Sequence[str | None]) -> Iterator[Sequence[str | None]]:
    """The texts in runs of up to about ``HELD_CHARS`` characters, each of at least one text."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= HELD_CHARS:
            yield texts[start : i + 1]
            start, held = i + 1, 0
    if start < len(texts):
        yield texts[start:]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    v = (values ^ (values >> np.uint64(30))) * _MIX_1
    v = (v ^ (v >> np.uint64(27))) * _MIX_2
    return v ^ (v >> np.uint64(31))


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts in a row, and where each text's words begin (one more entry ends the last)."""
    words: list[bytes] = []
    starts = np.zeros(len(texts) + 1, dtype=np.int64)
    for i, text in enumerate(texts):
        if text:
            words += text.encode("utf-8", "surrogatepass").lower().split()
        starts[i + 1] = len(words)
    column = np.empty(len(words), dtype=object)
    column[:] = words
    return pd.util.hash_array(column, categorize=True), starts


def shingle_sets(texts: Sequence[str | None], size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``size``-word shingles.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words, or a null one, has the empty set.
    """
    return [own for run in runs(texts) for own in _sets(run, size)]


def _sets(texts: Sequence[str | None], size: int) -> list[np.ndarray]:
    words, starts = word_hashes(texts)
    run = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for k in range(size):
        run = mix(run * _STEP + words[k : k + len(run)])
    out = []
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        if b - a >= size:
            out.append(np.unique(run[a : b - size + 1]))
        else:
            short = np.zeros(min(1, b - a), dtype=np.uint64)
            for w in words[a:b]:
                short = mix(short * _STEP + w + np.uint64(b - a))
            out.append(short)
    return out
