"""Range coding of token ids with mixed predictions from up to two ids before.

A section of ids is cut into blocks.  Tables counted over the section come
first: how often each id occurs, and what follows each of its most frequent
ids.  Every block starts from these tables and an otherwise empty model, so
any block can be read alone.

Three models predict an id: the one that last followed the same two ids in this
block (order 2), the table of what follows the id before (order 1), and the
table of all ids (order 0).  They share out the coder's range.  The first one's
share grows each time its guess is confirmed; the second gets of the rest what
it covers in the section.

Many blocks are coded side by side: each numpy operation takes one id of every
block one step further.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BLOCK = 1024

_DEPTH = 18  # bits of the range that an id's frequency is given in
_SHARES = 10  # bits of the range that the models' shares are given in
_ROW_DEPTH = 12  # bits that a follower's frequency is given in
_ROWS, _RANKS = 256, 1 << _ROW_DEPTH  # tables of followers: one per frequent id and one for all others; ids that can be followers
_RARE = 5  # followers seen less often cost more in the table than they save
_PLACES = 10  # bits of a place in a block's table of order 2
# Share of order 2, in thousandths, after its guess was confirmed 0 to 7 times in a row.
_CONFIRMED = (10, 300, 600, 800, 880, 920, 950, 970)
_U = np.uint64
_WORD = _U(32)
_LOW_WORD = _U(0xFFFFFFFF)


def _frequencies(counts: np.ndarray, depth: int) -> np.ndarray:
    """``counts`` scaled to sum up to ``2**depth``, with at least 1 for each that isn't 0."""
    seen = counts > 0
    if not seen.any():
        return np.zeros_like(counts)
    scaled = np.where(seen, counts * ((1 << depth) - int(seen.sum())) // counts.sum() + 1, 0)
    scaled[np.argmax(scaled)] += (1 << depth) - scaled.sum()
    return scaled


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed numbers below 2**24, all low bytes first."""
    return zlib.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].T.tobytes())


def _unpack(data: bytes) -> np.ndarray:
    low, middle, high = np.frombuffer(zlib.decompress(data), dtype=np.uint8).reshape(3, -1).astype(np.int64)
    return low | middle << 8 | high << 16


@dataclass(frozen=True)
class Tables:
    """Frequencies of a section's ids and of followers per row, and how many thousandths of all ids the rows cover."""

    single: np.ndarray
    follow: np.ndarray
    cover: int

    @staticmethod
    def count(rows: np.ndarray, lengths: np.ndarray, id_bits: int) -> Tables:
        """Tables of the ids in ``rows``, of which the first ``lengths[i]`` of row ``i`` count."""
        if id_bits >= _DEPTH:
            raise ValueError(f"token ids must be below {1 << (_DEPTH - 1)}")
        real = np.arange(rows.shape[1]) < lengths[:, None]
        single = _frequencies(np.bincount(rows[real], minlength=1 << id_bits), _DEPTH)
        rank, row = _places(single)
        pairs = np.bincount(row[rows[:, :-1][real[:, 1:]]] + rank[rows[:, 1:][real[:, 1:]]], minlength=_ROWS * _RANKS).reshape(_ROWS, _RANKS)
        often = np.where(pairs >= np.maximum(_RARE, pairs.sum(axis=1, keepdims=True) >> _ROW_DEPTH + 1), pairs, 0)
        often[:, -1] = 0  # the last rank stands for all ids that can't be followers
        return Tables(single, np.array([_frequencies(o, _ROW_DEPTH) for o in often]), int(1000 * often.sum() // max(1, pairs.sum())))

    def to_bytes(self) -> bytes:
        single, follow = _pack(self.single), _pack(self.follow.ravel())
        return np.array([self.cover, len(single)], dtype="<u4").tobytes() + single + follow

    @staticmethod
    def from_bytes(data: bytes) -> Tables:
        cover, size = np.frombuffer(data[:8], dtype="<u4").tolist()
        return Tables(_unpack(data[8 : 8 + size]), _unpack(data[8 + size :]).reshape(_ROWS, _RANKS), cover)


def _places(single: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id's rank among the followers, and where its row of followers begins."""
    order = np.argsort(-single, kind="stable")
    rank = np.full(len(single), _RANKS - 1, dtype=np.int64)
    rank[order[: _RANKS - 1]] = np.arange(min(len(single), _RANKS - 1))
    return rank, np.where(rank < _ROWS - 1, rank + 1, 0) * _RANKS


def _entry(ids: np.ndarray | int, start: np.ndarray | int, length: np.ndarray | int, order: int) -> np.ndarray | int:
    """An id, its part of a model's range, and the model, in one number."""
    return ids << 42 | start << 24 | length << 5 | (2 - order) << 3


_GUESSED = _entry(0, 0, 1 << _DEPTH, 2)


class _Model:
    """The state of every block's model, one lane per block."""

    def __init__(self, tables: Tables, lanes: int):
        self.tables = tables
        self.rank, self.row = _places(tables.single)
        self.single = _entry(np.arange(len(tables.single)), np.cumsum(tables.single) - tables.single, tables.single, 0)
        by_rank = np.zeros(_RANKS, dtype=np.int64)
        by_rank[self.rank] = np.arange(len(self.rank))
        up = _DEPTH - _ROW_DEPTH
        starts = np.cumsum(tables.follow, axis=1) - tables.follow
        self.follow = np.where(tables.follow > 0, _entry(by_rank, starts << up, tables.follow << up, 1), 0).ravel()
        # Where each model's share begins and how long it is: eight numbers per model, by how often order 2 was confirmed.
        two = np.array(_CONFIRMED) * (1 << _SHARES) // 1000
        one = np.clip(((1 << _SHARES) - two) * tables.cover // 1000, 1, (1 << _SHARES) - two - 1)
        self.share = np.concatenate([two, one, (1 << _SHARES) - two - one])
        self.begin = np.concatenate([two * 0, two, two + one]) << _DEPTH
        self.after_two = np.zeros(lanes << _PLACES, dtype=np.int32)
        self.place = np.arange(lanes, dtype=np.int64) << _PLACES
        self.one, self.two, self.own_row = np.zeros((3, lanes), dtype=np.int64)
        self.low, self.span = np.zeros(lanes, dtype=_U), np.full(lanes, 2**64 - 1, dtype=_U)

    def slots(self) -> np.ndarray:
        """The entry at each point of each row's range, then at each point of the range of all ids."""
        rows = np.zeros((_ROWS, 1 << _ROW_DEPTH), dtype=np.int64)
        for row, entries, lengths in zip(rows, self.follow.reshape(_ROWS, _RANKS), self.tables.follow, strict=True):
            if lengths.any():
                row[:] = np.repeat(entries, lengths)
        return np.concatenate([rows.ravel(), np.repeat(self.single, self.tables.single)])

    def guess(self) -> tuple[np.ndarray, np.ndarray]:
        """What order 2 expects in each lane, and how often that was confirmed."""
        self.at_two = (self.one + self.two * 93 & (1 << _PLACES) - 1) + self.place
        found = self.after_two[self.at_two]
        return found >> 3, found & 7

    def step(self, ids: np.ndarray, entry: np.ndarray, sure: np.ndarray, hit: np.ndarray) -> np.ndarray:
        """Narrow each lane's range to its id's part and learn the id; the lanes whose range got short."""
        model = entry & 24 | sure
        share = self.share[model]
        start = self.begin[model] + share * (entry >> 24 & (1 << _DEPTH) - 1)
        unit = self.span >> _U(_SHARES + _DEPTH)
        self.low += unit * start.view(_U)
        self.span = unit * (share * (entry >> 5 & (1 << _DEPTH + 1) - 1)).view(_U)
        self.after_two[self.at_two] = ids << 3 | np.minimum(sure + 1, 7) * hit
        self.two, self.one, self.own_row = self.one, ids, self.row[ids]
        return np.flatnonzero(self.span <= _LOW_WORD)

    def shift(self, short: np.ndarray) -> np.ndarray:
        """Cut short ranges so that their upper words are settled, and shift those out."""
        low = self.low[short]
        room = _LOW_WORD - (low & _LOW_WORD) + _U(1)
        self.span[short] = np.minimum(self.span[short], room) << _WORD
        self.low[short] = low << _WORD
        return low >> _WORD


def encode_blocks(ids: np.ndarray, lengths: np.ndarray, tables: Tables) -> list[bytes]:
    """Code each row of ``ids`` (its first ``lengths[i]`` ids count) as a block of its own."""
    lanes, steps = len(ids), int(lengths.max(initial=0))
    model = _Model(tables, lanes)
    begin = np.arange(lanes, dtype=np.int64) * (steps + 2)
    words, used = np.zeros(lanes * (steps + 2), dtype=np.uint32), begin.copy()
    out = [b""] * lanes
    columns = np.ascontiguousarray(ids.T)
    last = {int(n): np.flatnonzero(lengths == n) for n in np.unique(lengths)}
    for step in range(steps):
        x = columns[step].astype(np.int64)
        guess, sure = model.guess()
        hit = x == guess
        entry = model.follow[model.own_row + model.rank[x]]
        entry = np.where(hit, _GUESSED, np.where(entry > 0, entry, model.single[x]))
        short = model.step(x, entry, sure, hit)
        words[used[short]] = model.shift(short)
        used[short] += 1
        for i in last.get(step + 1, ()):
            words[used[i]] = (model.low[i] + _LOW_WORD) >> _WORD  # with zeros after it, this lies in the last range
            out[i] = words[begin[i] : used[i] + 1].astype("<u4").tobytes()
    return out


def decode_blocks(blocks: Sequence[bytes], lengths: np.ndarray, tables: Tables) -> np.ndarray:
    """The ids of each block, one row per block; only the first ``lengths[i]`` of row ``i`` count."""
    lanes, steps = len(blocks), int(lengths.max(initial=0))
    model = _Model(tables, lanes)
    slots = model.slots()
    width = max((len(b) // 4 for b in blocks), default=0) + 2
    words = np.zeros((lanes, width), dtype=_U)
    for own, block in zip(words, blocks, strict=True):
        own[: len(block) // 4] = np.frombuffer(block, dtype="<u4")
    words = words.ravel()
    place = np.arange(lanes, dtype=np.int64) * width
    last = place + width - 1
    code = (words[place] << _WORD) | words[place + 1]
    place += 2
    out = np.zeros((steps, lanes), dtype=np.int32)
    top, one, none = _U((1 << _SHARES + _DEPTH) - 1), model.begin[8:16], model.begin[16:]
    for step in range(steps):
        guess, sure = model.guess()
        # Lanes past their block's end go on with any ids; the bounds keep them inside the tables.
        unit = np.maximum(model.span >> _U(_SHARES + _DEPTH), _U(1))
        at = np.minimum((code - model.low) // unit, top).view(np.int64)
        hit = at < one[sure]
        follows = at < none[sure]
        part = np.where(follows, 8, 16) + sure
        point = (np.maximum(at - model.begin[part], 0) / model.share[part]).astype(np.int64)
        entry = slots[np.where(follows, model.own_row + (point >> _DEPTH - _ROW_DEPTH), _ROWS * _RANKS + point)]
        x = np.where(hit, guess, entry >> 42)
        short = model.step(x, np.where(hit, _GUESSED, entry), sure, hit)
        model.shift(short)
        code[short] = (code[short] << _WORD) | words[place[short]]
        place[short] = np.minimum(place[short] + 1, last[short])
        out[step] = x
    return out.T
