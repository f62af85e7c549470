"""SentencePiece encoding and decoding of whole texts.

Texts are cut into words before each run of blanks, which no piece crosses,
and each task encodes the distinct words of its texts.  A merging (BPE) model
starts from a word's characters and keeps merging the two neighbours that make
the piece with the best score, the leftmost of equals.  Many words are merged
side by side: each numpy operation takes every word of one length one merge
further.  Texts stay where they are, and a task holds the words of a few
million characters at a time.

A unigram model's encoding is the path with the highest total score (Viterbi)
through a word's lattice, which is made by joining the word's substrings with
the table of pieces.  The set of places where a word is cut is kept as the bits
of one number.

Characters without a piece become their UTF-8 bytes.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.llm.known import KnownWords

BLANK = "▁"

# Characters of text whose words are held at one time, and words whose ids a task remembers.
RUN_CHARS, REMEMBERED = 2_000_000, 500_000

# The longest word that a unigram model's lattice takes (its cuts must fit 62 bits), and the longest that is merged side by side with others.
LATTICE_CHARS, ROW_CHARS = 60, 60

_WORD = re.compile(f"{BLANK}+[^{BLANK}]*")


@dataclass(frozen=True)
class Pieces:
    """A model's pieces: ``scored`` maps text to (id, score), ``first_byte`` is the id of byte 0."""

    scored: dict[str, tuple[int, float]]
    first_byte: int
    merging: bool = True

    @classmethod
    def load(cls, path: str, merging: bool = True) -> Pieces:
        """Read a SentencePiece model whose pieces don't hold a blank after another character."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        scored = {model.id_to_piece(i): (i, model.get_score(i)) for i in plain}
        if any(BLANK in piece.lstrip(BLANK) for piece in scored):
            raise ValueError("a piece joins words across a blank, so texts can't be cut into words")
        return cls(scored, model.piece_to_id("<0x00>"), merging)


def words_of(text: str | None) -> list[str]:
    """The text's words, each with the blanks before it; a blank is put before the first."""
    return _WORD.findall(BLANK + text.replace(" ", BLANK)) if text else []


def _byte_ids(char: Column, first_byte: int) -> Column:
    digits = F.hex(F.encode(char, "UTF-8"))
    return F.transform(
        F.sequence(F.lit(1), F.length(digits), F.lit(2)), lambda i: F.conv(F.substring(digits, i, F.lit(2)), 16, 10).cast("int") + first_byte
    )


def _likeliest(edges: Column, size: Column) -> Column:
    """The cuts of the path with the highest total score.

    ``best`` holds the score and cuts of the best way to every place so far.  A
    character without a piece costs more than any piece.
    """
    start = F.array(F.struct(F.lit(0.0).alias("score"), F.lit(1).cast("long").alias("cuts")))

    def reach(best: Column, end: Column) -> Column:
        here = F.filter(edges, lambda e: e["end"] == end)
        ways = F.transform(here, lambda e: F.struct(
            (F.get(best, e["begin"])["score"] - e["cost"]).alias("score"),
            F.get(best, e["begin"])["cuts"].bitwiseOR(e["ends"]).alias("cuts")))
        last = F.get(best, end - 1)
        alone = F.struct((last["score"] - F.lit(1e9)).alias("score"), last["cuts"].bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), end)).alias("cuts"))
        return F.concat(best, F.array(F.array_max(F.concat(ways, F.array(alone)))))

    return F.get(F.aggregate(F.sequence(F.lit(1), size), start, reach), size)["cuts"]


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """``word, ids`` of distinct words, each starting with a blank; up to ``LATTICE_CHARS`` characters for a unigram model."""
    if pieces.merging:
        return words.select("word").mapInArrow(lambda batches: _merged_words(batches, pieces), "word string, ids array<int>")
    spark = words.sparkSession
    longest = max(map(len, pieces.scored), default=1)
    # As many rows as the model has pieces.
    table = F.broadcast(spark.createDataFrame([(p, i, -s) for p, (i, s) in pieces.scored.items()], "piece string, id int, cost double"))
    size = F.length("word")
    spans = words.select("word", F.explode(F.sequence(F.lit(0), size - 1)).alias("begin"))
    spans = spans.select("word", "begin", F.explode(F.sequence(F.col("begin") + 1, F.least(F.col("begin") + longest, size))).alias("end"))
    edges = spans.withColumn("piece", F.substring("word", F.col("begin") + 1, F.col("end") - F.col("begin"))).join(table, "piece")
    edge = F.struct(
        "cost", "begin", "end", "id", F.expr("shiftleft(1L, begin) | shiftleft(1L, end)").alias("ends"),
        F.expr("shiftleft(1L, end) - shiftleft(1L, begin + 1)").alias("inner"),
    )
    lattice = edges.groupBy("word").agg(F.sort_array(F.collect_list(edge)).alias("edges")).withColumn("size", size)
    cut = lattice.withColumn("cuts", _likeliest(F.col("edges"), F.col("size")))
    on_path = F.filter("edges", lambda e: (F.col("cuts").bitwiseAND(e["inner"]) == 0) & (F.col("cuts").bitwiseAND(e["ends"]) == e["ends"]))
    taken = cut.select("word", "size", "cuts", F.array_sort(F.transform(on_path, lambda e: F.struct(e["begin"], e["id"]))).alias("taken"))
    starts = F.filter(F.sequence(F.lit(0), F.col("size") - 1), lambda i: F.getbit(F.col("cuts"), i) == 1)

    def ids_at(begin: Column) -> Column:
        found = F.filter("taken", lambda e: e["begin"] == begin)
        return F.when(F.size(found) > 0, F.array(F.get(found, 0)["id"])).otherwise(_byte_ids(F.substring(F.col("word"), begin + 1, F.lit(1)), pieces.first_byte))

    whole = F.size("taken") == F.bit_count("cuts") - 1
    return taken.select("word", F.when(whole, F.col("taken.id")).otherwise(F.flatten(F.transform(starts, ids_at))).alias("ids"))


def merge_long(word: str, pieces: Pieces) -> list[str]:
    """The parts of one word of any length by the merging rule, with a queue of possible merges."""
    parts, after = list(word), list(range(1, len(word) + 1))
    before = list(range(-1, len(word) - 1))
    queue: list[tuple[float, int, int, str]] = []

    def offer(i: int) -> None:
        if i >= 0 and after[i] < len(parts) and (found := pieces.scored.get(joined := parts[i] + parts[after[i]])):
            heapq.heappush(queue, (-found[1], i, after[i], joined))

    for i in range(len(parts)):
        offer(i)
    while queue:
        _, i, j, joined = heapq.heappop(queue)
        if parts[i] and parts[j] and after[i] == j and parts[i] + parts[j] == joined:
            parts[i], parts[j], after[i] = joined, "", after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
    return [p for p in parts if p]


class Merger:
    """Encodes words by the merging rule.

    A part of a word is given by its piece's place among all pieces or, for a
    character without a piece, by its code point counted on from there.
    """

    def __init__(self, pieces: Pieces):
        self._pieces, self._place = pieces, {piece: i for i, piece in enumerate(pieces.scored)}
        self._ids = np.array([*(i for i, _ in pieces.scored.values()), 0], dtype=np.int32)
        self._of_char = np.arange(0x110000) + len(self._place)
        for piece, i in self._place.items():
            if len(piece) == 1:
                self._of_char[ord(piece)] = i
        halves = ((self._part(p[:i]), self._part(p[i:]), made) for p, made in self._place.items() for i in range(1, len(p)))
        left, right, made = np.array([h for h in halves if min(h) >= 0], dtype=np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)
        # The last entry, found at -1, stands for neighbours that make no piece.
        order = np.unique([-score for _, score in pieces.scored.values()], return_inverse=True)[1]
        self._made, self._cost = np.append(made, -1), np.append(order[made], len(order))

    def _part(self, text: str) -> int:
        return int(self._of_char[ord(text)]) if len(text) == 1 else self._place.get(text, -1)

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer((left << 32 | right).ravel()).reshape(left.shape)

    def _merge(self, parts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge the parts of words of one length, a row each; rows that are done and their parts."""
        rows = np.arange(len(parts))
        costs = self._cost[self._pair(parts[:, :-1], parts[:, 1:])]
        while len(rows) and costs.shape[1]:
            at = costs.argmin(axis=1)
            going = costs[np.arange(len(rows)), at] < self._cost[-1]
            yield rows[~going], parts[~going]
            rows, parts, costs, at = rows[going], parts[going], costs[going], at[going]
            each = np.arange(len(rows))
            parts[each, at] = self._made[self._pair(parts[each, at], parts[each, at + 1])]
            parts, costs = _without(parts, at + 1), _without(costs, at)
            for pair in (at - 1, at):
                inside = np.flatnonzero((pair >= 0) & (pair < costs.shape[1]))
                place = pair[inside]
                costs[inside, place] = self._cost[self._pair(parts[inside, place], parts[inside, place + 1])]
        yield rows, parts

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in a row, and how many each has."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        chars = self._of_char[np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")]
        begins = np.cumsum(lengths) - lengths
        done = []
        for length in np.unique(lengths[lengths <= ROW_CHARS]):
            own = np.flatnonzero(lengths == length)
            done += [(own[rows], parts) for rows, parts in self._merge(chars[begins[own][:, None] + np.arange(length)])]
        for i in np.flatnonzero(lengths > ROW_CHARS):
            done.append((np.array([i]), np.array([[self._part(p) for p in merge_long(words[i], self._pieces)]])))
        sizes = np.zeros(len(words), dtype=np.int64)
        for own, parts in done:
            sizes[own] = parts.shape[1]
        ends = np.cumsum(sizes)
        made = np.zeros(sizes.sum(), dtype=np.int64)
        for own, parts in done:
            made[(ends - sizes)[own][:, None] + np.arange(parts.shape[1])] = parts
        return self._with_bytes(made, ends)

    def _with_bytes(self, made: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts, and how many belong to the words that end after ``ends`` parts."""
        code = made - len(self._place)
        bare = code >= 0
        taken = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        ids = np.repeat(self._ids[np.minimum(made, len(self._place))], taken)
        utf8 = code[bare].astype("<u4").tobytes().decode("utf-32-le").encode()
        ids[np.repeat(bare, taken)] = np.frombuffer(utf8, dtype=np.uint8).astype(np.int32) + self._pieces.first_byte
        return ids, np.diff(np.cumsum([0, *taken])[ends], prepend=0)


def _without(table: np.ndarray, column: np.ndarray) -> np.ndarray:
    """``table`` without one cell of each row."""
    kept = np.ones(table.shape, dtype=bool)
    kept[np.arange(len(table)), column] = False
    return table[kept].reshape(len(table), table.shape[1] - 1)


def _lists(ids: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids, pa.int32()))


def _merged_words(batches: Iterator[pa.RecordBatch], pieces: Pieces) -> Iterator[pa.RecordBatch]:
    merger = Merger(pieces)
    for batch in batches:
        ids, sizes = merger.encode(batch["word"].to_pylist())
        yield pa.RecordBatch.from_arrays([batch["word"], _lists(ids, np.cumsum(sizes))], names=["word", "ids"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in runs of about ``RUN_CHARS`` characters of text, each of at least one row."""
    for batch in batches:
        held = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(), dtype=np.int64) // RUN_CHARS
        cuts = [0, *(np.flatnonzero(np.diff(held)) + 1), len(held)]
        for first, end in zip(cuts, cuts[1:], strict=False):
            if end > first:
                yield batch.slice(first, end - first)


def encode_pieces(docs: DataFrame, pieces: Pieces, column: str = "piece_ids") -> DataFrame:
    """``docs`` with the ids of every whole ``text`` in ``column`` (a column of that name is replaced).

    A null or empty text has no ids.  All other columns pass through, and rows
    stay where they are.
    """
    if not pieces.merging:
        raise ValueError("whole texts may hold words too long for the lattice, which only merging models can encode")
    kept = docs.drop(column)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownWords(Merger(pieces).encode, REMEMBERED)
        for run in _runs(batches):
            ids, ends = known.encode([words_of(text) for text in run["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([*run.columns, _lists(ids, ends)], names=[*run.schema.names, column])

    return kept.mapInArrow(fill, kept.withColumn(column, F.lit(None).cast("array<int>")).schema)


def decode_pieces(ids: Column, pieces: Pieces) -> Column:
    """The text of an array of ids; null for null, and bytes that aren't valid UTF-8 become U+FFFD."""
    parts = {i: p.replace(BLANK, " ").encode() for p, (i, _) in pieces.scored.items()}
    parts |= {pieces.first_byte + b: bytes([b]) for b in range(256)}

    @F.pandas_udf("string")
    def join(arrays: pd.Series) -> pd.Series:
        texts = (None if a is None else b"".join(map(parts.__getitem__, a.tolist())).decode("utf-8", "replace") for a in arrays)
        return pd.Series([t[1:] if t else t for t in texts], dtype=object)

    return join(ids)
