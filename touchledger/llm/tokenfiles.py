"""Token ids of whole documents in compressed binary files.

Documents are tokenized in ascending order of their id and written to files
of independently coded blocks (see :mod:`touchledger.llm.idcoder`).  A file is

* the bytes ``TID2``, then the bits that an id may take (one byte);
* sections: the number of blocks, the length of the section's tables in bytes
  and their CRC-32 (three little-endian 32-bit numbers), then the tables; for
  each block its number of ids, its length in bytes and the CRC-32 of its ids
  as little-endian 32-bit numbers (three such numbers), then its bytes;
* a section header of zeros, then the documents: zlib-compressed little-endian
  64-bit numbers, first all document ids, then how many token ids each has.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain
from typing import BinaryIO

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchledger.llm.files import each_file, new_file, new_folder, open_file
from touchledger.llm.idcoder import BLOCK, Tables, decode_blocks, encode_blocks
from touchledger.llm.known import KnownWords, take_ids
from touchledger.sources.sinks import ensure_checkpoint_dir

MAGIC = b"TID2"
END_ID = 1

# Ids of a section; a file is closed once it has FILE_IDS, so that one task can read it back whole.
SECTION, FILE_IDS = 4096 * BLOCK, 16_000_000

# Bytes of text tokenized at one time, words whose ids a task remembers, and new words handed to the tokenizer as one text.
RUN_BYTES, REMEMBERED, JOINED = 8_000_000, 500_000, 1000

# A tokenizer with these rules gives a word of plain characters the ids of its parts, in lower case, one after the other.
_IGNORES_CASE = {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_TAKES_APART = {"type": "Split", "pattern": {"Regex": _SPLIT}, "behavior": "Removed", "invert": True}
_AS_BYTES = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
_PLAIN = "^[!-{}~À-ÖØ-öø-ÿ]*$"  # no bar: special tokens have one
_PART = re.compile("\n|\t[^\n]+|'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\na-zß-öø-ÿ0-9]+")


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


class WordTokenizer:
    """Ids of whole texts, encoding each distinct word once.

    For tokenizers that never join text across blanks, such as those that drop
    white space before they split.  ``path`` is a ``tokenizers`` JSON file.
    Words of a tokenizer that ignores case and takes letters, digits and marks
    apart are put together from such parts, which are far fewer.
    """

    def __init__(self, path: str):
        self.path = path
        self.apart = self._takes_apart()
        self.known = KnownWords(self._encode_parts if self.apart else self._encode_words, REMEMBERED)

    @cached_property
    def tokenizer(self):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def _takes_apart(self) -> bool:
        made = json.loads(self.tokenizer.to_str())
        steps = (made["pre_tokenizer"] or {}).get("pretokenizers")
        return made["normalizer"] == _IGNORES_CASE and steps == [_TAKES_APART, _AS_BYTES] and all("|" in t["content"] for t in made["added_tokens"])

    def _encode_by_parts(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in a row, and how many each has.

        A line break, which has no ids, ends each word.  Words with other
        characters than ``_PLAIN`` are one part, with a tab before them.
        """
        plain = pc.match_substring_regex(words, _PLAIN)
        lines = pc.if_else(plain, pc.utf8_lower(words), pc.replace_substring_regex(words, "^", "\t", max_replacements=1))
        places = self.known.places(_PART.findall("\n".join(["", *lines.to_numpy(zero_copy_only=False), ""])))
        ids, sizes = self.known.ids_at(places)
        return ids, np.diff(np.cumsum(sizes)[places == places[0]])

    @cached_property
    def _byte_marks(self) -> dict[int, str]:
        """The characters that stand for the bytes of each plain letter beyond ASCII."""
        from tokenizers.pre_tokenizers import ByteLevel

        marks = ByteLevel(add_prefix_space=False, use_regex=False)
        return {i: marks.pre_tokenize_str(chr(i))[0][0] for i in range(0xC0, 0x100)}

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the parts in a row, and how many each has.

        The tokenizer would leave a plain part as it is, so its model takes it at once.
        """
        model, marks = self.tokenizer.model, self._byte_marks
        odd = [p for p in parts if p[0] in "\n\t"]
        own = dict(zip(odd, self._each(odd), strict=True))
        made = [own[p] if p in own else [t.id for t in model.tokenize(p if p.isascii() else p.translate(marks))] for p in parts]
        sizes = np.fromiter(map(len, made), np.int64, len(made))
        return np.fromiter(chain.from_iterable(made), np.int32, int(sizes.sum())), sizes

    def _each(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(made.ids, dtype=np.int32) for made in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in a row, and how many each has.

        Words are handed over many at a time with a bar after each, which is
        much faster than one by one.  Where the bars can't be told from the
        words' own ids, each word is encoded by itself.
        """
        bar = self._each(["|"])[0]
        groups = [words[i : i + JOINED] for i in range(0, len(words), JOINED)]
        ids, sizes = [], []
        for group, made in zip(groups, self._each([" | ".join([*g, ""]) for g in groups]), strict=True):
            bars = np.flatnonzero(made == bar[0]) if len(bar) == 1 else bar
            if len(bars) == len(group) and not any("|" in w for w in group):
                ids.append(np.delete(made, bars))
                sizes.append(np.diff(bars, prepend=-1) - 1)
            else:
                own = self._each(group)
                ids += own
                sizes.append(np.array([len(o) for o in own]))
        return np.concatenate(ids), np.concatenate(sizes)

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, ``end`` after each text, and how many each text has."""
        plain = pc.fill_null(texts, "").cast(pa.large_binary())
        for blank in (b"\n", b"\t", b"\r"):
            plain = pc.replace_substring(plain, blank, b" ")
        split = pc.split_pattern(plain, b" ")
        column = split.flatten().dictionary_encode()
        words = column.dictionary.cast(pa.large_string())
        if self.apart:
            ids, taken = take_ids(*self._encode_by_parts(words), column.indices.to_numpy())
        else:
            ids, taken = self.known.ids_at(self.known.places(words.to_numpy(zero_copy_only=False).tolist())[column.indices.to_numpy()])
        ends = np.cumsum(taken)
        text_ends = ends[np.cumsum(pc.list_value_length(split).to_numpy()) - 1]
        return np.insert(ids, text_ends, end), np.diff(text_ends, prepend=0) + 1


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer at ``path``; tasks that run in one process share it with the words it knows."""
    return WordTokenizer(path)


def write_section(out: BinaryIO, ids: np.ndarray, id_bits: int) -> None:
    """Code ``ids`` in blocks of ``BLOCK``, of which the last may be shorter, after the tables they share."""
    n = -(-len(ids) // BLOCK)
    rows = np.zeros((n, BLOCK), dtype=np.int32)
    rows.ravel()[: len(ids)] = ids
    lengths = np.minimum(BLOCK, len(ids) - np.arange(n) * BLOCK)
    tables = Tables.count(rows, lengths, id_bits)
    head = tables.to_bytes()
    out.write(np.array([n, len(head), zlib.crc32(head)], dtype="<u4").tobytes() + head)
    for row, length, block in zip(rows, lengths, encode_blocks(rows, lengths, tables), strict=True):
        out.write(np.array([length, len(block), _crc(row[:length])], dtype="<u4").tobytes() + block)


def read_ids(source: BinaryIO) -> Iterator[np.ndarray]:
    """The ids of a file, section by section; then the stream stands at the documents.

    Raises ``ValueError`` for tables or a block whose checksum doesn't fit.
    """
    head = source.read(5)
    if head[:4] != MAGIC:
        raise ValueError("this is not a file of token ids")
    while True:
        n, size, crc = np.frombuffer(source.read(12), dtype="<u4").tolist()
        if not n:
            return
        tables = source.read(size)
        if zlib.crc32(tables) != crc:
            raise ValueError("the tables of a section of token ids are damaged")
        heads, blocks = [], []
        for _ in range(n):
            heads.append(np.frombuffer(source.read(12), dtype="<u4").astype(np.int64))
            blocks.append(source.read(int(heads[-1][1])))
        lengths, _, sums = np.array(heads).T
        own = [row[:k] for row, k in zip(decode_blocks(blocks, lengths, Tables.from_bytes(tables)), lengths, strict=True)]
        if [_crc(o) for o in own] != sums.tolist():
            raise ValueError("a block of token ids is damaged")
        yield np.concatenate(own)


def _text_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Document ids and texts in runs of up to about ``RUN_BYTES`` of text, each of at least one document."""
    for batch in batches:
        held = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64)) // RUN_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(held)) + 1), len(held)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield batch["doc_id"][a:b].to_numpy(), batch["text"][a:b]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end: int = END_ID) -> DataFrame:
    """Write ``doc_id, text`` as files of ids in ascending order of ``doc_id``; ``file, first, nth, ids`` of each.

    The files' order is that of ``first``, their first document's id, and
    ``nth``.  Their number follows the size of the texts.
    """
    ordered = docs.select("doc_id", "text").where("doc_id is not null").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        coded = ((own, *words.encode(texts, end)) for own, texts in _text_runs(batches))
        for nth, begun in enumerate(coded):
            bits = max(1, (max(end, words.tokenizer.get_vocab_size() - 1)).bit_length())
            held, doc_ids, counts, total = np.zeros(0, dtype=np.int32), [], [], 0
            with new_file(folder, ".tids") as (path, out):
                out.write(MAGIC + bytes([bits]))
                for own, ids, sizes in chain([begun], coded):
                    doc_ids.append(own)
                    counts.append(sizes)
                    total += len(ids)
                    held = np.concatenate([held, ids])
                    while len(held) >= SECTION:
                        write_section(out, held[:SECTION], bits)
                        held = held[SECTION:]
                    if total >= FILE_IDS:
                        break
                if len(held):
                    write_section(out, held, bits)
                out.write(bytes(12) + zlib.compress(np.concatenate([*doc_ids, *counts]).astype("<i8").tobytes()))
            yield pa.RecordBatch.from_pydict({"file": [path], "first": [int(doc_ids[0][0])], "nth": [nth], "ids": [total]})

    return ordered.mapInArrow(write, "file string, first long, nth long, ids long").checkpoint()


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files.

    ``start`` counts the ids of all documents before it, over all files.
    """
    # One row per file in this window, however many documents there are.
    before = F.sum("ids").over(Window.orderBy("first", "nth").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("file", F.coalesce(before, F.lit(0)).alias("before"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["file"], batch["before"], strict=True):
                with open_file(path) as source:
                    ids = np.concatenate([run.astype("<u4") for run in read_ids(source)])
                    documents = np.frombuffer(zlib.decompress(source.read()), dtype="<i8").reshape(2, -1)
                ends = np.cumsum(documents[1])
                starts = ends - documents[1]
                yield pd.DataFrame({
                    "doc_id": documents[0], "start": starts + start, "n_tokens": documents[1],
                    "ids_crc32": [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)],
                })

    return each_file(placed, read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_to_files(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write ``docs`` as token files under the session's shared folder and read them back.

    Null texts count as empty and have the end id alone.  Rows without a
    ``doc_id`` are left out; repeated ones are kept, in the order of their texts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    return read_token_files(write_token_files(docs, tokenizer, new_folder(docs.sparkSession, "tokens")))
