"""Fill-in-the-middle training texts.

Every text is cut into lines, each with its line feed; a stretch of lines in
the middle moves to the end, and marks tell the parts apart.  A model trained
on such texts learns to write what stands between two given parts.

Where a text is cut, and which form it takes, follows from a hash of a seed
and the document's id, so a task that runs again makes the same texts.  Parts
are put together with ``pyarrow.compute`` for a whole batch of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Bytes of text cut up at one time; a longer text is cut up alone.
HELD_BYTES = 16_000_000

_ADDED = ("n", "form", "prefix_chars", "middle_chars", "output")


def _draw(seed: int, doc_id: Column, place: int) -> Column:
    """The ``place``-th group of 32 bits of the document's hash, as a number."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digits, 8 * place + 1, 8), 16, 10).cast("long")


def _modulo(numbers: pa.Array, by: pa.Array | int) -> pa.Array:
    return pc.subtract(numbers, pc.multiply(pc.divide(numbers, by), by))


def _runs(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """First and end row of runs of texts with up to about ``HELD_BYTES`` each."""
    start = held = 0
    for row, size in enumerate(pc.binary_length(texts).to_pylist()):
        if held and held + size > HELD_BYTES:
            yield start, row
            start, held = row, 0
        held += size
    yield start, len(texts)


def _starts(counts: pa.Array) -> pa.Array:
    """Offsets of lists with the given lengths."""
    return pa.concat_arrays([pa.array([0], pa.int32()), pc.cumulative_sum(counts).cast(pa.int32())])


def _arrange(texts: pa.Array, draws: list[pa.Array], rate: int, suffix_first: int) -> list[pa.Array]:
    """The added columns for texts without nulls; ``draws`` are two cuts, whether to cut, and the form."""
    segments = pc.split_pattern(texts, "\n")
    parents, segment = pc.list_parent_indices(segments), pc.list_flatten(segments)
    # Every segment but a text's last ends in a line feed; an empty last one is no line.
    last = pc.equal(_ordinals(segments, parents), pc.subtract(pc.take(pc.list_value_length(segments), parents), 1))
    lines = pc.binary_join_element_wise(segment, pc.if_else(last, "", "\n"), "")
    real = pc.not_equal(lines, "")
    lines, parents = lines.filter(real), parents.filter(real)
    rows = pa.array(np.arange(len(texts)))
    n = _counts(parents, rows)
    units = pa.ListArray.from_arrays(_starts(n), lines)
    ordinals = _ordinals(units, parents)

    a, b = (_modulo(d, pc.add(n, 1)) for d in draws[:2])
    first, second = pc.min_element_wise(a, b), pc.max_element_wise(a, b)
    role = pc.add(
        pc.greater_equal(ordinals, pc.take(first, parents)).cast(pa.int8()), pc.greater_equal(ordinals, pc.take(second, parents)).cast(pa.int8())
    )

    def part(number: int) -> pa.Array:
        chosen = pc.equal(role, number)
        lists = pa.ListArray.from_arrays(_starts(_counts(parents.filter(chosen), rows)), lines.filter(chosen))
        return pc.binary_join(lists, "")

    prefix, middle, suffix = map(part, range(3))
    marked = pc.match_substring_regex(texts, "|".join((PREFIX, SUFFIX, MIDDLE)))
    plain = pc.or_(pc.or_(pc.equal(n, 0), marked), pc.greater_equal(_modulo(draws[2], 100), rate))
    spm = pc.less(_modulo(draws[3], 100), suffix_first)
    output = pc.if_else(
        spm,
        pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""),
        pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, ""),
    )
    none = pa.scalar(None, pa.int64())
    return [
        n,
        pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm")),
        pc.if_else(plain, none, pc.utf8_length(prefix).cast(pa.int64())),
        pc.if_else(plain, none, pc.utf8_length(middle).cast(pa.int64())),
        pc.if_else(plain, texts, output),
    ]


def _ordinals(lists: pa.ListArray, parents: pa.Array) -> pa.Array:
    """Place of each flattened element within its own list."""
    places = pa.array(np.arange(len(parents)))
    return pc.subtract(places, pc.take(lists.offsets, parents).cast(pa.int64()))


def _counts(parents: pa.Array, rows: pa.Array) -> pa.Array:
    """How many elements each row has, rows without any included."""
    found = pc.value_counts(parents)
    at = pc.index_in(rows, found.field("values").cast(pa.int64()))
    return pc.fill_null(pc.take(found.field("counts"), at), 0)


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """``docs`` with every whole ``text`` rearranged in ``output``.

    Of a hundred texts, about ``rate`` are rearranged, and ``suffix_first`` of a
    hundred of these begin with their suffix (``spm``), the others with their
    prefix (``psm``).  Empty and null texts, and those that hold a mark already,
    stay as they are (``plain``); a null counts as empty.  Also added: ``n``
    lines, and ``prefix_chars`` and ``middle_chars``, which are null for plain
    texts.  Columns of these names are replaced, all others pass through.
    Documents with equal or null ids draw the same numbers.
    """
    kept = docs.drop(*_ADDED)
    names = kept.columns
    draws = F.array(*(_draw(seed, F.col("doc_id"), k) for k in range(4)))
    packed = kept.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), draws.alias("draws"))

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(pc.struct_field(batch["row"], "text"), "")
            for start, end in _runs(texts) if len(batch) else ():
                run = batch.slice(start, end - start)
                added = _arrange(texts.slice(start, end - start), [pc.list_element(run["draws"], k) for k in range(4)], rate, suffix_first)
                yield pa.RecordBatch.from_arrays([run["row"], *added], names=["row", *_ADDED])

    schema = packed.select("row").schema
    for name in _ADDED:
        schema.add(name, "string" if name in ("form", "output") else "long")
    made = packed.mapInArrow(rearrange, schema)
    return made.select(*(F.col("row").getField(c).alias(c) for c in names), *_ADDED)


def original_text(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from, read from the marks alone."""

    def between(start: str, end: str | None) -> Column:
        rest = F.substring_index(output, start, -1)
        return F.substring_index(rest, end, 1) if end else rest

    psm = F.concat(between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
