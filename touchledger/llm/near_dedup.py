"""Near-duplicate documents by MinHash bands, odd sketches and an exact check.

How it works:

1. Every whole text becomes its set of word shingles.  Documents with equal
   sets form one class, which its smallest id stands for from here on, so a
   million exact copies cost one comparison partner.
2. A set's MinHash samples are cut into bands; classes that agree on a whole
   band share a bucket.  The samples are also folded into an *odd sketch*, a
   bitmap holding the parity of how many samples fell on each bit.  The
   population count of two sketches' XOR estimates their similarity far more
   sharply near 1 than counting equal samples does.
3. Each bucket's members are compared with its smallest member first: one
   candidate per row.  Members that end in the same component need no more
   comparisons.  Only members outside their bucket's main component are then
   held against the whole bucket, so a group of n near copies costs n
   comparisons, not n squared, and no link between different texts is lost.
4. Candidates whose sketches are near enough are confirmed on the full sets.
   Before that, a larger parity bitmap over the whole set rules out most pairs
   that are nearly, but not quite, similar enough, and none that is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.llm.words import mix, shingle_sets
from touchledger.operators.components import connected_components
from touchledger.sources.sinks import ensure_checkpoint_dir

SAMPLES = 160
SKETCH_BITS = 256

# Bits of the parity bitmap over a candidate's whole set.
WHOLE_BITS = 2048

# Chance, at most, that a pair exactly at the threshold shares no bucket.
MISSED = 1e-5


def band_rows(percent: int, samples: int = SAMPLES) -> int:
    """Most samples a band may have so that pairs at the threshold are missed with chance ``MISSED`` at most."""
    t = percent / 100
    fits = [r for r in range(1, samples + 1) if (1 - t**r) ** (samples // r) <= MISSED]
    return max(fits, default=1)


def sketch_cut(percent: int, samples: int = SAMPLES, bits: int = SKETCH_BITS) -> int:
    """Largest XOR population count that a pair at the threshold still shows, five deviations out."""
    t = percent / 100
    unequal = min(samples, samples * (1 - t) + 5 * math.sqrt(samples * t * (1 - t)))
    return math.ceil(bits / 2 * (1 - (1 - 2 / bits) ** (2 * unequal)) + math.sqrt(bits) / 2)


def _minima(shingles: np.ndarray, scale: np.ndarray, shift: np.ndarray) -> np.ndarray:
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(scale), 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(short), 4096):
        part = np.multiply.outer(scale, short[i : i + 4096])
        part += shift[:, None]
        np.minimum(low, part.min(axis=1), out=low)
    return low


def _signer(size: int, rows: int):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rng = np.random.default_rng(20240229)
        scale = rng.integers(0, 2**31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        shift = rng.integers(0, 2**32, SAMPLES, dtype=np.uint32)
        slot = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)
        bands = SAMPLES // rows
        for batch in batches:
            sets = shingle_sets(batch["text"].tolist(), size)
            low = np.array([_minima(s, scale, shift) for s in sets]).reshape(-1, SAMPLES)
            tagged = mix(low.astype(np.uint64) | slot)
            keys = np.zeros((len(sets), bands), dtype=np.uint64)
            for r in range(rows):
                keys = mix(keys + tagged[:, r : bands * rows : rows])
            at = tagged % np.uint64(SKETCH_BITS) + (np.arange(len(sets), dtype=np.uint64) * np.uint64(SKETCH_BITS))[:, None]
            odd = np.bincount(at.ravel().astype(np.int64), minlength=len(sets) * SKETCH_BITS) & 1
            sketch = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(sets), -1)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "n_shingles": [len(s) for s in sets],
                "set_sum": [int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                "set_xor": [int(np.bitwise_xor.reduce(s).view(np.int64)) if len(s) else 0 for s in sets],
                "bands": list(keys.view(np.int64)),
                "sketch": list(sketch),
            })

    return sign


def _set_maker(size: int):
    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = shingle_sets(batch["text"].tolist(), size)
            whole = [np.bincount((mix(s) % np.uint64(WHOLE_BITS)).astype(np.int64), minlength=WHOLE_BITS) & 1 for s in sets]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "shingles": [s.view(np.int64) for s in sets],
                "whole": [np.packbits(w.astype(np.uint8)).view(np.int64) for w in whole],
            })

    return make


def _unequal_bits(a: str, b: str, bits: int) -> Column:
    return sum(F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(bits // 64))


def _may_link(percent: int) -> Column:
    """Whether documents a and b can be linked, by the sizes and the sketches of their sets.

    The bitmap of the whole set never shows more unequal bits than there are
    shingles in only one of the two sets, so it rules out no pair wrongly.
    """
    fewer, more = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    return (
        (100 * fewer >= percent * more)
        & (_unequal_bits("sketch_a", "sketch_b", SKETCH_BITS) <= sketch_cut(percent))
        & ((100 + percent) * _unequal_bits("whole_a", "whole_b", WHOLE_BITS) <= (100 - percent) * (F.col("size_a") + F.col("size_b")))
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough, as edges."""
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b"
    )
    shared = both.select(
        "a", "b", F.size(F.array_intersect("set_a", "set_b")).alias("shared"), (F.size("set_a") + F.size("set_b")).alias("sizes")
    )
    return shared.where(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared"))).select(
        F.col("a").alias("src"), F.col("b").alias("dst")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Two
    documents are linked when their shingle sets' intersection makes up at
    least ``percent`` hundredths of their union.  ``component_id`` is the
    smallest id reachable over links, ``kept`` marks that document.

    A null text, or one without words, has an empty set and is linked with
    nothing.  Repeated rows of one id come out as often as they came in, all
    in one component when their texts agree.  An empty table gives none.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = band_rows(percent)
    texts = docs.select("doc_id", "text")
    signed = texts.mapInPandas(
        _signer(shingle_words, rows),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_sum long, set_xor long, bands array<long>, sketch array<long>",
    ).checkpoint()

    same = ["n_shingles", "set_sum", "set_xor"]
    filled = signed.where("n_shingles > 0")
    classes = filled.groupBy(*same).agg(F.min("doc_id").alias("head")).checkpoint()
    heads = (
        filled.join(classes, same).where(F.col("doc_id") == F.col("head")).dropDuplicates(["doc_id"])
        .select("doc_id", "n_shingles", "bands", "sketch").checkpoint()
    )

    entries = heads.select("doc_id", F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    entries = entries.join(buckets.select("band", "first"), "band").checkpoint()

    busy = entries.select("doc_id").distinct()
    sets = texts.join(busy, "doc_id").dropDuplicates(["doc_id"]).mapInPandas(
        _set_maker(shingle_words), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, shingles array<long>, whole array<long>"
    ).checkpoint()

    sketches = heads.select("doc_id", "n_shingles", "sketch").join(sets.select("doc_id", "whole"), "doc_id")
    side_a, side_b = (
        sketches.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"size_{x}"), F.col("sketch").alias(f"sketch_{x}"), F.col("whole").alias(f"whole_{x}"))
        for x in "ab"
    )
    stars = entries.where("doc_id > first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    stars = stars.join(side_a, "a").join(side_b, "b").where(_may_link(percent)).select("a", "b")
    links = _confirmed(stars, sets, percent).checkpoint()
    found = connected_components(links)

    part = found.select(F.col("node").alias("doc_id"), F.col("component"))
    main = found.select(F.col("node").alias("first"), F.col("component").alias("main"))
    placed = (
        entries.join(part, "doc_id", "left").join(main, "first", "left")
        .select("band", "doc_id", F.coalesce("component", "doc_id").alias("component"), F.coalesce("main", "first").alias("main"))
    )
    split = placed.where("component != main").select("band").distinct()
    placed = placed.join(split, "band").checkpoint()
    outside = placed.where("component != main").select("band", F.col("doc_id").alias("a"), F.col("component").alias("part_a")).join(side_a, "a")
    inside = placed.select("band", F.col("doc_id").alias("b"), F.col("component").alias("part_b")).join(side_b, "b")
    rest = (
        outside.join(inside, (outside["band"] == inside["band"]) & (F.col("part_a") != F.col("part_b")) & _may_link(percent))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )
    late = _confirmed(rest, sets, percent).checkpoint()
    if not late.isEmpty():
        found = connected_components(links.unionByName(late))

    joined = signed.select("doc_id", *same).join(classes, same, "left").join(
        found.select(F.col("node").alias("head"), "component"), "head", "left"
    )
    component = F.coalesce("component", "head", "doc_id")
    return joined.select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id."""
    kept = near_duplicates(docs, shingle_words, percent).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)
