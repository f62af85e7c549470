"""Mixing sources to target weights by Pfair scheduling.

Each source's documents are shuffled and cut into blocks of equal size.  A
source with share w of the mix gives its j-th block a release time
``floor((j - 1) / w)`` and a deadline ``ceil(j / w)``; of the blocks released,
the one with the earliest deadline comes next.  So at any point of the order
every source is less than one block from its target, until one runs out; the
others then go on in the same order without it.

Weights are whole parts, so the schedule repeats after as many blocks as there
are parts: one *round*.  Only a round is scheduled, and each block finds its
place by its number.  Sources too small for a part of their own share a group
with their summed weight, which is scheduled like a source; within it their
documents are shuffled together.  Every document appears exactly once.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Columns that hold a document's place in the mix.
ORDER = ("mix_round", "mix_slot", "mix_place")

# Parts in a round, about, where weights aren't small whole numbers; also bounds the sources with a part of their own.
PARTS = 10_000

# The group of sources without a part of their own.
_REST = -1


def round_of(parts: Sequence[int]) -> list[int]:
    """The source (its index) of each block in one round, earliest deadline first; ties go to the lower index."""
    total = sum(parts)
    releases = sorted((j * total // p, -(-(j + 1) * total // p), i) for i, p in enumerate(parts) for j in range(p))
    order, ready, at = [], [], 0
    for slot in range(total):
        while at < len(releases) and releases[at][0] <= slot:
            heapq.heappush(ready, releases[at][1:])
            at += 1
        order.append(heapq.heappop(ready)[1])
    return order


def _weights(docs: DataFrame, parts: Mapping[str | None, float] | None, others: float) -> DataFrame:
    """``name, weight`` of every source that has documents."""
    sizes = docs.groupBy(_name().alias("name")).count()
    if parts is None:
        return sizes.select("name", F.sqrt("count").alias("weight"))
    given = [("" if s is None else f"={s}", float(p)) for s, p in parts.items() if p > 0]
    known = docs.sparkSession.createDataFrame(given, "name string, weight double")
    return sizes.join(known, "name", "left").fillna(float(others), "weight").select("name", "weight")


def _name() -> Column:
    """The source as text that is never null, so that it can be joined on."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _schedule(weights: DataFrame) -> tuple[list[tuple[str, int]], list[tuple[int, int, int, int]]]:
    """Sources with a part of their own as ``(name, group)``, and one round as ``(group, parts, turn, slot)``."""
    total = weights.agg(F.sum("weight")).first()[0] or 0.0
    own = weights.where(F.col("weight") * 2 * PARTS >= total).orderBy("name").collect()  # 2 * PARTS at most
    held = [r["weight"] for r in own]
    left = total - sum(held)
    if left > total * 1e-9:
        held.append(left)
    exact = total <= PARTS and all(w == int(w) for w in held)
    parts = [max(1, round(w if exact else w * PARTS / total)) for w in held]
    turns = [0] * len(parts)
    slots = []
    for slot, i in enumerate(round_of(parts)):
        slots.append((i if i < len(own) else _REST, parts[i], turns[i], slot))
        turns[i] += 1
    return [(r["name"], i) for i, r in enumerate(own)], slots


def mix_sources(docs: DataFrame, parts: Mapping[str | None, float] | None = None, others: float = 1, block: int = 1) -> DataFrame:
    """``docs`` with ``mix_round, mix_slot, mix_place``, sorted by them; columns of those names are replaced.

    ``docs`` has ``doc_id`` and ``source``; a null source is one like any
    other.  ``parts`` gives the weights, and each source that it doesn't name
    has the weight ``others``.  Without ``parts``, weights are the square
    roots of the sources' sizes.  ``block`` documents of a source come
    together.  Within a source, documents come in an order shuffled by their id.
    """
    spark = docs.sparkSession
    kept = docs.drop(*ORDER)
    own, slots = _schedule(_weights(kept, parts, others))
    # Both tables have at most a few times PARTS rows.
    groups = F.broadcast(spark.createDataFrame(own, "name string, group int"))
    schedule = F.broadcast(spark.createDataFrame(slots, "group int, parts int, turn int, mix_slot int"))
    shares = F.broadcast(spark.createDataFrame(sorted({s[:2] for s in slots}), "group int, parts int"))

    row = F.struct(*(F.col(f"`{c}`") for c in kept.columns)).alias("row")
    keyed = kept.select(row, _name().alias("name"), F.col("doc_id").alias("id"), F.xxhash64("doc_id", F.lit(11)).alias("shuffled"))
    keyed = keyed.join(groups, "name", "left").fillna(_REST, "group")
    # Number each group's documents without bringing a group together: count by slices of the shuffle, then within.
    slices = max(1, -(-docs.count() // 20_000))
    keyed = keyed.withColumn("slice", F.shiftrightunsigned("shuffled", 33) % slices)
    before = F.sum("count").over(Window.partitionBy("group").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    offsets = keyed.groupBy("group", "slice").count().select("group", "slice", F.coalesce(before, F.lit(0)).alias("before"))
    in_slice = Window.partitionBy("group", "slice").orderBy("shuffled", "id")
    number = F.col("before") + F.row_number().over(in_slice) - 1
    numbered = keyed.join(offsets, ["group", "slice"]).join(shares, "group").withColumn("number", number)
    turns = F.floor(F.col("number") / block)
    placed = numbered.withColumns({
        "mix_round": F.floor(turns / F.col("parts")), "turn": (turns % F.col("parts")).cast("int"), "mix_place": (F.col("number") % block).cast("int"),
    }).join(schedule.drop("parts"), ["group", "turn"])
    return placed.select(*(F.col("row").getField(c).alias(c) for c in kept.columns), *ORDER).orderBy(*ORDER)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` mixed with weights that grow with the square root of the sources' sizes."""
    return mix_sources(docs)
