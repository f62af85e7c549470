"""Block and allow rules for URLs, answered by a cascade of Bloom filters.

A rule names a host and the start of a path; it fits that host and all its
subdomains, and the longest fitting rule decides.  A rule list is kept as a
cascade: the first filter encodes the listed keys, the second the keys of the
corpus that the first lets through wrongly, the third the listed keys that
the second lets through wrongly, and so on until nothing is wrong.  The
cascade is built against every key that occurs in the corpus, so for these
URLs it answers exactly, without a join.  Its size depends on the number of
rules alone: the first filter is sized so that about as many foreign keys
slip through as there are rules.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``path`` starts with ``/``, or is empty to fit the whole host."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def key(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its words of 64 bits, and how many hashes set a bit."""

    words: np.ndarray
    hashes: int
    seed: int

    def holds(self, key: Column) -> Column:
        words, bits = F.lit(self.words), len(self.words) * 64
        held = F.lit(True)
        for at in _bits(key, bits, self.hashes, self.seed):
            held = held & (F.getbit(F.get(words, (at / 64).cast("int")), (at % 64).cast("int")) == 1)
        return held


def _bits(key: Column, bits: int, hashes: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed * 64 + i)), F.lit(bits).cast("long")) for i in range(hashes)]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The parts after the first ``://``: the host, A-Z lower-cased, and the path up to ``?`` or ``#``.

    Both are empty for a null URL or one without ``://``.
    """
    rest = F.coalesce(F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))), F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def rule_keys(host: Column, path: Column, lengths: Sequence[int]) -> Column:
    """Every key under which a rule could fit, longest first; ``lengths`` are those of the rules' paths."""
    labels = F.split(host, "[.]")
    tails = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths])
    keys = F.flatten(
        F.transform(tails, lambda tail: F.transform(F.array_compact(starts), lambda s: F.struct(
            -F.length(F.concat(tail, s)).alias("order"), -F.length(tail).alias("tail"), F.concat(tail, s).alias("key"))))
    )
    return F.transform(F.array_sort(keys), lambda k: k["key"])


def _level(keys: DataFrame, expected: int, error: float, seed: int) -> Level:
    """Bloom filter of ``keys``, built by one grouped ``bit_or`` over its words."""
    size = max(1, expected)
    words = math.ceil(max(64.0, -size * math.log(error) / math.log(2) ** 2) / 64)
    hashes = max(1, round(words * 64 / size * math.log(2)))
    hashes = min(hashes, 24)
    at = keys.select(F.explode(F.array(*_bits(F.col("key"), words * 64, hashes, seed))).alias("bit"))
    filled = at.groupBy((F.col("bit") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")
    )
    out = np.zeros(words, dtype=np.int64)
    for row in filled.collect():
        out[row["word"]] = row["bits"]
    return Level(out, hashes, seed)


def build_cascade(universe: DataFrame, listed: DataFrame, n_listed: int, n_universe: int) -> list[Level]:
    """Levels that tell the ``listed`` keys from all other keys of ``universe`` without error.

    Both tables have one column ``key``.  ``n_universe`` may be approximate:
    it sizes the first filter and doesn't affect the answers.
    """
    if not n_listed:
        return []
    levels = [_level(listed, n_listed, min(0.5, max(1e-6, n_listed / max(1, n_universe))), 0)]
    wrong = universe.where(levels[0].holds(F.col("key"))).distinct().join(listed, "key", "left_anti").checkpoint()
    right = listed
    while n_wrong := wrong.count():
        levels.append(_level(wrong, n_wrong, 0.3, len(levels)))
        wrong, right = right.where(levels[-1].holds(F.col("key"))).checkpoint(), wrong
    return levels


def in_cascade(levels: Sequence[Level], key: Column) -> Column:
    """Whether ``key`` is listed: the first level that lacks it decides."""
    answer = F.lit(len(levels) % 2 == 1)
    for i in reversed(range(len(levels))):
        answer = F.when(levels[i].holds(key), answer).otherwise(F.lit(i % 2 == 1))
    return answer


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow") -> DataFrame:
    """Every row of ``pages`` with ``host, path, rule, verdict`` added (columns of those names are replaced).

    ``rule`` is the key of the longest fitting rule, null where none fits;
    ``verdict`` is that rule's, else ``default``.  Of two fitting rules of one
    length, the one with the longer host decides.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    if not rules:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    lengths = sorted({len(r.path) for r in rules})
    spark = pages.sparkSession
    keys = parts.select(F.explode(rule_keys(F.col("host"), F.col("path"), lengths)).alias("key"))
    n_keys = keys.agg(F.approx_count_distinct("key")).first()[0]
    cascades = {}
    for verdict in sorted({r.verdict for r in rules}):
        own = sorted({r.key for r in rules if r.verdict == verdict})
        listed = spark.createDataFrame([(k,) for k in own], "key string")
        cascades[verdict] = build_cascade(keys, listed, len(own), n_keys)

    def verdict_of(key: Column) -> Column:
        found = F.lit(None).cast("string")
        for verdict, levels in cascades.items():
            found = F.when(in_cascade(levels, key), F.lit(verdict)).otherwise(found)
        return found

    fits = F.filter(
        F.transform(rule_keys(F.col("host"), F.col("path"), lengths), lambda k: F.struct(k.alias("key"), verdict_of(k).alias("verdict"))),
        lambda f: f["verdict"].isNotNull(),
    )
    return parts.withColumn("_fit", F.get(fits, 0)).select(
        *parts.columns, F.col("_fit.key").alias("rule"), F.coalesce("_fit.verdict", F.lit(default)).alias("verdict")
    )
