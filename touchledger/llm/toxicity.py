"""Toxicity of whole texts, from terms learned from labelled documents.

Terms are words, and beginnings that several words share, which labelled toxic
documents hold far more often than others.  They are found in any text with up
to two letters missing, added or changed (see :mod:`touchledger.llm.spelling`).
How much a misspelled term counts is learned too, because some terms have
harmless words as neighbours.  The words around a term say how it is meant: a
quoted or reported insult counts less than one aimed at the reader.

What a document's terms add up to is turned into a chance by logistic
regression.  Terms, weights and regression come from a bounded number of
labelled documents, chosen by a hash of their ids; near copies among them count
once, or else every word that toxic copies share would look toxic.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from touchledger.llm.spelling import Spellings
from touchledger.llm.words import mix, shingle_sets

# Labelled documents learned from, about so many for each of the two labels, and terms kept.
LEARNED_PER_LABEL, TERMS = 10_000, 2_000

# How unlikely a term's documents must be if labels had nothing to do with it: one chance in exp(12).
CERTAINTY = 12

# Samples of a document's word pairs; two documents that agree in one of them count as copies.
COPY_SAMPLES = 4

# Characters of a text whose words are held at one time.
HELD_CHARS = 1_000_000

# Lengths of the beginnings that may become terms.
BEGINNINGS = range(4, 9)

# Letters and digits; some signs that stand in for letters may be inside a word.
_WORD = re.compile(r"\w(?:[\w*@$!]*\w)?")

_QUOTED = re.compile('"[^"\n]{1,300}"|“[^”\n]{1,300}”|„[^“”\n]{1,300}[“”]|«[^»\n]{1,300}»')

# Words before a term, up to so many, that say who speaks or who is meant.
NEAR_WORDS = 6
REPORTING = frozenset(
    "said says say wrote writes called calls quote quoted word term sagte schrieb nannte zitat wort dit écrit appelé citation dijo escribió llamó cita".split()
)
ADDRESSING = frozenset("you your you're du dich dir euch ihr tu toi vous te vosotros usted ustedes".split())


@dataclass(frozen=True)
class Hit:
    """One place where a term stands; ``context`` is below 1 for quotation and above 1 for abuse."""

    term: int
    word: str
    start: int
    edits: int
    context: float


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` holds a term's weight as written and its weight when misspelled."""

    terms: tuple[str, ...] = ()
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, 2)))
    slope: float = 0.0
    base: float = -30.0

    @cached_property
    def spellings(self) -> Spellings:
        return Spellings(self.terms)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "spellings"}  # each task builds its own

    def hits(self, text: str | None) -> list[Hit]:
        """Every place in the text where a term stands."""
        lower = (text or "").lower()
        found = {w: m for part in _parts(lower) for w in set(_WORD.findall(part)) if (m := self.spellings.find(w))}
        if not found:
            return []
        quoted = [m.span() for m in _QUOTED.finditer(lower)]
        out, before, q = [], deque(maxlen=NEAR_WORDS), 0
        for m in _WORD.finditer(lower):
            if m[0] in found:
                while q < len(quoted) and quoted[q][1] <= m.start():
                    q += 1
                context = 1 - 0.5 * (q < len(quoted) and quoted[q][0] < m.start())
                context += 0.25 * (not ADDRESSING.isdisjoint(before)) - 0.25 * (not REPORTING.isdisjoint(before))
                out.append(Hit(found[m[0]].entry, m[0], m.start(), found[m[0]].edits, context))
            before.append(m[0])
        return out

    def evidence(self, text: str | None) -> float:
        """What the text's terms add up to; more places of the same term add less and less."""
        sums: Counter = Counter()
        for hit in self.hits(text):
            sums[hit.term, min(hit.edits, 1)] += hit.context
        return float(sum(self.weights[key] * np.log2(1 + total) for key, total in sums.items()))

    def score(self, text: str | None) -> float:
        """Chance that the text is toxic."""
        return _chance(self.slope * self.evidence(text) + self.base)


def _chance(x: float | np.ndarray) -> float | np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _parts(text: str) -> Iterator[str]:
    """The text in parts of about ``HELD_CHARS``, cut at blanks."""
    start = 0
    while start < len(text):
        end = text.find(" ", start + HELD_CHARS)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a task's documents, by label, hold each word and beginning."""
    for batch in batches:
        clean, toxic = Counter(), Counter()
        for text, label in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
            words = {w for part in _parts((text.as_py() or "").lower()) for w in _WORD.findall(part)}
            (toxic if label else clean).update(words | {f"{w[:k]}*" for w in words for k in BEGINNINGS if k < len(w)})
        terms = list(clean | toxic)
        yield pa.RecordBatch.from_pydict(
            {"term": pa.array(terms, pa.string()), "clean": pa.array([clean[t] for t in terms], pa.int64()), "toxic": pa.array([toxic[t] for t in terms], pa.int64())}
        )


@F.pandas_udf(ArrayType(LongType()))
def _samples(texts: pd.Series) -> pd.Series:
    """The smallest hashes of each text's word pairs, under several orders of all hashes."""
    orders = np.arange(1, COPY_SAMPLES + 1, dtype=np.uint64)[:, None]
    return pd.Series([mix(pairs ^ mix(orders)).min(axis=1).view(np.int64) if len(pairs) else None for pairs in shingle_sets(texts.to_list(), 2)], dtype=object)


def _without_copies(texts: DataFrame) -> DataFrame:
    """``texts`` without those that share a sample with one of a smaller id."""
    sampled = texts.select("doc_id", F.posexplode(_samples("text")).alias("order", "sample"))
    first = F.min("doc_id").over(Window.partitionBy("order", "sample"))
    copies = sampled.withColumn("first", first).where("doc_id > first").select("doc_id").distinct()
    return texts.join(F.broadcast(copies), "doc_id", "left_anti")  # fewer than the documents learned from


def _choose_terms(found: Sequence[tuple[str, float]]) -> list[str]:
    """The terms to keep of ``(term, toxic documents)``.

    A beginning is kept where no single longer term accounts for most of its
    documents, and then stands for all words that begin with it.
    """
    toxic = dict(found)
    most: Counter = Counter()
    for term, count in found:
        text = term.removesuffix("*")
        for k in BEGINNINGS:
            if k < len(text) or (k == len(text) and term == text):
                most[text[:k]] = max(most[text[:k]], count)
    kept = {t for t in toxic if t.endswith("*") and most[t[:-1]] < 0.8 * toxic[t]}

    def covered(text: str, whole: bool) -> bool:
        return any(f"{text[:k]}*" in kept for k in BEGINNINGS if k < len(text) or (k == len(text) and whole))

    return [t for t, _ in found if (t in kept or not t.endswith("*")) and not covered(t.removesuffix("*"), not t.endswith("*"))]


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = LEARNED_PER_LABEL, terms: int = TERMS) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``).

    Labels other than 0 and 1 are passed over, and a document with both counts
    as toxic.  Where there are more than ``per_label`` documents of a label, about
    that many are learned from.  Without a document of each label, every text gets the same
    score: the share of toxic ones among those labelled, or 0 without any.
    """
    labelled = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    counts = dict(labelled.groupBy("toxic").count().collect())
    lot = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    drawn = [labelled.where((F.col("toxic") == label) & (lot < 1_000_000 * per_label // count)) for label, count in counts.items()]
    if not drawn:
        return ToxicityModel()
    chosen = F.broadcast(reduce(DataFrame.union, drawn))  # about per_label rows of each label
    texts = _without_copies(docs.select("doc_id", "text").join(chosen, "doc_id")).persist()
    try:
        sizes = dict(texts.groupBy("toxic").count().collect())
        if len(sizes) < 2:
            return ToxicityModel(base=30.0 if 1 in sizes else -30.0)
        return _fit(texts, sizes, terms)
    finally:
        texts.unpersist()


def _fit(texts: DataFrame, sizes: dict[int, int], terms: int) -> ToxicityModel:
    # Terms come from most of the documents, the regression from the others, where chance finds don't repeat.
    apart = F.pmod(F.xxhash64("doc_id", F.lit("apart")), F.lit(4)) == 0
    counted = texts.where(~apart).select("text", "toxic").mapInArrow(_candidates, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    weight = F.log((F.col("toxic") + 0.5) / (sizes[1] + 1)) - F.log((F.col("clean") + 0.5) / (sizes[0] + 1))
    total, share = F.col("clean") + F.col("toxic"), sizes[1] / sum(sizes.values())
    surprise = F.col("toxic") * F.log(F.col("toxic") / (total * share))
    surprise += F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (total * (1 - share)))).otherwise(0)
    telling = counted.withColumn("weight", weight).where((F.col("toxic") > 0) & (F.col("weight") > 2) & (surprise > CERTAINTY))
    best = telling.orderBy(F.desc(F.col("toxic") * F.col("weight")), "term").limit(4 * terms).collect()
    weights = {r["term"]: r["weight"] for r in best}
    kept = tuple(_choose_terms([(r["term"], r["toxic"]) for r in best])[:terms])
    exact = np.array([weights[t] for t in kept])
    plain = ToxicityModel(kept, np.stack([exact, exact], axis=1))

    @F.pandas_udf("array<int>")
    def misspelled(column: pd.Series) -> pd.Series:
        return pd.Series([sorted({h.term for h in plain.hits(t) if h.edits}) for t in column], dtype=object)

    seen = np.zeros((len(kept), 2))
    for term, toxic, count in texts.select(F.explode(misspelled("text")).alias("term"), "toxic").groupBy("term", "toxic").count().collect():
        seen[term, toxic] = count
    # A misspelling never seen has half the term's weight.
    share = 1 / min(sizes.values())
    near = np.log(seen[:, 1] / sizes[1] + share) - np.log(seen[:, 0] / sizes[0] + share * np.exp(-exact / 2))
    model = ToxicityModel(kept, np.stack([exact, np.clip(near, 0, exact)], axis=1))
    rows = texts.where(apart).select(F.pandas_udf(lambda c: c.map(model.evidence), "double")(F.coalesce("text", F.lit(""))), "toxic").collect()
    slope, base = _regression(np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), sizes[1] / sum(sizes.values()))
    return ToxicityModel(kept, model.weights, slope, base)


def _regression(x: np.ndarray, y: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and base of the chance of ``y``, held near slope 0 and the given share where rows are few."""
    rows = np.stack([x, np.ones(len(x))], axis=1)
    middle = np.array([0.0, np.log(share / (1 - share))])

    def loss(at: np.ndarray) -> float:
        z = rows @ at
        return float(np.sum(np.logaddexp(0, z) - y * z) + np.sum((at - middle) ** 2) / 2)

    at = middle
    for _ in range(50):
        p = _chance(rows @ at)
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + np.eye(2)
        step = np.linalg.solve(curve, rows.T @ (p - y) + at - middle)
        while np.abs(step).max() > 1e-9 and loss(at - step) > loss(at):
            step = step / 2
        if np.abs(step).max() <= 1e-9:
            break
        at = at - step
    return max(0.0, float(at[0])), float(at[1])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Chance that each text is toxic; a null text counts as empty."""
    return F.pandas_udf(lambda texts: texts.map(model.score, na_action=None), "double")(text)


def toxic_terms(text: Column, model: ToxicityModel) -> Column:
    """The terms found in each text, as ``array<struct(term, word, start, edits, context)>``."""
    fields = "term string, word string, start int, edits int, context double"

    @F.pandas_udf(f"array<struct<{fields.replace(' ', ':').replace(',:', ',')}>>")
    def find(texts: pd.Series) -> pd.Series:
        found = ([{"term": model.terms[h.term], "word": h.word, "start": h.start, "edits": h.edits, "context": h.context} for h in model.hits(t)] for t in texts)
        return pd.Series(list(found), dtype=object)

    return find(text)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of all ids that is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def score_toxicity(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document, learned from labelled ones that aren't held out.

    ``predicted`` is 1 from a score of ``least`` on.  A document without an id
    is scored and never learned from.
    """
    model = fit_toxicity(docs.where(~held_out(F.col("doc_id"))), labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))
