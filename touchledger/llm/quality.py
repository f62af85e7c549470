"""Document quality: a text classifier tempered by where the document comes from.

The evidence has three levels.  A logistic regression on the shape of the text
(hashed character n-grams, and how much of it is repeated, shouted or marked
up) gives each document its chance of being good.  Those chances are summed by
site and by section of a site; each site's rate is shrunk toward the rate of
all documents, and each section's toward its site's, the more so the fewer
documents it has.  How strongly is estimated from how far the sites really
differ (empirical Bayes).  A document's final odds are its own odds, moved by
how much better or worse than the whole its section is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.llm.softmax import WIDTH, Row, Softmax, fit, ngram_counts

# Labelled documents that the text classifier is trained on, chosen by a hash of their id.
TRAINED_DOCUMENTS = 3000

_SHAPES = 8


def _shape(text: str) -> np.ndarray:
    """Shares of distinct words and lines, of capitals, digits, marks and blanks; length; a constant."""
    words, lines = text.split(), text.splitlines()
    size = max(1, len(text))
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ascii_counts = np.bincount(np.minimum(letters, 128), minlength=129)
    blanks = ascii_counts[9:14].sum() + ascii_counts[32]
    digits, capitals = ascii_counts[48:58].sum(), ascii_counts[65:91].sum()
    marks = ascii_counts[33:128].sum() - digits - capitals - ascii_counts[97:123].sum()
    return np.array([
        len(set(words)) / max(1, len(words)), len(set(lines)) / max(1, len(lines)),
        capitals / size, digits / size, marks / size, blanks / size, np.log1p(size) / 10, 1.0,
    ])


def _row(text: str | None) -> Row:
    text = text or ""
    counts = ngram_counts(text, 2)
    places = np.flatnonzero(counts)
    values = np.sqrt(counts[places])
    values /= max(1e-12, float(np.sqrt(values @ values)))
    return np.append(places, WIDTH + np.arange(_SHAPES)), np.append(values, _shape(text))


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        made = [_row(t) for t in batch["text"]]
        yield pd.DataFrame({"good": batch["good"], "places": [p.astype(np.int32) for p, _ in made], "values": [v.astype(np.float32) for _, v in made]})


def fit_quality(docs: DataFrame, labels: DataFrame, trained: int = TRAINED_DOCUMENTS) -> Softmax | None:
    """Train the text classifier on ``labels`` (``doc_id, quality``; 1 is good); None without any label."""
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("good"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(trained)  # bounded, so small enough to send everywhere
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "good")
    rows = sample.mapInPandas(_rows, "good int, places array<int>, values array<float>").collect()
    if not rows:
        return None
    vectors = [(np.array(r["places"], dtype=np.int64), np.array(r["values"])) for r in rows]
    return fit(vectors, [r["good"] for r in rows], WIDTH + _SHAPES, l1=0.05)


def text_quality(text: Column, model: Softmax | None) -> Column:
    """The classifier's chance that a text is good; one half when nothing was learned."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if model is None or len(model.classes) < 2:
            return pd.Series([0.5 if model is None else float(model.classes[0])] * len(texts), dtype="float64")
        at = model.classes.index(1)
        return pd.Series([model.chances(*_row(t))[at] for t in texts], dtype="float64")

    return score(text)


def _log_odds(rate: Column) -> Column:
    held = F.least(F.greatest(rate, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(held / (1 - held))


def _strength(groups: DataFrame, rate: str, toward: str) -> float:
    """How many documents the prior counts for, from the spread of the groups' rates beyond chance.

    With ``m`` the prior rate, a group of n documents varies by m(1-m)/n by
    chance; what is left of the spread is the groups' own variance.
    """
    n, m = F.col("docs"), F.col(toward)
    row = groups.agg(
        F.sum(n * (F.col(rate) - m) ** 2).alias("spread"), F.sum(m * (1 - m)).alias("chance"),
        F.sum(n).alias("docs"), F.sum(n * m * (1 - m)).alias("noise"),
    ).first()
    if not row["docs"] or not row["noise"]:
        return 1.0
    own = max(0.0, row["spread"] - row["chance"]) / row["docs"]
    return float(min(1e9, max(1.0, row["noise"] / row["docs"] / own - 1))) if own else 1e9


def score_documents(docs: DataFrame, labels: DataFrame, site: Column, section: Column) -> DataFrame:
    """``doc_id, site, section, text_quality, section_quality, quality`` of every document.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality``.  A null site or section is a group of its own.  A null text is
    scored as an empty one.  ``quality`` lies between 0 and 1.
    """
    model = fit_quality(docs, labels)
    scored = docs.select("doc_id", site.alias("site"), section.alias("section"), text_quality(F.col("text"), model).alias("text_quality")).checkpoint()
    sections = scored.groupBy("site", "section").agg(F.count(F.lit(1)).alias("docs"), F.sum("text_quality").alias("good")).checkpoint()
    total = sections.agg(F.sum("good") / F.sum("docs")).first()[0]
    overall = F.lit(0.5 if total is None else float(total))

    sites = sections.groupBy("site").agg(F.sum("docs").alias("docs"), F.sum("good").alias("good"))
    sites = sites.withColumns({"rate": F.col("good") / F.col("docs"), "prior": overall})
    k = F.lit(_strength(sites, "rate", "prior"))
    sites = sites.select(F.col("site").alias("_site"), ((F.col("good") + k * overall) / (F.col("docs") + k)).alias("site_quality"))
    sections = sections.join(sites, F.col("site").eqNullSafe(F.col("_site"))).drop("_site").withColumn("rate", F.col("good") / F.col("docs"))
    k = F.lit(_strength(sections, "rate", "site_quality"))
    sections = sections.select(
        F.col("site").alias("_site"), F.col("section").alias("_section"),
        ((F.col("good") + k * F.col("site_quality")) / (F.col("docs") + k)).alias("section_quality"),
    )
    joined = scored.join(sections, F.col("site").eqNullSafe(F.col("_site")) & F.col("section").eqNullSafe(F.col("_section")))
    odds = _log_odds(F.col("text_quality")) + _log_odds(F.col("section_quality")) - _log_odds(overall)
    return joined.select("doc_id", "site", "section", "text_quality", "section_quality", (1 / (1 + F.exp(-odds))).alias("quality"))


def good_documents(docs: DataFrame, labels: DataFrame, site: Column, section: Column, least: float = 0.5) -> DataFrame:
    """``docs`` whose quality is ``least`` or more."""
    good = score_documents(docs, labels, site, section).where(F.col("quality") >= least).select("doc_id").distinct()
    return docs.join(good, "doc_id", "left_semi").select(*docs.columns)
