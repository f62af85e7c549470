"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts are reduced to lower-case letters and single spaces; their n-grams of
one to three characters are hashed, weighted by TF-IDF and scaled to length
one.  The document frequencies count every labelled text.  The model is
trained on a bounded number of texts per language, chosen by a hash of their
id, and its chances are calibrated by a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.llm.columns import unused
from touchledger.llm.softmax import WIDTH, Row, Softmax, fit, letters_only, ngram_counts

UNDETERMINED = "und"

# Texts per language that the model is trained on; more are counted but not trained on.
TRAINED_PER_LANGUAGE = 500


@dataclass(frozen=True)
class LanguageModel:
    rarity: np.ndarray
    softmax: Softmax | None

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or self.softmax is None or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        chances = self.softmax.chances(*_row(text, self.rarity))
        best = int(np.argmax(chances))
        return self.softmax.classes[best], float(chances[best])


def _row(text: str, rarity: np.ndarray) -> Row:
    counts = ngram_counts(letters_only(text))
    places = np.flatnonzero(counts)
    values = counts[places] * rarity[places]
    return places, values / max(1e-12, float(np.sqrt(values @ values)))


def _frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many texts of this task hold each n-gram; ``place`` -1 counts the texts."""
    found, texts = np.zeros(WIDTH, dtype=np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            found += ngram_counts(letters_only(text)) > 0
            texts += 1
    places = np.flatnonzero(found)
    yield pd.DataFrame({"place": np.append(places, -1), "texts": np.append(found[places], texts)})


def fit_languages(labelled: DataFrame, per_language: int = TRAINED_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``doc_id, text, lang``; rows with a null text or language are passed over.

    Without any labelled row the model answers ``und`` for every text.
    """
    known = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    counted = known.select("text").mapInPandas(_frequencies, "place int, texts long").groupBy("place").agg(F.sum("texts").alias("texts"))
    found = {r["place"]: r["texts"] for r in counted.collect()}  # one row per hashed n-gram: WIDTH + 1 at most
    total = found.pop(-1, 0)
    rarity = np.full(WIDTH, np.log(1 + total) + 1)
    for place, texts in found.items():
        rarity[place] = np.log((1 + total) / (1 + texts)) + 1
    chosen = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ranked = known.withColumn("_n", F.row_number().over(chosen)).where(F.col("_n") <= per_language).orderBy("_n", "lang")

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = [_row(t, rarity) for t in batch["text"]]
            yield pd.DataFrame({
                "lang": batch["lang"],
                "places": [p.astype(np.int32) for p, _ in vectors],
                "values": [v.astype(np.float32) for _, v in vectors],
            })

    sample = ranked.select("text", "lang").mapInPandas(rows, "lang string, places array<int>, values array<float>").collect()
    if not sample:
        return LanguageModel(rarity, None)
    vectors = [(np.array(r["places"], dtype=np.int64), np.array(r["values"])) for r in sample]
    return LanguageModel(rarity, fit(vectors, [r["lang"] for r in sample], WIDTH))


def language_of(text: Column, model: LanguageModel) -> Column:
    """``struct(lang, score)`` of a text column: the likeliest language and its calibrated chance.

    A null text, or one without any letter, is ``und`` with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` of every document, learned from the rows that aren't held out."""
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def in_known_language(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` whose language is recognised with a chance of ``least`` or more."""
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = unused(docs, "found")
    known = (F.col(found)["lang"] != UNDETERMINED) & (F.col(found)["score"] >= least)
    return docs.withColumn(found, language_of(F.col("text"), model)).where(known).drop(found)
