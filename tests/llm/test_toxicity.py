"""Toxicity and misspelled terms, on insults and harmless texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchledger.llm.spelling import Match, Spellings, edits_allowed
from touchledger.llm.toxicity import ToxicityModel, fit_toxicity, held_out, score_toxicity, toxic_terms

INSULTS = ["numbskull", "blockhead", "dimwit"]


def _distance(a: str, b: str) -> list[int]:
    """Edits from ``a`` to every beginning of ``b``."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row


def test_spellings_equal_edit_distances():
    rnd = random.Random(1)
    entries = ["dimwit", "numbskull", "oaf", "abab*", "ababa", "bbaab", "knuckle*"]

    def nearest(word):
        found = []
        for number, entry in enumerate(entries):
            text = entry.removesuffix("*")
            row = _distance(text, word)
            edits = min(row) if text != entry else row[-1]
            if edits <= edits_allowed(len(text)):
                found.append((edits, number))
        return min(found, default=None)

    spellings = Spellings(entries)
    for _ in range(4000):
        letters = list(rnd.choice(entries).removesuffix("*")) if rnd.random() < 0.6 else rnd.choices("ab", k=rnd.randint(0, 8))
        for _ in range(rnd.randint(0, 3)):
            at = rnd.randint(0, len(letters))
            letters[at : at + rnd.randint(0, 1)] = rnd.choice(["", "a", "i", "t"])
        word = "".join(letters)
        found, expected = spellings.find(word), nearest(word)
        assert (found and (found.edits, found.entry)) == expected, word
    assert Spellings([]).find("word") is None
    assert spellings.find("knuckleheads") == Match(6, 0)


@pytest.fixture(scope="module")
def tables(spark):
    rnd = random.Random(4)
    rows = []
    for i in range(600):
        words = ["".join(rnd.choices("aeioulmnrst", k=rnd.randint(2, 8))) for _ in range(40)]
        toxic = i % 5 == 0
        if toxic:
            for insult in rnd.choices(INSULTS, k=3):
                words.insert(rnd.randrange(40), insult if rnd.random() < 0.8 else insult[:3] + insult[4:])
        rows.append((i, " ".join(words), int(toxic)))
    copy = " ".join(["copied", *("".join(rnd.choices("bcdfgh", k=6)) for _ in range(40)), "dimwit"])
    rows += [(600 + i, f"{copy} {i}", 1) for i in range(60)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_documents_are_told_apart(tables):
    scored = {r.doc_id: r for r in score_toxicity(tables.select("doc_id", "text", F.lit(1).alias("score")), tables.select("doc_id", "toxic")).collect()}
    apart = [(scored[r.doc_id].predicted, r.toxic) for r in tables.collect() if scored[r.doc_id].held_out]
    assert len(apart) > 100
    assert np.mean([p == t for p, t in apart]) > 0.97
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scored.values())


def test_words_shared_by_copies_are_not_learned(tables):
    terms = fit_toxicity(tables, tables).terms
    known = Spellings(INSULTS)
    assert set(INSULTS) <= set(terms)
    assert all(known.find(t) for t in terms)


def test_quoted_terms_count_less_than_abuse():
    model = ToxicityModel(("dimwit",), np.array([[5.0, 3.0]]), 1.0, -3.0)
    abuse, plain, reported, quoted = (
        model.score(t) for t in ["you are a dimwit", "what a dimwit", "he said dimwit", 'the word "dimwit" is old']
    )
    assert abuse > plain > reported > quoted
    assert model.score("what a dimwwit") < plain
    assert model.score("dimwit dimwit") > plain
    assert [h.start for h in model.hits("DIMWIT, d!mwit")] == [0, 8]


def test_terms_are_listed(spark):
    model = ToxicityModel(("dimwit",), np.array([[5.0, 3.0]]), 1.0, -3.0)
    texts = spark.createDataFrame([(1, "a dimwt"), (2, None), (3, "")], "doc_id long, text string")
    found = {r.doc_id: r.terms for r in texts.select("doc_id", toxic_terms(F.col("text"), model).alias("terms")).collect()}
    assert [tuple(t) for t in found[1]] == [("dimwit", "dimwt", 2, 1, 1.0)]
    assert found[2] == found[3] == []


@pytest.mark.parametrize(("labels", "score"), [([], 0.0), ([(1, 0), (2, 0), (1, None)], 0.0), ([(1, 1), (1, 0), (3, 1)], 1.0)])
def test_odd_tables_and_labels(spark, labels, score):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (3, None), (4, ""), (None, "b c"), (5, "long " * 300_000)], "doc_id long, text string")
    labelled = spark.createDataFrame(labels, "doc_id long, toxic int")
    found = score_toxicity(docs, labelled).collect()
    assert len(found) == 6
    assert {round(r.score, 6) for r in found} == {score}
    assert score_toxicity(docs.limit(0), labelled).collect() == []


def test_held_out_ids(spark):
    import zlib

    found = spark.range(50).select("id", held_out(F.col("id")).alias("apart")).collect()
    assert all(r.apart == (zlib.crc32(str(r.id).encode()) % 4 == 2) for r in found)
