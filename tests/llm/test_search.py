"""Ranked search against scores worked out for every document, on small texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from touchledger.llm import search
from touchledger.llm.search import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = [f"w{i}" for i in range(60)] + ["ÉTÉ", "été", "naïve", "9", "x_y", "Über"]


def _terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _expected(docs, queries, top):
    counts = [(i, Counter(_terms(t))) for i, t, *_ in docs]
    counts = [(i, c) for i, c in counts if c]
    total, length = len(counts), sum(sum(c.values()) for _, c in counts)
    having = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item, text in queries:
        wanted.setdefault(item, set()).update(_terms(text))
    out = []
    for item, terms in wanted.items():
        scored = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * total // length
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * having[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if t in c
            )
            if score > 0 and i is not None:
                scored.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(5)
    weights = [1 / (k + 1) for k in range(len(WORDS))]
    docs = [(i, rnd.choice([" ", ", ", "\n"]).join(rnd.choices(WORDS, weights, k=rnd.choice([1, 3, 20, 200])))) for i in range(400)]
    docs += [(400 + i, docs[i % 7][1]) for i in range(60)]  # many equal scores
    docs += [(500, None), (501, ""), (502, "--- ..."), (503, "W0 " * 5000), (None, "w1 w2 w3"), (7, docs[7][1])]
    rnd.shuffle(docs)
    queries = [(i, " ".join(rnd.choices(WORDS, k=rnd.choice([1, 4, 12])))) for i in range(25)]
    return docs, [*queries, (30, None), (31, "unheard of"), (3, "w5 W6"), (3, "w5 W6"), (None, "w7")]


@pytest.mark.parametrize("top", [1, 5, 50, 1000])
def test_every_document_ranks_as_its_score_says(spark, rows, monkeypatch, top):
    docs, queries = rows
    monkeypatch.setattr(search, "QUERY_CHARS", 400)  # several passes
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    found = ranked_search(table, spark.createDataFrame(queries, "item_id long, text string"), top)
    assert sorted(map(tuple, found.collect()), key=repr) == _expected(docs, queries, top)


def test_blocks_pass_on_the_score_to_reach(rows, monkeypatch):
    """Small blocks in one task give what one block gives."""
    import numpy as np

    rnd = np.random.default_rng(2)
    sizes = rnd.integers(0, 6, 300)
    terms = np.concatenate([rnd.choice(9, s, replace=False) for s in sizes])
    counts, lengths = rnd.integers(1, 4, len(terms)), rnd.integers(50, 60, 300)
    wanted, weights = np.arange(9), np.array([900, 700, 500, 300, 100, 50, 20, 5, 0])
    whole, scores = search.Block(np.arange(300), lengths, sizes, terms, counts).search(wanted, weights, 10, 0)
    ends = np.append(0, np.cumsum(sizes))
    best = (np.zeros(0, int), np.zeros(0, int))
    for a in range(0, 300, 50):
        cut = slice(ends[a], ends[a + 50])
        block = search.Block(np.arange(a, a + 50), lengths[a : a + 50], sizes[a : a + 50], terms[cut], counts[cut])
        more = block.search(wanted, weights, 10, int(best[1][-1]) if len(best[1]) == 10 else 0)
        assert not block.scores.any()
        ids, got = np.append(best[0], more[0]), np.append(best[1], more[1])
        order = np.lexsort((ids, -got))[:10]
        best = ids[order], got[order]
    assert best[0].tolist() == whole.tolist() and best[1].tolist() == scores.tolist()


def test_long_texts_are_read_in_parts(monkeypatch):
    monkeypatch.setattr(search, "HELD_BYTES", 7)
    text = "One two; three-FOUR fünf " * 50 + "last"
    assert [t.decode() for part in search._terms(text) for t in part] == _terms(text)


@pytest.mark.parametrize(("docs", "queries"), [([], [(1, "w1")]), ([(1, "w1")], []), ([], [])])
def test_empty_tables(spark, docs, queries):
    found = ranked_search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert found.collect() == []
