"""Fill-in-the-middle texts against a plain version, on small texts made up for the test."""

from __future__ import annotations

import hashlib
import re

import pytest

from touchledger.llm import infill
from touchledger.llm.infill import fill_in_middle, original_text

TEXTS = [
    None, "", "\n", "\n\n\n", "one line", "one\ntwo", "one\ntwo\n", "é\n😀\n\nü", "holds <S> already\nx", "<P>", "a<\nS><\nP>\n<", "a\r\nb\x00\nc",
    "long\n" * 3000 + "end", "x" * 40_000, "same\ntext", "same\ntext",
]


def _expected(doc_id, text, seed, rate, suffix_first):
    text = text or ""
    digits = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[8 * k : 8 * k + 8], 16) for k in range(4)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < suffix_first:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("seed", "rate", "suffix_first"), [(7, 100, 50), (3, 60, 20)])
def test_texts_are_rearranged_and_read_back(spark, monkeypatch, seed, rate, suffix_first):
    rows = [(i if i != 6 else None, t, "kept", 5) for i, t in enumerate(TEXTS * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, n int")
    made = fill_in_middle(docs, seed, rate, suffix_first)
    assert made.columns == ["doc_id", "text", "row", "n", "form", "prefix_chars", "middle_chars", "output"]
    found = made.withColumn("restored", original_text(made.output, made.form)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _expected(r.doc_id, r.text, seed, rate, suffix_first)
        assert r.restored == (r.text or "")
        assert r.row == "kept"
    assert {r.form for r in found} == {"plain", "spm", "psm"}


def test_batches_are_cut_into_runs_of_bounded_size(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(infill, "HELD_BYTES", 10)
    texts = pa.array(["a" * 4, "b" * 5, "c" * 30, "", "d"])
    assert list(infill._runs(texts)) == [(0, 2), (2, 3), (3, 5)]


def test_no_documents(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
