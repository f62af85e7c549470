"""Ranked lexical search: the best documents for each of a set of queries.

A first pass over the documents counts the queries' terms and writes these
counts as a small index, from which the statistics over all documents follow.
The index is then searched in parallel, every task ranking its own documents
term at a time, rarest term first.  A document gets an accumulator when one of
its terms comes up.  Once the terms that are left can't lift a new document to
the score that the last place has already, no more accumulators are made, and
the remaining terms only complete the scores of documents that have one.  So
frequent terms, which weigh little, are looked up for few documents, and the
result is still exact.  The best of each task are ranked together at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchledger.llm.files import new_folder

# Characters of query text searched in one pass; more queries take more passes.
QUERY_CHARS = 20_000_000

# Bytes of one text held as words at a time, and counted terms ranked at a time.
HELD_BYTES, HELD_COUNTS = 4_000_000, 2_000_000

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; only A-Z are lower-cased.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _terms(text: str | None) -> Iterator[list[bytes]]:
    """The text's terms in lists of bounded size."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + HELD_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def write_index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts`` of every document with a term, written to shared storage and read back.

    ``n`` counts all terms with repeats; ``terms`` holds the numbers of those in the vocabulary.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"]:
                found: Counter = Counter()
                size = 0
                for words in _terms(text.as_py()):
                    size += len(words)
                    found.update(map(vocabulary.get, words))
                found.pop(None, None)
                sizes.append(size)
                terms.append(np.fromiter(found.keys(), np.int32, len(found)))
                counts.append(np.fromiter(found.values(), np.int64, len(found)))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"],
                    "n": pa.array(sizes, pa.int64()),
                    "terms": pa.array(terms, pa.list_(pa.int32())),
                    "counts": pa.array(counts, pa.list_(pa.int64())),
                }
            )

    folder = new_folder(docs.sparkSession, "search")
    index = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")
    index.where("n > 0").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


class Block:
    """Some documents' counts, by term."""

    def __init__(self, doc_ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        """``lengths`` is each document's scaled length, ``sizes`` its number of entries in ``terms`` and ``counts``."""
        order = np.argsort(doc_ids, kind="stable")
        self.doc_ids = doc_ids[order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        docs = np.repeat(place, sizes)
        by_term = np.lexsort((docs, terms))
        self.docs = docs[by_term]
        self.shares = 1_000_000_000 * counts // (1000 * counts + 20 * np.repeat(lengths, sizes))
        self.shares = self.shares[by_term]
        self.terms, first = np.unique(terms[by_term], return_index=True)
        self.bounds = np.append(first, len(by_term))
        self.most = np.maximum.reduceat(self.shares, first) if len(first) else first
        self.scores = np.zeros(len(doc_ids), np.int64)

    def search(self, terms: np.ndarray, weights: np.ndarray, top: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``top`` best documents, best first, of those scoring ``bar`` or more and above 0.

        ``terms`` come rarest first.  Documents that can't reach ``bar`` may be left out early.
        """
        at = np.searchsorted(self.terms, terms)
        known = at < len(self.terms)
        known[known] = self.terms[at[known]] == terms[known]
        at, weights = at[known], weights[known]
        # The most that a document can still gain from a term and all later ones.
        rest = np.append(np.cumsum((weights * self.most[at])[::-1])[::-1], 0)
        held = np.zeros(0, np.int64)
        for k, (term, weight) in enumerate(zip(at, weights, strict=True)):
            docs, shares = self._entries(term)
            if rest[k] >= bar:
                new = docs[self.scores[docs] == 0]
                self.scores[docs] += weight * shares
                held = np.append(held, new[self.scores[new] > 0])
                if len(held) >= top:
                    bar = max(bar, int(np.partition(self.scores[held], -top)[-top]))
            else:
                held = self._drop(held, bar - rest[k])
                entry = np.searchsorted(docs, held)
                entry[entry == len(docs)] = 0
                found = docs[entry] == held
                self.scores[held[found]] += weight * shares[entry[found]]
        scores = self.scores[held]
        self.scores[held] = 0
        best = np.lexsort((held, -scores))
        best = best[scores[best] >= max(bar, 1)][:top]
        return self.doc_ids[held[best]], scores[best]

    def _entries(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.bounds[term], self.bounds[term + 1])
        return self.docs[span], self.shares[span]

    def _drop(self, held: np.ndarray, least: int) -> np.ndarray:
        """Give up the accumulators below ``least``."""
        low = self.scores[held] < least
        self.scores[held[low]] = 0
        return held[~low]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """The index in blocks of bounded size."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += len(batch["terms"].flatten()) + len(batch)
        if size >= HELD_COUNTS:
            yield _block(held)
            held, size = [], 0
    if held:
        yield _block(held)


def _block(batches: list[pa.RecordBatch]) -> Block:
    table = pa.Table.from_batches(batches).combine_chunks()

    def flat(name: str) -> np.ndarray:
        return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table[name].chunks] or [np.zeros(0, np.int64)])

    sizes = np.concatenate([c.value_lengths().to_numpy(zero_copy_only=False) for c in table["terms"].chunks] or [np.zeros(0, np.int64)])
    return Block(table["doc_id"].to_numpy(), table["length"].to_numpy(), sizes, flat("terms"), flat("counts"))


def _search_pass(docs: DataFrame, queries: dict[object, set[bytes]], top: int) -> DataFrame:
    """``query, doc_id, score`` of each task's best documents; ``query`` is the place in ``queries``."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*queries.values())))}
    index = write_index(docs, vocabulary)
    total, length = index.agg(F.count("*"), F.sum("n")).first()
    held = index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # one row per query term at most
    having = np.zeros(len(vocabulary), np.int64)
    for term, count in held:
        having[term] = count
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * int(df) + 1))) for df in having], np.int64)
    wanted = []
    for terms in queries.values():
        own = np.array(sorted((vocabulary[t] for t in terms), key=lambda t: (having[t], t)), np.int64)
        wanted.append((own, weight[own]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(wanted)
        for block in _blocks(batches):
            for i, (terms, weights) in enumerate(wanted):
                ids, scores = best[i]
                more_ids, more_scores = block.search(terms, weights, top, int(scores[-1]) if len(scores) == top else 0)
                ids, scores = np.append(ids, more_ids), np.append(scores, more_scores)
                order = np.lexsort((ids, -scores))[:top]
                best[i] = ids[order], scores[order]
        yield pa.RecordBatch.from_pydict(
            {
                "query": pa.array(np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best]), pa.int32()),
                "doc_id": pa.array(np.concatenate([ids for ids, _ in best]), pa.int64()),
                "score": pa.array(np.concatenate([scores for _, scores in best]), pa.int64()),
            }
        )

    # Whole numbers of up to 38 digits: the product may not fit 64 bits.
    scaled = F.expr(f"cast(50 + (cast(50 as decimal(2, 0)) * n * cast({total} as decimal(18, 0))) div {length or 1} as long)")
    return index.where("doc_id is not null").select("doc_id", scaled.alias("length"), "terms", "counts").mapInArrow(search, "query int, doc_id long, score long")


def ranked_search(docs: DataFrame, queries: DataFrame, top: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` best of ``docs`` (``doc_id, text``) for each of ``queries`` (``item_id, text``).

    A term's weight grows with its rarity, ``floor(1000 ln((2N + 2) / (2df + 1)))``, and its
    share of a document's score with its count there, less so in longer
    documents.  Only scores above 0 are listed; equal scores are ranked by
    ascending ``doc_id``.

    Null texts have no terms.  Rows of ``queries`` with the same ``item_id``
    (or without one) count as one query.  Every row of ``docs`` is a document
    of its own; one without an id counts in the statistics but isn't listed.
    """
    spark = docs.sparkSession
    texts = queries.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    passes = max(1, -(-(texts.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS))
    found = []
    for k in range(passes):
        wanted: dict[object, set[bytes]] = {}
        for item, text in texts.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).toLocalIterator():  # about QUERY_CHARS
            wanted.setdefault(item, set()).update(*_terms(text))
        if wanted:
            names = spark.createDataFrame(list(enumerate(wanted)), f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
            found.append(_search_pass(docs, wanted, top).join(F.broadcast(names), "query").drop("query"))
    if not found:
        return queries.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.union(more)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return ranked.withColumn("rank", place).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
