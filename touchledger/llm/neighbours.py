"""Nearest vectors by cosine, found along several shifted Hilbert curves.

Vectors are projected to a few dimensions, laid on a grid, shifted, and sorted
along a Hilbert curve; this is done several times with other projections and
shifts.  Each curve is cut into blocks of about equal size.  A query meets the
blocks around its own place on every curve, and what they find is merged and
ranked by the true cosine of the whole vectors.  The width of that window is
a share of the curve, so recall stays the same as the table grows; vectors
without any structure need a wide one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.llm.hilbert import hilbert_keys
from touchledger.sources.sinks import ensure_checkpoint_dir

CURVES, AXES, BITS = 8, 3, 10

# Share of each curve that a query is held against.
WINDOW = 0.2

# Vectors that fit the grids, chosen by a hash of their id, and vectors or queries in one block.
FITTED, BLOCK = 4096, 4096


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null, not empty, no null or infinite part, not all zero."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


class Curves:
    """The projections, grids and shifts, fitted on a sample of vectors."""

    def __init__(self, sample: np.ndarray, seed: int = 5):
        rng = np.random.default_rng(seed)
        width = sample.shape[1]
        axes = min(AXES, width)
        self.turns = [np.linalg.qr(rng.normal(size=(width, axes)))[0] for _ in range(CURVES)]
        steps = np.linspace(0, 1, (1 << BITS) + 1)[1:-1]
        self.edges = [np.quantile(sample @ t, steps, axis=0) for t in self.turns]
        self.shifts = rng.integers(0, 1 << BITS, size=(CURVES, axes))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """The place of each vector (row) on each curve (column)."""
        out = []
        for turn, edges, shift in zip(self.turns, self.edges, self.shifts, strict=True):
            flat = vectors @ turn
            cells = np.stack([np.searchsorted(edges[:, i], flat[:, i]) for i in range(flat.shape[1])], axis=1)
            out.append(hilbert_keys(cells + shift, BITS + 1))
        return np.stack(out, axis=1)


def _best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of one block for each query."""
    found = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(rows):
        a, b = np.stack(queries["vector"].to_numpy()), np.stack(rows["vector"].to_numpy())
        a, b = a.astype(np.float64), b.astype(np.float64)
        size_a, size_b = np.sqrt((a * a).sum(axis=1)), np.sqrt((b * b).sum(axis=1))
        ids = rows["vec_id"].to_numpy()
        for start in range(0, len(a), 512):
            part = slice(start, start + 512)
            near = (a[part] @ b.T) / size_b / size_a[part, None]
            near[queries["query_id"].to_numpy()[part, None] == ids[None, :]] = -np.inf
            least = np.partition(near, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
            at, to = np.nonzero((near >= least[:, None] - 1e-9) & np.isfinite(near))
            # Products are summed row by row here, so equal vectors get equal scores wherever they stand.
            exact = (a[at + start] * b[to]).sum(axis=1) / (size_a[at + start] * size_b[to])
            order = np.lexsort((ids[to], -exact, at))
            at, to, exact = at[order], to[order], exact[order]
            place = np.arange(len(at)) - np.searchsorted(at, at)
            keep = place < k
            found["query_id"].append(queries["query_id"].to_numpy()[at[keep] + start])
            found["vec_id"].append(ids[to[keep]])
            found["score"].append(exact[keep])
    return pd.DataFrame({c: np.concatenate(v) if v else [] for c, v in found.items()}).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, window: float = WINDOW) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest other vectors found for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the rows
    to search for.  Vectors that are null, zero, or hold a null or infinite
    part take no part, nor do those of another length than most.  Of equal
    scores the smaller id comes first.  Of many equal vectors only the
    ``k + 1`` with the smallest ids can be among the nearest, so only these are
    kept as candidates; nothing is lost by it.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    sound = vectors.where(F.col("vec_id").isNotNull() & usable("embedding")).withColumn("_query", F.coalesce(is_query, F.lit(False)))
    sound = sound.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), "_query")
    lengths = sound.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sound = sound.where(F.size("vector") == lengths["n"])
    total, asked = sound.agg(F.count(F.lit(1)), F.count_if("_query")).first()
    sample = sound.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED).select("vector").toPandas()
    curves = Curves(_unit(sample["vector"]))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(places=list(curves.keys(_unit(batch["vector"])))) if len(batch) else batch.assign(places=[])

    placed = sound.mapInPandas(place, "vec_id long, vector array<double>, _query boolean, places array<long>").checkpoint()
    blocks = max(math.ceil(total / BLOCK), math.ceil(2 / window))
    reach = math.ceil(window * blocks / 2)
    steps = [i / blocks for i in range(1, blocks)]
    # blocks - 1 numbers per curve: one for every BLOCK vectors.
    cuts = placed.agg(*[F.percentile_approx(F.col("places")[c], steps, 20 * blocks).alias(f"c{c}") for c in range(CURVES)]).first()
    cuts = [np.array(c, dtype=np.int64) for c in cuts]

    @F.pandas_udf("array<int>")
    def block_of(places: pd.Series) -> pd.Series:
        rows = np.stack(places.to_numpy()) if len(places) else np.zeros((0, CURVES), dtype=np.int64)
        return pd.Series(list(np.stack([np.searchsorted(cuts[c], rows[:, c]) for c in range(CURVES)], axis=1).astype(np.int32)))

    parts = max(1, math.ceil(asked * window / BLOCK))
    first_copies = Window.partitionBy("vector").orderBy("vec_id")
    rows = placed.withColumn("_copy", F.row_number().over(first_copies)).where(F.col("_copy") <= k + 1)
    rows = rows.select("vec_id", "vector", F.posexplode(block_of("places")).alias("curve", "block"))
    rows = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    # At either end of a curve the window moves inward, so that it is never narrower.
    low = F.greatest(F.lit(0), F.least(F.col("own") - reach, F.lit(blocks - 1 - 2 * reach)))
    queries = placed.where("_query").select(F.col("vec_id").alias("query_id"), "vector", F.posexplode(block_of("places")).alias("curve", "own"))
    queries = queries.select(
        "query_id", "vector", "curve", F.explode(F.sequence(low, F.least(low + 2 * reach, F.lit(blocks - 1)))).alias("block"),
        F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int").alias("part"),
    )
    keys = ["curve", "block", "part"]
    found = queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(
        lambda q, r: _best(q, r, k), "query_id long, vec_id long, score double"
    )
    ranked = found.distinct().withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
