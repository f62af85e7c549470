"""Shapley credit against coalition enumeration; Markov removal effects on a known chain."""

from __future__ import annotations

import itertools
import math
import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from touchledger.plans import channel_models as M

TOUCHES_DDL = "job_id bigint, jobs_total_revenue decimal(38,9), touch_placement string, position int, touches bigint"


def _shapley_by_enumeration(jobs):
    players = sorted({p for _, _, ps in jobs for p in ps})
    n = len(players)

    def worth(coalition):
        return sum(float(rev) for _, rev, ps in jobs if set(ps) <= coalition)

    out = {}
    for p in players:
        others = [q for q in players if q != p]
        total = 0.0
        for k in range(n):
            for s in itertools.combinations(others, k):
                weight = math.factorial(k) * math.factorial(n - k - 1) / math.factorial(n)
                total += weight * (worth(set(s) | {p}) - worth(set(s)))
        out[p] = total
    return out


def test_shapley_matches_enumeration(spark):
    rnd = random.Random(7)
    jobs = []
    for j in range(30):
        ps = [rnd.choice(["A", "B", "C", "D", None]) for _ in range(rnd.randint(1, 4))]
        jobs.append((j, Decimal(rnd.choice(["10", "35.5", "0"])), ps))
    rows = [(j, rev, p, i + 1, len(ps)) for j, rev, ps in jobs for i, p in enumerate(ps)]
    got = {r.placement: float(r.shapley_revenue) for r in M.shapley_channel_attribution(spark.createDataFrame(rows, TOUCHES_DDL)).collect()}
    named = [(j, rev, ["(none)" if p is None else p for p in ps]) for j, rev, ps in jobs]
    want = _shapley_by_enumeration(named)
    assert got == {k: pytest.approx(v, abs=1e-6) for k, v in want.items()}


def test_markov_removal_effects(spark):
    # Made-up chain: start goes to A or B equally; A converts half the time, B always.
    counts = [
        ("(start)", "A", 10), ("(start)", "B", 10),
        ("A", "(conversion)", 5), ("A", "(null)", 5),
        ("B", "(conversion)", 10),
    ]
    t = spark.createDataFrame(counts, "from_state string, to_state string, transitions bigint")
    rev = spark.createDataFrame([(Decimal("100"),)] * 15, "jobs_total_revenue decimal(38,9)")
    got = {r.placement: r for r in M.markov_chain_attribution(t, rev).collect()}
    base = 0.5 * 0.5 + 0.5 * 1.0
    effect_a = 1 - (0.5 * 1.0) / base
    effect_b = 1 - (0.5 * 0.5) / base
    assert got["A"].removal_effect == pytest.approx(effect_a)
    assert got["B"].removal_effect == pytest.approx(effect_b)
    assert got["A"].share + got["B"].share == pytest.approx(1.0)
    assert float(got["A"].credited_revenue + got["B"].credited_revenue) == pytest.approx(1500.0)


def test_removal_effects_match_solving_without_each_placement():
    rnd = random.Random(3)
    names = [f"p{i}" for i in range(6)]
    rows = [(f, t, rnd.randint(1, 9)) for f in ["(start)", *names] for t in [*names, "(conversion)", "(null)"]]
    counts = pd.DataFrame(rows, columns=["from_state", "to_state", "transitions"])

    def conversion_without(removed):
        kept = ["(start)", *[n for n in names if n != removed]]
        table = counts.pivot(index="from_state", columns="to_state", values="transitions")
        p = table.div(table.sum(axis=1), axis=0)
        q = p.reindex(index=kept, columns=kept).fillna(0).to_numpy()
        return np.linalg.solve(np.eye(len(kept)) - q, p.loc[kept, "(conversion)"].to_numpy())[0]

    want = [1 - conversion_without(n) / conversion_without(None) for n in names]
    assert M.removal_effects(counts, names) == pytest.approx(want)
