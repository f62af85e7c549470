"""Attribution models: every model hands out exactly each job's revenue."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from test_roas import BU_DDL, CALLS_DDL, FORMS_DDL, JOBS_DDL, _data
from touchledger.plans import attribution as A


def _touches(spark, seed=5):
    jobs, calls, forms, _ = _data(seed)
    # one current row per job id, as the current-version table guarantees
    current = {}
    for j in jobs:
        current[j[9]] = j
    return A.job_touches(
        spark.createDataFrame(list(current.values()), JOBS_DDL),
        spark.createDataFrame(calls, CALLS_DDL),
        spark.createDataFrame(forms, FORMS_DDL),
    ).cache(), current


@pytest.mark.parametrize(
    "model",
    ["linear_attribution", "time_decay_attribution", "position_based_attribution", "first_touch_attribution",
     "last_touch_attribution"],
)
def test_credit_adds_up_to_revenue(spark, model):
    touches, current = _touches(spark)
    rows = getattr(A, model)(touches).collect()
    assert rows
    credit = defaultdict(float)
    for r in rows:
        credit[r.job_id] += float(r.credit) if r.credit is not None else 0.0
    for job_id, total in credit.items():
        rev = current[job_id][10]
        assert total == pytest.approx(float(rev or 0), abs=1e-6)


def test_shares_and_positions(spark):
    touches, _ = _touches(spark)
    shares = defaultdict(float)
    for r in A.position_based_attribution(touches).collect():
        shares[r.job_id] += r.share
    assert all(s == pytest.approx(1.0) for s in shares.values())
    by_job = defaultdict(list)
    for r in touches.collect():
        by_job[r.job_id].append(r.position)
    assert all(sorted(p) == list(range(1, len(p) + 1)) for p in by_job.values())


def test_first_and_last_follow_touch_order(spark):
    jobs = [(dt.date(2024, 5, 31), 1, "N", "555", None, None, None, None, "BU1", 7, Decimal("90"), None)]
    calls = [
        ("09:00:00", dt.date(2024, 5, 10), None, "555", None, None, None, None, None, "early", None, "Paid Search", "P1", None, None, None, "g1"),
        ("09:00:00", dt.date(2024, 5, 30), None, "555", None, None, None, None, None, "late", None, "Paid Search", "P2", None, None, None, "g2"),
        ("08:00:00", dt.date(2024, 5, 20), None, "555", None, None, None, None, None, "mid", None, "Paid Search", "P3", None, None, None, "g3"),
        # an exact repeat counts once, a call past the window not at all
        ("08:00:00", dt.date(2024, 5, 20), None, "555", None, None, None, None, None, "mid", None, "Paid Search", "P3", None, None, None, "g3"),
        ("08:00:00", dt.date(2024, 4, 20), None, "555", None, None, None, None, None, "old", None, "Paid Search", "P4", None, None, None, "g4"),
    ]
    t = A.job_touches(
        spark.createDataFrame(jobs, JOBS_DDL),
        spark.createDataFrame(calls, CALLS_DDL),
        spark.createDataFrame([], FORMS_DDL),
    )
    assert [r.search_keyword for r in A.first_touch_attribution(t).collect()] == ["early"]
    assert [r.search_keyword for r in A.last_touch_attribution(t).collect()] == ["late"]
    pos = {r.search_keyword: r.share for r in A.position_based_attribution(t).collect()}
    assert pos == {"early": pytest.approx(0.4), "mid": pytest.approx(0.2), "late": pytest.approx(0.4)}
    decay = {r.search_keyword: r.share for r in A.time_decay_attribution(t).collect()}
    w = {"early": 2 ** (-21 / 7), "mid": 2 ** (-11 / 7), "late": 2 ** (-1 / 7)}
    total = sum(w.values())
    assert decay == {k: pytest.approx(v / total) for k, v in w.items()}
    paths = A.touch_paths_per_job(t).collect()
    assert [(p.path_text, p.touches, p.days_span) for p in paths] == [("P1 > P3 > P2", 3, 21)]


def test_model_comparison_sums_every_model(spark):
    touches, _ = _touches(spark)
    want = defaultdict(lambda: [0.0, set()])
    for model in ("first_touch", "last_touch", "linear", "time_decay", "position_based"):
        for r in getattr(A, f"{model}_attribution")(touches).collect():
            row = want[model, r.placement, r.search_keyword]
            row[0] += float(r.credit or 0)
            row[1].add(r.job_id)
    got = {(r.model, r.placement, r.search_keyword): (r.credit or 0.0, r.jobs) for r in A.attribution_model_comparison(touches).collect()}
    assert got == {k: (pytest.approx(credit, abs=1e-6), len(jobs)) for k, (credit, jobs) in want.items()}
