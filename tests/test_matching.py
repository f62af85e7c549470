"""Job and touch matching against comparing every job with every touch."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

from touchledger.plans.matching import MATCH_JOB_COLUMNS, match_jobs_to_touches
from touchledger.sources.schemas import SCHEMAS

JOBS_DDL = (
    "completion_date date, customer_id bigint, customer_name string, customer_phone string, customer_email string, "
    "customer_address string, customer_zip string, business_unit string, job_id bigint, jobs_total_revenue decimal(38,9)"
)

PHONES = [None, "", "1", "2", "1, 2", "3,,4", " 4 "]
EMAILS = [None, "", "a@x", "A@x", "b@x, a@x", "print@x", "print@x,b@x"]


def _entries(text):
    return None if text is None else {e.strip() for e in text.split(",")}


def _shares(job, touch):
    kind, _, _, _, caller, customer, email, _ = touch
    if kind == "call":
        phones = None if caller is None else _entries(caller if customer is None else f"{caller},{customer}")
    else:
        phones = _entries(customer)
    mine = _entries(job[3])
    if mine is None or phones is None:
        return False
    emails = {e for e in _entries(email) or () if not (kind == "call" and e.startswith("print"))}
    return bool(mine & phones or (_entries(job[4]) or set()) & emails)


def test_matches_equal_comparing_all_pairs(spark):
    # Made-up contacts, few enough that most are shared.
    rnd = random.Random(11)
    day = date(2024, 3, 1)
    jobs = [
        (day + timedelta(rnd.randrange(40)), 1, "Ann Lee", rnd.choice(PHONES), rnd.choice(EMAILS), None, None, rnd.choice(["X - North - 1", "Y"]), i, Decimal(i))
        for i in range(40)
    ]
    touches = [
        (rnd.choice(["call", "form"]), day + timedelta(rnd.randrange(-10, 45)), rnd.choice(["G", None]), rnd.choice(["P", "Q"]),
         rnd.choice(PHONES), rnd.choice(PHONES), rnd.choice(EMAILS), rnd.choice(["Paid Search", "Paid Search", "Radio"]))
        for _ in range(60)
    ]
    want = set()
    for j in jobs:
        for t in touches:
            lag = (j[0] - t[1]).days
            if t[7] == "Paid Search" and _shares(j, t):
                want |= {(w, j[8], "North" if j[7] != "Y" else None, t[3], t[2]) for w in (7, 14, 30) if 0 <= lag <= w}
    got = match_jobs_to_touches(
        spark.createDataFrame(jobs + jobs[:5], JOBS_DDL), spark.createDataFrame(touches + touches, SCHEMAS["touch_contacts"])
    ).collect()
    found = [(r.lookback_window, r.job_id, r.campaign, r.placement, r.geography) for r in got]
    assert len(found) == len(set(found)) and set(found) == want
    order = [(r.lookback_window, r.completion_date) for r in got]
    assert order == sorted(order)
    assert tuple(got[0].asDict())[: len(MATCH_JOB_COLUMNS)] == MATCH_JOB_COLUMNS
