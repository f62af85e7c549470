"""Identity groups against a union-find over the same token links."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from test_roas import JOBS_DDL
from touchledger.plans import identity
from touchledger.sources.schemas import TOUCH_CONTACTS

PHONES = ["1", "2", "3", "4", "5", "6", "7", "8", " 9", "", "1,2", "3, 4", "5,,6"]
EMAILS = ["a@x", "b@x", "c@x", "print@shop", "A@x", None, "a@x,d@x"]


def _rows(seed):
    rnd = random.Random(seed)
    day = dt.date(2024, 1, 1)
    jobs = [
        (day, rnd.randint(1, 6), "N", rnd.choice(PHONES + [None]), rnd.choice(EMAILS), None, None, None, "BU",
         rnd.randint(1, 12), Decimal(rnd.choice(["10", "20", "0"])), None)
        for _ in range(25)
    ]
    touches = [
        (rnd.choice(["call", "form"]), day, "G", "P", rnd.choice(PHONES + [None]), rnd.choice(PHONES + [None]),
         rnd.choice(EMAILS), rnd.choice(["Paid Search", "Organic"]))
        for _ in range(30)
    ]
    return jobs, touches


def _entries(phones, emails, drop_print):
    ph = [] if phones is None else [p.strip() for p in phones.split(",")]
    em = [] if emails is None else [e.strip() for e in emails.split(",")]
    if drop_print:
        em = [e for e in em if not e.startswith("print")]
    return {("phone", p) for p in ph} | {("email", e) for e in em}


def _expected(jobs, touches, max_rows):
    row_sets = [_entries(j[3], j[4], False) for j in jobs]
    for t in touches:
        phones = (None if t[4] is None else (t[4] + "," + t[5] if t[5] is not None else t[4])) if t[0] == "call" else t[5]
        row_sets.append(_entries(phones, t[6], t[0] == "call"))
    counts = Counter(tok for s in row_sets for tok in s)
    kept = {
        tok for tok, n in counts.items()
        if tok[1] != "" and n <= max_rows and not (tok[0] == "email" and tok[1].startswith("print"))
    }
    parent = {k: k for k in kept}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s in row_sets:
        ks = sorted(s & kept)
        for k in ks[1:]:
            a, b = find(ks[0]), find(k)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for k in kept:
        groups.setdefault(find(k), []).append(k)
    label = {}
    for members in groups.values():
        m = min(members)
        for k in members:
            label[k] = f"{m[0]}:{m[1]}"
    return label


def test_groups_match_union_find(spark):
    for seed, max_rows in ((1, 100), (2, 4)):
        jobs, touches = _rows(seed)
        got = identity.customer_identity_graph(
            spark.createDataFrame(jobs, JOBS_DDL), spark.createDataFrame(touches, TOUCH_CONTACTS), max_rows
        ).collect()
        assert {(r.kind, r.token): r.identity_id for r in got} == _expected(jobs, touches, max_rows)


def test_household_counts(spark):
    jobs = [
        (dt.date(2024, 1, 1), 1, "N", "1", "a@x", None, None, None, "BU", 10, Decimal("100"), None),
        (dt.date(2024, 1, 2), 1, "N", "1", "a@x", None, None, None, "BU", 10, Decimal("150"), None),  # revision
        (dt.date(2024, 1, 3), 2, "N", "2", "a@x", None, None, None, "BU", 11, None, None),
        (dt.date(2024, 1, 3), 3, "N", "", None, None, None, None, "BU", 12, Decimal("5"), None),  # no kept token
    ]
    touches = [
        ("form", dt.date(2024, 1, 1), "G", "P", None, "2", None, "Paid Search"),
        ("form", dt.date(2024, 1, 1), "G", "P", None, "2", None, "Paid Search"),
        ("call", dt.date(2024, 1, 1), "G", "P", "9", None, None, "Organic"),
    ]
    got = identity.household_revenue(spark.createDataFrame(jobs, JOBS_DDL), spark.createDataFrame(touches, TOUCH_CONTACTS))
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == [
        ("email:a@x", 2, 2, Decimal("150.000000000"), 2, 2),
        ("phone:9", 0, 0, Decimal("0E-9"), 1, 0),
    ]
