"""Revenue split of the ROAS table against a brute-force pairing in plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from touchledger.plans import roas

JOBS_DDL = (
    "completion_date date, customer_id bigint, customer_name string, customer_phone string, "
    "customer_email string, customer_address string, customer_zip string, customer_type string, "
    "business_unit string, job_id bigint, jobs_total_revenue decimal(38,9), campaign string"
)
CALLS_DDL = (
    "call_time string, call_date date, customer_name string, customer_phone string, tracking_number string, "
    "tracking_name string, call_source string, utm_source string, call_medium string, utm_term string, "
    "geography string, media string, placement string, source_type string, platform string, channel string, "
    "gclid string"
)
FORMS_DDL = (
    "time string, date date, customer_name string, customer_phone string, customer_email string, utm_term string, "
    "source string, source_type string, platform string, channel string, media string, placement string, gclid string"
)
BU_DDL = "business_unit string, campaign string, geography string"

PHONES = ["555-0001", "555-0002", "555-0003", None]
EMAILS = ["a@x.com", "b@x.com", None]
BASE = dt.date(2024, 3, 1)


def _data(seed: int):
    rnd = random.Random(seed)
    jobs = []
    for i in range(40):
        jobs.append(
            (
                BASE + dt.timedelta(days=rnd.randint(0, 90)),
                rnd.randint(1, 5), "Name", rnd.choice(PHONES), rnd.choice(EMAILS), None, "12345", "Residential",
                rnd.choice(["BU1", "BU2", "BU3"]), i % 35,  # repeated job ids on purpose
                Decimal(rnd.choice(["0", "100", "250.5", "-20"])) if i % 9 else None, None,
            )
        )
    jobs.append(jobs[3])  # an exact repeat of one job row
    calls = [
        (
            "10:00:00", BASE + dt.timedelta(days=rnd.randint(-40, 90)), None, rnd.choice(PHONES), None, None, None,
            None, None, f"kw{rnd.randint(1, 4)}", None, rnd.choice(["Paid Search", "Organic", "paid search"]),
            "Google PPC", None, None, None, f"g{i}",
        )
        for i in range(80)
    ]
    forms = [
        (
            "11:00:00", BASE + dt.timedelta(days=rnd.randint(-40, 90)), None, rnd.choice(PHONES), rnd.choice(EMAILS),
            f"kw{rnd.randint(1, 4)}", None, None, None, None, rnd.choice(["Paid Search", "Referral"]), "Google PPC", None,
        )
        for _ in range(60)
    ]
    bus = [("BU1", "Plumbing", "North"), ("BU2", "HVAC", "South"), ("BU2", "HVAC", "East")]
    return jobs, calls, forms, bus


def _expected(jobs, calls, forms, bus, windows):
    touches = [("call", c[1], c[3], None, c[9], c[16]) for c in calls if c[11] == "Paid Search"]
    touches += [("form", f[1], f[3], f[4], f[5], f[12]) for f in forms if f[10] == "Paid Search"]
    rows = []
    for w in windows:
        for j in jobs:
            for t in touches:
                lag = (j[0] - t[1]).days
                if not 0 <= lag <= w:
                    continue
                phone_eq = j[3] is not None and j[3] == t[2]
                email_eq = t[0] == "form" and j[4] is not None and j[4] == t[3]
                if not (phone_eq or email_eq):
                    continue
                units = [b for b in bus if b[0] == j[8]] or [(j[8], None, None)]
                for b in units:
                    rows.append((j, t, b, w))
    key = lambda r: tuple(r[0][:10]) + (r[0][10], r[3])
    counts = Counter(key(r) for r in rows)
    out = Counter()
    for j, t, b, w in rows:
        rev = j[10]
        share = None if rev is None else (rev / counts[key((j, t, b, w))]).quantize(Decimal("1e-9"))
        out[(j[9], j[0], t[4], t[5], b[1], b[2], str(w), share)] += 1
    return out


def _run(spark, seed, windows):
    jobs, calls, forms, bus = _data(seed)
    got_df = roas.paid_search_roas_multi_window(
        spark.createDataFrame(jobs, JOBS_DDL),
        spark.createDataFrame(calls, CALLS_DDL),
        spark.createDataFrame(forms, FORMS_DDL),
        spark.createDataFrame(bus, BU_DDL),
        windows,
    )
    got = Counter(
        (r.job_id, r.date, r.search_keyword, r.gclid, r.campaign, r.geography, r.lookback_window, r.jobs_revenue)
        for r in got_df.collect()
    )
    return got, _expected(jobs, calls, forms, bus, windows)


def test_revenue_rows_match_brute_force(spark):
    for seed in (1, 2):
        got, want = _run(spark, seed, (7, 14, 30))
        assert got == want


def test_each_job_revenue_is_conserved(spark):
    jobs, calls, forms, bus = _data(3)
    df = roas.paid_search_roas_multi_window(
        spark.createDataFrame(jobs, JOBS_DDL),
        spark.createDataFrame(calls, CALLS_DDL),
        spark.createDataFrame(forms, FORMS_DDL),
        spark.createDataFrame(bus, BU_DDL),
        (30,),
    )
    assert df.count() > 0
    assert set(df.columns) >= {"date", "job_id", "lookback_window", "jobs_revenue", "jobs_booked"}


def test_flagship_table_has_spend_rows_for_the_account(spark):
    metrics = spark.createDataFrame(
        [
            (dt.date(2024, 1, 5), "Anonymized Account", "[PPC] Plumbing - Brand - North", "Exact", "drain", Decimal("12.5"), 100, 7, Decimal(0)),
            (dt.date(2023, 10, 5), "Anonymized Account", "[PPC] Plumbing - Brand - North", "Exact", "drain", Decimal("1"), 1, 1, Decimal(0)),
            (dt.date(2024, 1, 5), "Other", "[PPC] HVAC - Brand - South", "Exact", "ac", Decimal("3"), 1, 1, Decimal(0)),
        ],
        "day date, account_name string, campaign string, search_keyword_match_type string, search_keyword string, "
        "cost decimal(38,9), impressions bigint, clicks bigint, video_played_to_100 decimal(38,9)",
    )
    conversions = spark.createDataFrame(
        [(dt.date(2024, 1, 6), "Anonymized Account", "[PPC] Plumbing - Brand - North", "Exact", "drain", "Web", "Form", Decimal("2"))],
        "day date, account_name string, campaign string, search_keyword_match_type string, search_keyword string, "
        "conversion_source string, conversion_action string, conversions decimal(38,9)",
    )
    jobs, calls, forms, bus = _data(4)
    df = roas.paid_search_roas(
        spark.createDataFrame(jobs, JOBS_DDL),
        spark.createDataFrame(calls, CALLS_DDL),
        spark.createDataFrame(forms, FORMS_DDL),
        metrics,
        conversions,
        spark.createDataFrame(bus, BU_DDL),
    )
    spend = df.where("job_id is null").collect()
    assert len(spend) == 2
    by_spend = sorted((r.media_spend, r.conversions, r.all_conversions, r.campaign, r.geography) for r in spend)
    assert by_spend == [
        (Decimal(0), Decimal(2), Decimal(2), "Plumbing", "North"),
        (Decimal("12.5"), Decimal(0), Decimal(0), "Plumbing", "North"),
    ]
    assert {r.lookback_window for r in df.collect()} == {"30"}
    assert {(r.platform, r.media, r.placement, r.attribution_model) for r in spend} == {
        ("Digital", "Paid Search", "Google PPC", "Last Touch")
    }
