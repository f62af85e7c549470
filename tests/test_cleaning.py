"""Cleaning of raw job, call and form exports on hand-made rows with odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from touchledger.plans import cleaning
from touchledger.sources.schemas import BUSINESS_UNITS, CALL_MAPPING, FORM_MAPPING, RAW_CALLS, RAW_FORMS, RAW_JOBS

TS = dt.datetime(2024, 12, 1)


def _job(date, bu, rev, name="ann LEE", email="A@X.COM ", job_id=1):
    return (date, 9, name, "555-1", email, "1 Main", "12345", "Residential", bu, job_id, rev, TS)


def test_clean_jobs_filters_parses_and_joins(spark):
    raw = spark.createDataFrame(
        [
            _job(" 1/2/2024", "BU1", "$1,200.50", job_id=1),
            _job("1/2/2024", "Administrative Office", "$5", job_id=2),
            _job(None, "BU1", "$5", job_id=3),
            _job("1/2/2024", None, "$5", job_id=4),
            _job("13/45/2024", "BU1", "$5", job_id=5),  # impossible date: quarantined
            _job("1/3/2024", "BU1", "TBD", job_id=6),  # malformed amount: quarantined
            _job("1/4/2024", "BU2", None, job_id=7),
            _job("1/4/2024", "BU2", None, job_id=7),  # repeated row stays
            _job("1/5/2024", "BU3", "-$20", job_id=8),
        ],
        RAW_JOBS,
    )
    bus = spark.createDataFrame(
        [("BU1", "Plumbing", "North"), ("BU2", "HVAC", "South"), ("BU2", "HVAC Two", "South")], BUSINESS_UNITS
    )
    rows = cleaning.clean_jobs(raw, bus).collect()
    got = sorted((r.job_id, r.completion_date, r.jobs_total_revenue, r.campaign, r.customer_name, r.customer_email) for r in rows)
    assert got == [
        (1, dt.date(2024, 1, 2), Decimal("1200.500000000"), "Plumbing", "Ann Lee", "a@x.com "),
        (7, dt.date(2024, 1, 4), None, "HVAC", "Ann Lee", "a@x.com "),
        (7, dt.date(2024, 1, 4), None, "HVAC", "Ann Lee", "a@x.com "),
        (7, dt.date(2024, 1, 4), None, "HVAC Two", "Ann Lee", "a@x.com "),
        (7, dt.date(2024, 1, 4), None, "HVAC Two", "Ann Lee", "a@x.com "),
        (8, dt.date(2024, 1, 5), Decimal("-20.000000000"), None, "Ann Lee", "a@x.com "),
    ]
    bad = {r.job_id for r in cleaning.jobs_quarantine(raw).collect()}
    assert bad == {5, 6}


def test_clean_calls_closed_months_and_channel(spark):
    raw = spark.createDataFrame(
        [
            ("2024-11-30 23:59:59", "Lee, Ann", "555-1", "(800) 555-0100", "Main line", "Google Ads", "google", "cpc", "drain", "g1", TS),
            ("2024-12-01 00:00:00", "Lee, Ann", "555-1", "(800) 555-0100", "Main line", "Google Ads", "google", "cpc", "drain", "g2", TS),
            ("2024-06-01T09:00:00", "Bo", "555-2", "8005550100", None, None, None, None, None, None, TS),
            ("2024-06-02 09:00:00", "Bo", "555-2", "999", None, "Yelp Calls", None, None, None, None, TS),
            ("2024-06-03 09:00:00", "Bo", "555-2", "777", None, "Nothing", None, None, None, None, TS),
        ],
        RAW_CALLS,
    )
    mapping = spark.createDataFrame(
        [
            ("800-555-0100", "Google Ads", "North", "Paid Search", "Google PPC", "Paid", "Digital", "Search"),
            (None, "Yelp Calls", "South", "Directory", "Yelp", "Paid", "Digital", "Listing"),
        ],
        CALL_MAPPING,
    )
    rows = cleaning.clean_calls(raw, mapping, "2024-12-15").collect()
    # the December call is in an open month; the T-shaped datetime does not parse;
    # the first call matches its mapping row both ways and still gives one row
    assert sorted((str(r.call_date), r.gclid, r.customer_name, r.tracking_number) for r in rows if r.gclid) == [
        ("2024-11-30", "g1", "Ann Lee", "8005550100")
    ]
    media = sorted((str(r.call_date), r.media) for r in rows)
    assert media == [("2024-06-02", "Directory"), ("2024-06-03", None), ("2024-11-30", "Paid Search")]


def test_clean_forms_source_lookup_ignores_case(spark):
    raw = spark.createDataFrame(
        [
            ("6/1/24 9:15 AM", "Ann", "555-1", "A@X.com", "GOOGLE", "drain", "g1", TS),
            ("6/1/24 9:15 XM", "Ann", "555-1", "a@x.com", "google", "drain", "g2", TS),
            ("12/2/24 9:15 AM", "Ann", "555-1", "a@x.com", "google", "drain", "g3", TS),
            ("6/2/24 10:00 pm", "Bo", None, None, "unknown", None, None, TS),
        ],
        RAW_FORMS,
    )
    mapping = spark.createDataFrame([("Google", "Paid", "Digital", "Search", "Paid Search", "Google PPC")], FORM_MAPPING)
    rows = sorted(cleaning.clean_forms(raw, mapping, "2024-12-15").collect(), key=lambda r: r.date)
    assert [(str(r.date), r.time, r.source, r.media) for r in rows] == [
        ("2024-06-01", "09:15:00", "Google", "Paid Search"),
        ("2024-06-02", "22:00:00", None, None),
    ]
