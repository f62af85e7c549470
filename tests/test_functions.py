"""Column expressions checked on small hand-made rows, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from touchledger import functions as T


def _eval(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_title_case_words_and_apostrophe(spark):
    got = _eval(spark, ["mary-JANE o'neil", "  bob  SMITH", None, "", "a.b/c", "\u0001x y"], T.title_case)
    assert got == ["Mary-Jane O'neil", "  Bob  Smith", None, "", "A.B/C", "\u0001x Y"]


def test_strip_removes_unicode_edges(spark):
    assert _eval(spark, ["\t a b \n", " x ", None], T.strip) == ["a b", "x", None]


def test_parse_job_date(spark):
    got = _eval(spark, ["1/2/2024", " 12/31/2023 ", "2/30/2024", "2024-01-02", None, ""], T.parse_job_date)
    assert got == [dt.date(2024, 1, 2), dt.date(2023, 12, 31), None, None, None, None]


def test_parse_call_datetime(spark):
    got = _eval(
        spark,
        ["2024-06-01 09:15:00", "2024-06-01T09:15:00", "2024-02-30 10:00:00", " 2024-6-1 9:05:07 ", None],
        T.parse_call_datetime,
    )
    assert got == [dt.datetime(2024, 6, 1, 9, 15), None, None, dt.datetime(2024, 6, 1, 9, 5, 7), None]


def test_parse_form_datetime_12_hour_and_pivot(spark):
    got = _eval(
        spark,
        ["6/1/24 9:15 AM", "6/1/24 12:05 am", "6/1/24 12:05 PM", "1/1/70  1:00   pm", "6/1/24 13:00 PM", "bad"],
        T.parse_form_datetime,
    )
    assert got == [
        dt.datetime(2024, 6, 1, 9, 15),
        dt.datetime(2024, 6, 1, 0, 5),
        dt.datetime(2024, 6, 1, 12, 5),
        dt.datetime(1970, 1, 1, 13, 0),
        None,
        None,
    ]


def test_parse_amount_keeps_sign_and_rejects_text(spark):
    got = _eval(spark, ["$1,234.50", "-$10", "TBD", None, "($45.00)"], T.parse_amount)
    assert got == [Decimal("1234.500000000"), Decimal("-10.000000000"), None, None, None]


def test_phone_digits_and_reorder(spark):
    assert _eval(spark, ["(555) 123-4567", "555,666", "none", None], T.phone_digits) == [
        "5551234567",
        "555,666",
        "",
        None,
    ]
    assert _eval(spark, ["Smith, Ann", "Ann Smith", "a, b, c", None], T.reorder_last_first) == [
        "Ann Smith",
        "Ann Smith",
        "b a",
        None,
    ]


@pytest.mark.parametrize(
    "name,campaign,tactic,geo",
    [
        ("[PPC] Plumbing - Brand - North", "Plumbing", "Brand", "North"),
        ("[PPC] Plumbing", None, None, "[PPC] Plumbing"),
        ("No tag - Generic - South", None, "Generic", "South"),
    ],
)
def test_campaign_decoders(spark, name, campaign, tactic, geo):
    df = spark.createDataFrame([(name,)], "n string")
    row = df.select(T.campaign_of("n"), T.tactic_of("n"), T.geography_of("n")).first()
    assert tuple(row) == (campaign, tactic, geo)


def test_conversion_decoders(spark):
    df = spark.createDataFrame([("[Web] Form - Contact",), ("Repeat Call",), ("[Store] Location Visits",)], "n string")
    rows = df.select(T.conversion_source_of("n"), T.conversion_type_of("n"), T.is_location_visit("n")).collect()
    assert [tuple(r) for r in rows] == [
        ("Web", "Form", False),
        (None, "Calls", False),
        ("Store", "Location Visits", True),
    ]
