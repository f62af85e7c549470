"""The call mapping looked up by number or source, and clocks read as written."""

from __future__ import annotations

import datetime as dt

from touchledger.operators.lookups import CALL_CHANNEL_COLUMNS, call_channel_lookup
from touchledger.plans import cleaning
from touchledger.sources.schemas import SCHEMAS
from touchledger.streaming.jobs import call_volume_updates

MAPPING = [("(1) 11", "A"), ("(1) 11", "B"), ("222", "A"), (None, "C"), ("", "D"), ("333", "A")]
CALLS = [(1, "111", "A"), (2, "111", "Z"), (3, "999", "A"), (4, "999", None), (5, None, "C"), (6, "", "A"), (7, "222", "A")]


def test_each_matching_mapping_row_gives_one_row(spark):
    rows = [(n, s, *[f"{i}{c}" for c in CALL_CHANNEL_COLUMNS]) for i, (n, s) in enumerate(MAPPING)]
    mapping = spark.createDataFrame(rows, "number_dialed string, callrail_campaign string, " + ", ".join(f"{c} string" for c in CALL_CHANNEL_COLUMNS))
    calls = spark.createDataFrame(CALLS, "id int, tracking_number string, call_source string")
    got = sorted((r.id, r.media or "") for r in call_channel_lookup(calls, mapping).collect())
    want = []
    for i, number, source in CALLS:
        hits = [k for k, (n, s) in enumerate(MAPPING) if (n is not None and "".join(c for c in n if c.isdigit()) == number) or s == source]
        want += [(i, f"{k}media") for k in hits] or [(i, "")]
    assert got == sorted(want)


def test_cleaning_reads_the_calls_once(spark, data_root):
    calls = spark.read.schema(SCHEMAS["raw_calls"]).parquet(f"{data_root}/sf0.001/raw_calls.parquet")
    mapping = spark.read.schema(SCHEMAS["call_mapping"]).parquet(f"{data_root}/sf0.001/call_mapping.parquet")
    plan = cleaning.clean_calls(calls, mapping)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ingested_at") <= 1 and plan.count("Relation") == 3


def test_hours_are_those_written_in_any_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        columns = SCHEMAS["raw_calls"]
        row = {"call_datetime": "2024-03-10 02:15:09", "customer_phone": "1", "tracking_phone": "2"}
        calls = spark.createDataFrame([tuple(row.get(f.name) for f in columns)], columns)
        assert call_volume_updates(calls).first().hour == dt.datetime(2024, 3, 10, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
