"""Streams over small made-up exports: late rows, repeated and revised exports, restarts, other time zones."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, datetime, timezone

import pytest

from touchledger.sources.schemas import SCHEMAS
from touchledger.streaming import jobs, runs, sinks


def _land(spark, folder, table, rows):
    """Add one export file; columns that a row leaves out are NULL."""
    schema = SCHEMAS[table]
    data = [tuple(r.get(f.name) for f in schema) for r in rows]
    spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(folder)


def _utc(day):
    return datetime(2024, 1, day, 12, tzinfo=timezone.utc)


def _call(arrived, called, phone):
    return {
        "call_datetime": f"2024-01-{called:02d} 02:15:00",
        "customer_phone": phone,
        "tracking_source": "ads",
        "ingested_at": _utc(arrived),
    }


@pytest.fixture()
def mapping(spark):
    schema = SCHEMAS["call_mapping"]
    row = {"callrail_campaign": "ads", "media": "Paid Search", "placement": "P"}
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema)], schema)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


FIRST = [_call(20, 20, "1"), _call(20, 2, "2"), _call(21, 13, "1"), _call(21, 12, "3"), _call(21, 20, "1")]
SECOND = [_call(22, 1, "4"), _call(22, 20, "5"), _call(22, 22, None)]

# On the 20th nothing is closed yet; from the 21st on, days before the 13th are.
DAILY = {(date(2024, 1, 20), "P", 3, 2), (date(2024, 1, 2), "P", 1, 1), (date(2024, 1, 13), "P", 1, 1), (date(2024, 1, 22), "P", 1, 0)}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_daily_touches_drop_late_calls_and_resume(spark, scratch_dir, mapping, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        calls, out = f"{scratch_dir}/calls", f"{scratch_dir}/out"
        _land(spark, calls, "raw_calls", FIRST)
        runs.daily_paid_touches(spark, calls, mapping, out)
        _land(spark, calls, "raw_calls", SECOND)
        resumed = _bag(runs.daily_paid_touches(spark, calls, mapping, out))
        assert resumed == Counter(DAILY)
        assert _bag(runs.daily_paid_touches(spark, calls, mapping, out)) == resumed
        assert _bag(runs.daily_paid_touches(spark, calls, mapping, f"{scratch_dir}/once")) == resumed
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_calls_without_arrival_day_are_never_late(spark):
    ddl = "arrival date, call_date date, placement string, customer_phone string, calls bigint"
    rows = [(None, date(2024, 1, 1), "P", "1", 1), (date(2024, 1, 20), date(2024, 1, 20), "P", "1", 1), (date(2024, 1, 21), date(2024, 1, 1), "P", "1", 1)]
    counts = spark.createDataFrame(rows, ddl)
    assert _bag(jobs.on_time(counts, jobs.newest_call_days(counts))) == Counter(rows[:2])


def _job(job_id, revenue, arrived, hour=0):
    return {
        "job_id": job_id,
        "completion_date": "1/5/2024",
        "business_unit": "U",
        "jobs_total_rev": revenue,
        "ingested_at": _utc(arrived).replace(hour=hour),
    }


def test_job_exports_of_one_day_merge_whole(spark, scratch_dir):
    units = spark.createDataFrame([], SCHEMAS["business_units"])
    exports, out = f"{scratch_dir}/jobs", f"{scratch_dir}/out"
    _land(spark, exports, "raw_jobs", [_job(1, "$10.00", 6), _job(2, "$20.00", 6)])
    runs.current_jobs(spark, exports, units, out)
    # A second export of the same day adds a job and revises another; an older version arrives late.
    _land(spark, exports, "raw_jobs", [_job(3, "$30.00", 6, 5), _job(1, "$11.00", 6, 5), _job(2, "$1.00", 5), _job(2, "$20.00", 6)])
    for _ in range(2):
        got = {r.job_id: int(r.jobs_total_revenue) for r in runs.current_jobs(spark, exports, units, out).collect()}
        assert got == {1: 11, 2: 20, 3: 30}


def test_state_is_split_by_cores_and_kept_for_later_runs(spark, scratch_dir):
    calls, out = f"{scratch_dir}/calls", f"{scratch_dir}/out"
    cores = spark.sparkContext.defaultParallelism
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(cores + 5))
    try:
        _land(spark, calls, "raw_calls", FIRST)
        runs.call_volume_hourly(spark, calls, out)
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(cores + 5)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    _land(spark, calls, "raw_calls", SECOND)
    assert runs.call_volume_hourly(spark, calls, out).agg({"calls": "sum"}).first()[0] == len(FIRST + SECOND)
    assert len([d for d in os.listdir(f"{out}/checkpoint/state/0") if d.isdigit()]) == cores


def test_rows_of_one_landed_file_are_dealt_over_all_cores(spark, scratch_dir):
    _land(spark, f"{scratch_dir}/calls", "raw_calls", [_call(20, 1 + i % 20, str(i)) for i in range(100)])
    parts = []
    landed = sinks.spread(sinks.read_landed(spark, f"{scratch_dir}/calls", "raw_calls"))
    writer = landed.writeStream.foreachBatch(lambda batch, _: parts.append(batch.rdd.getNumPartitions()))
    sinks.run_until_caught_up(spark, writer, f"{scratch_dir}/checkpoint")
    assert parts == [spark.sparkContext.defaultParallelism]
