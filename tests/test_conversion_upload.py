"""What the ad platform is told as job exports arrive, on jobs and calls made up for the test."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from touchledger.plans import cleaning, jobs_history
from touchledger.plans.conversion_upload import conversion_reports, write_upload
from touchledger.sources import Sources
from touchledger.sources.schemas import SCHEMAS

EXPORTED = datetime(2024, 3, 1, tzinfo=timezone.utc)


def _table(spark, name, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS[name]) for r in rows], SCHEMAS[name])


def _job(job, revenue, day, phone="5550100001"):
    return {
        "job_id": job, "jobs_total_rev": revenue, "ingested_at": EXPORTED + timedelta(days=day), "completion_date": "2/20/2024",
        "customer_phone_string": phone, "business_unit": "U", "customer_id": 1,
    }


def _reports(spark, jobs):
    calls = [("2024-02-10", "click-1"), ("2024-02-12", "click-2"), ("2024-02-15", " \t"), ("2024-02-16", None), ("2024-02-25", "later")]
    rows = [{"call_datetime": f"{d} 10:00:00", "customer_phone": "5550100001", "tracking_source": "ads", "gclid": g} for d, g in calls]
    mapping = _table(spark, "call_mapping", [{"callrail_campaign": "ads", "media": "Paid Search"}])
    versions = jobs_history.job_versions(_table(spark, "raw_jobs", jobs), _table(spark, "business_units", []))
    forms = cleaning.clean_forms(_table(spark, "raw_forms", []), _table(spark, "form_mapping", []), "2024-12-15")
    return conversion_reports(versions, cleaning.clean_calls(_table(spark, "raw_calls", rows), mapping, "2024-12-15"), forms)


def _told(table):
    day = F.datediff("reported_at", F.lit(EXPORTED.date()))
    assert {(r.gclid, r.completion_date) for r in table.collect()} <= {("click-2", date(2024, 2, 20))}
    return sorted((r.job_id, r.day, r.kind, int(r.value)) for r in table.select("*", day.alias("day")).collect())


def test_changes_of_value_are_reported_once(spark, scratch_dir):
    first = [
        _job(1, "$100.00", 0), _job(1, "$100.00", 0), _job(1, "$100.00", 1), _job(1, "$80.00", 2), _job(1, "$90.00", 2),
        _job(2, "-$5.00", 0), _job(2, None, 1), _job(3, "$7.00", 0, phone="5550100009"),
    ]
    path = f"{scratch_dir}/upload"
    told = [(1, 0, "CONVERSION", 100), (1, 2, "RESTATEMENT", 90)]
    for _ in range(2):
        assert _told(write_upload(_reports(spark, first), path)) == told
    later = [_job(1, "$0.00", 5), _job(1, "$20.00", 9), _job(2, "$1.00", 5)]
    told += [(1, 5, "RETRACTION", 0), (1, 9, "CONVERSION", 20), (2, 5, "CONVERSION", 1)]
    assert _told(write_upload(_reports(spark, first + later), path)) == sorted(told)


def test_the_last_report_holds_the_current_value(spark, data_root):
    s = Sources(spark, f"{data_root}/sf0.01")
    versions = jobs_history.job_versions(s.read("raw_jobs"), s.read("business_units"))
    calls = cleaning.clean_calls(s.read("raw_calls"), s.read("call_mapping"), "2024-12-15")
    reports = conversion_reports(versions, calls, cleaning.clean_forms(s.read("raw_forms"), s.read("form_mapping"), "2024-12-15"))
    last = {r.job_id: r.value for r in reports.groupBy("job_id").agg(F.max_by("value", "reported_at").alias("value")).collect()}
    now = {r.job_id: r.jobs_total_revenue for r in jobs_history.latest_versions(versions).select("job_id", "jobs_total_revenue").collect()}
    assert len(last) > 100
    assert all(value == max(now[job] or 0, Decimal(0)) for job, value in last.items())
