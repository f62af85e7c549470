"""Forecasts of campaign revenue and job values against what came."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from touchledger.plans import cleaning, jobs_history, roas
from touchledger.plans.forecast import campaign_months, next_quarter, revenue_forecast
from touchledger.plans.job_value import job_examples, predict_values
from touchledger.sources import Sources

AS_OF = "2024-12-15"


def _touches(s):
    return cleaning.clean_calls(s.read("raw_calls"), s.read("call_mapping"), AS_OF), cleaning.clean_forms(s.read("raw_forms"), s.read("form_mapping"), AS_OF)


def test_forecasts_are_nearer_than_the_last_quarter(spark, data_root):
    s = Sources(spark, f"{data_root}/sf0.1")
    jobs = cleaning.clean_jobs(s.read("raw_jobs"), s.read("business_units"))
    table = roas.paid_search_roas(jobs, *_touches(s), s.read("keyword_metrics"), s.read("keyword_conversions"), s.read("business_units"))
    months = campaign_months(table, s.read("media_plan")).persist()
    earned = {(r.campaign, r.month): r.revenue for r in months.collect()}
    quarter = lambda campaign, first: sum(earned.get((campaign, date(2024, first + k, 1)), 0) for k in range(3))
    expected = {}
    for r in revenue_forecast(months, date(2024, 9, 1)).collect():
        expected[r.campaign] = expected.get(r.campaign, 0) + r.forecast
    assert len(expected) >= 5
    off = sum(abs(e - quarter(c, 9)) for c, e in expected.items())
    assert off < 0.7 * sum(abs(quarter(c, 6) - quarter(c, 9)) for c in expected)


def test_forecasts_follow_the_budget_and_the_median_month(spark):
    rows = [("A", date(2024, m, 1), r, 10.0) for m, r in ((1, 20.0), (2, 30.0), (3, 9000.0), (4, 1.0))]
    rows += [("A", date(2024, 5, 1), 0.0, 40.0), ("A", date(2024, 9, 1), 0.0, 40.0), ("new", date(2024, 5, 1), 0.0, 10.0), ("B", date(2024, 6, 1), 0.0, 0.0)]
    months = spark.createDataFrame(rows, "campaign string, month date, revenue double, planned double")
    found = {(r.campaign, r.month.month): r.forecast for r in revenue_forecast(months, date(2024, 5, 1), date(2024, 4, 20)).collect()}
    assert found == {("A", 5): pytest.approx(40 * 3.0), ("new", 5): pytest.approx(10 * 3.0)}
    assert [next_quarter(date(2024, m, 9)) for m in (1, 3, 4, 12)] == [date(2024, 4, 1), date(2024, 4, 1), date(2024, 7, 1), date(2025, 1, 1)]


def test_job_values_are_nearer_than_the_units_mean(spark, data_root):
    s = Sources(spark, f"{data_root}/sf0.01")
    jobs = jobs_history.current_jobs(s.read("raw_jobs"), s.read("business_units"))
    examples = job_examples(jobs, s.read("job_scopes"), *_touches(s)).persist()
    since = "2024-07-01"
    found = predict_values(examples, since)
    assert found.count() == jobs.where(F.col("completion_date") >= since).count()
    means = examples.where(F.col("completion_date") < since).groupBy("business_unit").agg(F.avg("revenue").alias("mean"))
    off = lambda c: F.avg(F.abs(F.col(c) - F.col("revenue")))
    ours, simple = found.join(means, "business_unit").agg(off("expected"), off("mean")).first()
    assert ours < 0.8 * simple
    assert predict_values(examples.where(F.col("completion_date") >= since), since).where("expected is not null").isEmpty()
