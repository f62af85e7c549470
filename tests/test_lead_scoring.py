"""Lead scores: held-out quality, labels, and features that don't look ahead."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from touchledger.plans import cleaning, roas
from touchledger.plans.lead_scoring import NEVER, lead_examples, phone_days, score_leads
from touchledger.sources import Sources

SINCE = "2024-07-01"
DAY = date(2024, 3, 10)


@pytest.fixture(scope="module")
def tables(spark, data_root):
    s = Sources(spark, f"{data_root}/sf0.01")
    jobs = cleaning.clean_jobs(s.read("raw_jobs"), s.read("business_units")).persist()
    return jobs, cleaning.clean_calls(s.read("raw_calls"), s.read("call_mapping"), "2024-12-15").persist()


def test_later_calls_are_told_apart(tables):
    jobs, calls = tables
    scored = score_leads(lead_examples(jobs, calls), SINCE).persist()
    assert BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scored) >= 0.8
    assert scored.where("score < 0 or score > 1 or score is null").isEmpty()

    # Every later paid call once, labelled by the revenue that calls earn.
    key = ["call_date", "call_time", "customer_phone"]
    paid = calls.where((F.col("media") == "Paid Search") & (F.col("call_date") >= SINCE))
    assert Counter(map(tuple, scored.select(*key).collect())) == Counter(map(tuple, paid.select(*key).collect()))
    earned = {tuple(r) for r in roas.call_touch_revenue(jobs, calls).where("jobs_revenue > 0").select(*key).collect()}
    assert {tuple(r) for r in scored.where("label = 1").select(*key).collect()} == {k for k in earned if str(k[0]) >= SINCE}


def test_history_ends_the_day_before(spark):
    jobs = spark.createDataFrame(
        [("1", DAY - timedelta(5), 100), ("1", DAY, 100), ("1", DAY - timedelta(9), -3), ("2", DAY + timedelta(1), 5)],
        "customer_phone string, completion_date date, jobs_total_revenue int",
    )
    calls = spark.createDataFrame(
        [("1", DAY), ("1", DAY), ("1", DAY - timedelta(2)), ("2", DAY), ("", DAY), (None, DAY)], "customer_phone string, call_date date"
    )
    found = {r.phone: tuple(r)[2:] for r in phone_days(jobs, calls).where(F.col("day") == DAY).collect()}
    assert found == {"1": (1, 2, 1, 2, 5), "2": (0, 0, 0, NEVER, NEVER)}


def test_calls_that_all_ended_alike_give_one_chance(tables):
    examples = lead_examples(*tables)
    assert {r.score for r in score_leads(examples.where("label = 1"), SINCE).select("score").distinct().collect()} == {1.0}
    assert {r.score for r in score_leads(examples.where(F.col("call_date") >= SINCE), SINCE).select("score").distinct().collect()} == {0.0}
