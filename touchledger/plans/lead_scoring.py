"""Which paid-search calls will lead to a booked job.

A call is described by its own columns and by what its phone did on earlier
days: calls, jobs, and how long ago.  Activity is first counted per phone and
day, so a busy phone's history is as long as the calendar, however often it
calls, and each day's sums reach only to the day before.  A logistic
regression learns from calls up to a given day and scores those after it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.text import has_digit
from touchledger.operators.filters import PAID_SEARCH, filter_media
from touchledger.operators.lookback import touches_with_fact
from touchledger.plans.roas import DEFAULT_DAYS
from touchledger.sources.sinks import ensure_checkpoint_dir

HISTORY = ("calls_before", "jobs_before", "booked_before", "days_since_call", "days_since_job")

# Days since something that never happened.
NEVER = 3650


def phone_days(jobs: DataFrame, calls: DataFrame) -> DataFrame:
    """Per phone and day of activity, what the phone did on the days before (``HISTORY``).

    Calls without a number, such as blocked ones, have no history.
    """
    none = F.lit(0).cast("long")
    phone = F.col("customer_phone").alias("phone")
    called = calls.where(has_digit("customer_phone")).groupBy(phone, F.col("call_date").alias("day")).agg(
        F.count("*").alias("calls"), none.alias("jobs"), none.alias("booked")
    )
    worked = jobs.where(has_digit("customer_phone")).groupBy(phone, F.col("completion_date").alias("day")).agg(
        none.alias("calls"), F.count("*").alias("jobs"), F.count(F.when(F.col("jobs_total_revenue") > 0, 1)).alias("booked")
    )
    days = called.unionByName(worked).groupBy("phone", "day").agg(*(F.sum(c).alias(c) for c in ("calls", "jobs", "booked")))
    before = Window.partitionBy("phone").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)

    def since(what: str) -> Column:
        return F.coalesce(F.datediff("day", F.max(F.when(F.col(what) > 0, F.col("day"))).over(before)), F.lit(NEVER))

    return days.select(
        "phone",
        "day",
        *(F.coalesce(F.sum(c).over(before), none).alias(f"{c}_before") for c in ("calls", "jobs", "booked")),
        since("calls").alias("days_since_call"),
        since("jobs").alias("days_since_job"),
    )


def booked_days(jobs: DataFrame, calls: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Phones and call days that a job with revenue followed within ``days``."""
    booked = jobs.where(F.col("jobs_total_revenue") > 0)
    called = calls.select(F.col("customer_phone").alias("phone"), F.col("call_date").alias("day")).distinct()
    return touches_with_fact(called, booked, [("customer_phone", "phone")], "completion_date", "day", days)


def lead_examples(jobs: DataFrame, calls_clean: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Paid-search calls with their features and ``label``: 1 when they led to a booked job."""
    paid = filter_media(calls_clean, PAID_SEARCH)
    # Calls without a number get a key of their own, which matches nothing and keeps them apart.
    key = F.when(has_digit("customer_phone"), F.col("customer_phone")).otherwise(F.concat(F.lit("-"), F.xxhash64("call_time", "call_date")))
    history = phone_days(jobs, calls_clean)
    booked = booked_days(jobs, paid.where(has_digit("customer_phone")), days).withColumn("label", F.lit(1))
    known = history.join(booked, ["phone", "day"], "left")
    joined = paid.withColumns({"phone": key, "day": F.col("call_date")}).join(known, ["phone", "day"], "left")
    missing = {"calls_before": 0, "jobs_before": 0, "booked_before": 0, "days_since_call": NEVER, "days_since_job": NEVER}
    return joined.fillna(missing | {"label": 0}).select(
        "call_date", "call_time", "customer_phone", "tracking_number", "label", *HISTORY,
        *(F.col(c).isNotNull().cast("int").alias(f"has_{c}") for c in ("customer_name", "utm_term", "gclid")),
        *((F.length("customer_phone") == n).cast("int").alias(f"digits_{n}") for n in (0, 10, 11)),
        F.dayofweek("call_date").isin(1, 7).cast("int").alias("weekend"),
        F.coalesce(F.substring("call_time", 1, 2).cast("int").between(8, 17), F.lit(False)).cast("int").alias("office_hours"),
    )


def score_leads(examples: DataFrame, since: str) -> DataFrame:
    """Calls dated from ``since`` on with the chance that they lead to a booked job, learned from the calls before.

    Where all earlier calls ended alike, their outcome is the chance; without earlier calls it is 0.
    Learning reads the examples several times, so they are stored first.
    """
    ensure_checkpoint_dir(examples.sparkSession)
    examples = examples.checkpoint()
    known, new = examples.where(F.col("call_date") < since), examples.where(F.col("call_date") >= since)
    columns = ["call_date", "call_time", "customer_phone", "tracking_number", "label"]
    outcomes = [r[0] for r in known.select("label").distinct().collect()]
    if len(outcomes) < 2:
        return new.select(*columns, F.lit(float(sum(outcomes))).alias("score"))
    features = [c for c in examples.columns if c not in columns]
    # Counts and days spread over several powers of ten; their logarithms and a few steps fit a linear model better.
    scaled = {f"log_{c}": F.log1p(F.col(c)) for c in HISTORY} | {f"recent_{c}": (F.col(c) <= 60).cast("int") for c in HISTORY[3:]}
    steps = [
        VectorAssembler(inputCols=[c for c in features if c not in HISTORY] + list(scaled), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=50),
    ]
    model = Pipeline(stages=steps).fit(known.withColumns(scaled))
    chance = vector_to_array("probability")[1].alias("score")
    return model.transform(new.withColumns(scaled)).select(*columns, chance)
