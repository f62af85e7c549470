"""What a job will bring, from what is known when the visit is booked.

A linear regression over the plan of the visit, the business unit, the kind of
customer and the paid touches before the job learns from jobs completed up to
a given day and values those after it.  Parts and hours count separately for
each kind of visit, since an hour of installing isn't worth one of looking.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Interaction, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.text import strip
from touchledger.plans.attribution import job_touches
from touchledger.sources.sinks import ensure_checkpoint_dir

_KINDS = ("unit", "customer", "visit")
_PLAN = ("hours", "parts", "age")
_RESULT = ("job_id", "completion_date", "business_unit", "revenue")


def job_examples(current_jobs: DataFrame, job_scopes: DataFrame, calls_clean: DataFrame, forms_clean: DataFrame) -> DataFrame:
    """One row per job with its revenue and features; what isn't known of a visit is 0 and marked as such."""
    touches = job_touches(current_jobs, calls_clean, forms_clean).where("position = 1").select("job_id", "touches")
    named = lambda column: F.coalesce(F.nullif(F.lower(strip(column)), F.lit("")), F.lit("unknown")).alias(column)
    plans = job_scopes.select("job_id", named("visit_kind"), "planned_hours", "parts_list_cost", "equipment_age_years")
    joined = current_jobs.join(plans, "job_id", "left").join(touches, "job_id", "left")
    numbers = {"hours": "planned_hours", "parts": "parts_list_cost", "age": "equipment_age_years"}
    return joined.select(
        "job_id", "completion_date", "business_unit", F.col("jobs_total_revenue").cast("double").alias("revenue"),
        named("business_unit").alias("unit"), named("customer_type").alias("customer"), F.coalesce("visit_kind", F.lit("unknown")).alias("visit"),
        *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(name) for name, c in numbers.items()),
        *(F.col(c).isNull().cast("double").alias(f"no_{name}") for name, c in numbers.items()),
        F.coalesce("touches", F.lit(0)).cast("double").alias("touches"),
    )


def predict_values(examples: DataFrame, since: str) -> DataFrame:
    """Jobs completed from ``since`` on with their revenue and what the earlier jobs let expect.

    Without an earlier job of known revenue nothing is expected (NULL).
    Learning reads the examples several times, so they are stored first.
    """
    ensure_checkpoint_dir(examples.sparkSession)
    examples = examples.checkpoint()
    known = examples.where((F.col("completion_date") < since) & F.col("revenue").isNotNull())
    new = examples.where(F.col("completion_date") >= since)
    if known.isEmpty():
        return new.select(*_RESULT, F.lit(None).cast("double").alias("expected"))
    # Kinds are numbered by how often they occur; new ones get a number of their own.
    steps = [
        StringIndexer(inputCols=list(_KINDS), outputCols=[f"{k}_number" for k in _KINDS], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{k}_number" for k in _KINDS], outputCols=[f"{k}_is" for k in _KINDS], dropLast=False),
        VectorAssembler(inputCols=list(_PLAN), outputCol="plan"),
        Interaction(inputCols=["visit_is", "plan"], outputCol="visit_plan"),
        VectorAssembler(inputCols=[*(f"{k}_is" for k in _KINDS), "plan", "visit_plan", *(f"no_{p}" for p in _PLAN), "touches"], outputCol="features"),
        LinearRegression(labelCol="revenue", predictionCol="expected", regParam=1.0, maxIter=50),
    ]
    return Pipeline(stages=steps).fit(known).transform(new).select(*_RESULT, "expected")
