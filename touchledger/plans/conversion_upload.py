"""Booked revenue reported back to the ad platform by click id.

The platform is told when a job brings its first revenue (``CONVERSION``),
when a later export changes it (``RESTATEMENT``) and when nothing is left of
it (``RETRACTION``).  Each report is written once to a table with a folder per
day, from which the day's upload is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.dates import utc_date
from touchledger.functions.money import MEASURE, zero_measure
from touchledger.functions.text import strip
from touchledger.plans.attribution import job_touches
from touchledger.plans.jobs_history import latest_versions
from touchledger.plans.roas import DEFAULT_DAYS
from touchledger.sources.keyed import exists

UPLOAD_COLUMNS = ("job_id", "reported_at", "kind", "gclid", "completion_date", "value")
DAY = "reported_on"


def last_clicks(current_jobs: DataFrame, calls_clean: DataFrame, forms_clean: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """``job_id, gclid, completion_date``: the click id of each job's latest paid touch that has one."""
    clicked = strip("gclid") != ""
    touches = job_touches(current_jobs, calls_clean.where(clicked), forms_clean.where(clicked), days)
    return touches.where(F.col("position") == F.col("touches")).select("job_id", "gclid", "completion_date")


def value_changes(versions: DataFrame) -> DataFrame:
    """``job_id, reported_at, kind, value`` for every export that changed what a job is worth.

    ``versions`` are the rows of :func:`jobs_history.job_versions`.  Missing and
    negative revenue is worth nothing.
    """
    worth = F.greatest(F.coalesce("jobs_total_revenue", zero_measure()), zero_measure()).cast(MEASURE)
    exports = latest_versions(versions, ("job_id", "ingested_at")).select("job_id", "ingested_at", worth.alias("value"))
    before = F.coalesce(F.lag("value").over(Window.partitionBy("job_id").orderBy("ingested_at")), zero_measure())
    kind = F.when(F.col("before") == 0, "CONVERSION").when(F.col("value") == 0, "RETRACTION").otherwise("RESTATEMENT")
    changed = exports.withColumn("before", before).where(F.col("value") != F.col("before"))
    return changed.select("job_id", F.col("ingested_at").alias("reported_at"), kind.alias("kind"), "value")


def conversion_reports(versions: DataFrame, calls_clean: DataFrame, forms_clean: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Everything the platform should have been told, for jobs that followed a click."""
    clicks = last_clicks(latest_versions(versions), calls_clean, forms_clean, days)
    return value_changes(versions).join(clicks, "job_id").select(*UPLOAD_COLUMNS)


def write_upload(reports: DataFrame, path: str) -> DataFrame:
    """Add the reports that ``path`` doesn't hold yet, and return all that it holds.

    What has been reported stays as it is, even if a touch that arrived since
    would now give the job another click id.
    """
    spark = reports.sparkSession
    new = reports.withColumn(DAY, utc_date("reported_at"))
    if exists(spark, path):
        new = new.join(spark.read.parquet(path).select("job_id", "reported_at"), ["job_id", "reported_at"], "left_anti")
    new.repartition(DAY).write.mode("append").partitionBy(DAY).parquet(path)
    return spark.read.schema(new.schema).parquet(path).select(*UPLOAD_COLUMNS)
