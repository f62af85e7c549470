"""Keeping the paid-search ROAS table current as new exports land.

The stored table is partitioned by the month of ``date``.  When rows ingested
in ``[since, until)`` arrive, only the months they can change are rebuilt:

* a new or revised job row changes the rows of its own completion month;
* a new call or form pairs with jobs completed up to ``days`` days after it,
  so it changes every month from its own to the one ``days`` days later.

Those months are recomputed from every raw row ingested before ``until``
and written with a dynamic partition overwrite, so the other months keep
their stored files.  Replaying a batch rewrites the same months with the same
rows, and a refresh stopped part-way is finished by running it again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from touchledger.functions.dates import month_start, parse_call_datetime, parse_form_datetime, parse_job_date
from touchledger.operators.stacking import stack
from touchledger.plans import cleaning, roas
from touchledger.sources import Sources

MONTH = "month"
RAW_TABLES = ("raw_jobs", "raw_calls", "raw_forms")


def _ingested(df: DataFrame, since=None, until=None) -> DataFrame:
    if since is not None:
        df = df.where(F.col("ingested_at") >= F.lit(since).cast("timestamp"))
    if until is not None:
        df = df.where(F.col("ingested_at") < F.lit(until).cast("timestamp"))
    return df


def _reached(day: str, days: int) -> Column:
    """Months of the jobs that a touch of ``day`` can pair with."""
    return F.sequence(month_start(day), month_start(F.date_add(day, int(days))), F.expr("INTERVAL 1 MONTH"))


def roas_from_ingested(sources: Sources, until, as_of, days: int = roas.DEFAULT_DAYS, months: Sequence | None = None) -> DataFrame:
    """The ROAS table from raw rows ingested before ``until`` (keyword tables whole), with its month.

    With ``months``, only their rows: jobs, touches and spend that can't be part of them are left out of the joins.
    """
    raw = {t: _ingested(sources.read(t), until=until) for t in RAW_TABLES}
    jobs = cleaning.clean_jobs(raw["raw_jobs"], sources.read("business_units"))
    calls = cleaning.clean_calls(raw["raw_calls"], sources.read("call_mapping"), as_of)
    forms = cleaning.clean_forms(raw["raw_forms"], sources.read("form_mapping"), as_of)
    spend = [sources.read("keyword_metrics"), sources.read("keyword_conversions")]
    if months is not None:
        wanted = F.array(*(F.lit(m) for m in months))
        jobs = jobs.where(month_start("completion_date").isin(*months))
        calls = calls.where(F.arrays_overlap(_reached("call_date", days), wanted))
        forms = forms.where(F.arrays_overlap(_reached("date", days), wanted))
        spend = [s.where(month_start("day").isin(*months)) for s in spend]
    table = roas.paid_search_roas(jobs, calls, forms, *spend, sources.read("business_units"), days=days)
    return table.withColumn(MONTH, month_start("date"))


def _by_month(table: DataFrame) -> DataFrameWriter:
    """Writer of a few files per month; else every task would add one to each month."""
    return table.hint("rebalance", MONTH).write.mode("overwrite").partitionBy(MONTH)


def affected_months(sources: Sources, since, until, days: int = roas.DEFAULT_DAYS) -> DataFrame:
    """Distinct months whose ROAS rows the rows ingested in ``[since, until)`` can change."""
    jobs = _ingested(sources.read("raw_jobs"), since, until).select(parse_job_date("completion_date").alias("d"))
    calls = _ingested(sources.read("raw_calls"), since, until).select(parse_call_datetime("call_datetime").cast("date").alias("d"))
    forms = _ingested(sources.read("raw_forms"), since, until).select(parse_form_datetime("form_datetime").cast("date").alias("d"))
    touches = stack([calls, forms]).where(F.col("d").isNotNull())
    touched = touches.select(F.explode(_reached("d", days)).alias(MONTH))
    job_months = jobs.where(F.col("d").isNotNull()).select(month_start("d").alias(MONTH))
    return stack([job_months, touched]).distinct()


def build(sources: Sources, path: str, until, as_of, days: int = roas.DEFAULT_DAYS) -> None:
    """Write the whole table from rows ingested before ``until``."""
    _by_month(roas_from_ingested(sources, until, as_of, days)).parquet(path)


def refresh(sources: Sources, path: str, since, until, as_of, days: int = roas.DEFAULT_DAYS) -> list:
    """Rebuild the months that rows ingested in ``[since, until)`` reach; return those months.

    The month list is one row per calendar month, so it is small whatever
    the data volume; it is brought to the driver to bound the recompute.
    """
    months = sorted(r[MONTH] for r in affected_months(sources, since, until, days).collect())
    if not months:
        return []
    _by_month(roas_from_ingested(sources, until, as_of, days, months)).option("partitionOverwriteMode", "dynamic").parquet(path)
    return months


def read_table(sources: Sources, path: str) -> DataFrame:
    """The stored table without its partition column."""
    return sources.spark.read.parquet(path).drop(MONTH)
