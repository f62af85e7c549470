"""Scheduled runs of the streams: catch up on landed files, then read the sink.

Each function takes the landing folder of the raw export(s), the static
lookup tables, and an output folder on shared storage.  Under the output
folder it keeps ``checkpoint/`` (stream progress and state) and the sink
folders.  Calling it again with the same folders only processes files that
landed since, and a run stopped part-way resumes from its checkpoint, so the
final content is the same either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchledger.plans.cleaning import CALLS_CLEAN_COLUMNS, FORMS_CLEAN_COLUMNS
from touchledger.plans.customer_history import history
from touchledger.sources.keyed import KeyedTable
from touchledger.streaming import jobs
from touchledger.streaming.sinks import BATCH_COLUMN, latest_per_key, read_batches, read_landed, spread


def _cleaned(spark: SparkSession, sink: str, columns) -> DataFrame:
    return read_batches(spark, sink).select(*columns)


def clean_calls(
    spark: SparkSession, landed_calls: str, call_mapping: DataFrame, out: str, max_files_per_trigger: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Run the call cleaning stream; return the cleaned calls and the quarantined raw rows."""
    raw = spread(read_landed(spark, landed_calls, "raw_calls", max_files_per_trigger))
    jobs.start_clean_calls(raw, call_mapping, f"{out}/calls_clean", f"{out}/quarantine", f"{out}/checkpoint")
    return _cleaned(spark, f"{out}/calls_clean", CALLS_CLEAN_COLUMNS), read_batches(spark, f"{out}/quarantine").drop(BATCH_COLUMN)


def clean_forms(
    spark: SparkSession, landed_forms: str, form_mapping: DataFrame, out: str, max_files_per_trigger: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Run the web form cleaning stream; return the cleaned forms and the quarantined raw rows."""
    raw = spread(read_landed(spark, landed_forms, "raw_forms", max_files_per_trigger))
    jobs.start_clean_forms(raw, form_mapping, f"{out}/forms_clean", f"{out}/quarantine", f"{out}/checkpoint")
    return _cleaned(spark, f"{out}/forms_clean", FORMS_CLEAN_COLUMNS), read_batches(spark, f"{out}/quarantine").drop(BATCH_COLUMN)


def call_volume_hourly(spark: SparkSession, landed_calls: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the hourly call count stream; return the current count per tracking number and hour."""
    raw = spread(read_landed(spark, landed_calls, "raw_calls", max_files_per_trigger))
    jobs.start_call_volume_hourly(raw, f"{out}/updates", f"{out}/checkpoint")
    updates = read_batches(spark, f"{out}/updates")
    return latest_per_key(updates, ["tracking_number", "hour"]).select("tracking_number", "hour", "calls", "blocked_calls")


def daily_paid_touches(
    spark: SparkSession, landed_calls: str, call_mapping: DataFrame, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the daily paid-search call count stream; return the count per call day and placement."""
    raw = spread(read_landed(spark, landed_calls, "raw_calls", max_files_per_trigger))
    jobs.start_daily_paid_touches(raw, call_mapping, f"{out}/counts", f"{out}/newest", f"{out}/checkpoint")
    return jobs.daily_paid_touches(read_batches(spark, f"{out}/counts"))


def current_jobs(
    spark: SparkSession, landed_jobs: str, business_units: DataFrame, out: str, max_files_per_trigger: int | None = None, parts: int = 64
) -> DataFrame:
    """Merge job exports landed since the last run; return one current row per job.

    ``parts`` sizes the stored table (see :class:`KeyedTable`) and must stay the same for a folder.
    """
    table = KeyedTable(spark, f"{out}/jobs", ["job_id"], parts)
    jobs.start_current_jobs(read_landed(spark, landed_jobs, "raw_jobs", max_files_per_trigger), business_units, table, f"{out}/checkpoint")
    return table.read()


def customer_details(
    spark: SparkSession, landed_jobs: str, out: str, max_files_per_trigger: int | None = None, parts: int = 64
) -> DataFrame:
    """Merge job exports landed since the last run; return the dated history of every customer's details."""
    table = KeyedTable(spark, f"{out}/customers", ["customer_id"], parts)
    jobs.start_customer_history(read_landed(spark, landed_jobs, "raw_jobs", max_files_per_trigger), table, f"{out}/checkpoint")
    return history(table.read())


def call_job_matches(
    spark: SparkSession,
    landed_jobs: str,
    business_units: DataFrame,
    landed_calls: str,
    call_mapping: DataFrame,
    out: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the call and job matching stream; return every pair emitted so far."""
    raw_jobs = read_landed(spark, landed_jobs, "raw_jobs", max_files_per_trigger)
    raw_calls = spread(read_landed(spark, landed_calls, "raw_calls", max_files_per_trigger))
    jobs.start_call_job_matches(raw_jobs, business_units, raw_calls, call_mapping, f"{out}/pairs", f"{out}/checkpoint")
    return read_batches(spark, f"{out}/pairs").drop(BATCH_COLUMN)
