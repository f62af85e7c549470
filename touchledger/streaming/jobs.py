"""Continuous versions of the cleaning and call reports over landing exports.

Each ``start_*`` function wires one Structured Streaming query from a stream
of raw rows to its sink and returns the started query; ``run_*`` helpers in
:mod:`touchledger.streaming.runs` drive them over a landing folder with an
``availableNow`` trigger and read the final sink content back.

* Cleaning streams reuse the batch cleaners on every micro-batch, so a row
  is cleaned exactly as the batch job cleans it; valid and unparseable rows
  go to two sinks written by batch id.
* The hourly call volume is a keyed running count in update mode; its state
  is never dropped, so a call arriving months late still counts.
* The daily paid-search counts close a call day once calls a week newer have
  arrived on an earlier day; later rows for a closed day are dropped.
* Current jobs and customer histories are tables that every export is merged
  into by key.
* Call and job matching is a stream-stream interval join whose state is
  kept long enough for either side to arrive 200 days late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchledger.functions.dates import epoch_day, parse_call_datetime, utc_date
from touchledger.functions.text import phone_digits
from touchledger.operators.lookback import job_buckets, touch_bucket
from touchledger.operators.lookups import paid_call_channels
from touchledger.plans import cleaning, customer_history, jobs_history
from touchledger.plans.roas import DEFAULT_DAYS, PAID_SEARCH
from touchledger.sources.keyed import KeyedTable
from touchledger.streaming.sinks import BATCH_COLUMN, batch_writer, read_batches, run_until_caught_up, write_batch

# Rows this many days behind the newest event seen so far still pair.
MAX_LATENESS_DAYS = 200

# A paid-search day is closed once it is more than this many days behind the newest call day.
CLOSE_AFTER_DAYS = 7


def _day_instant(date_col: str):
    """UTC midnight of a DATE as a TIMESTAMP, the event time of day-grained rows."""
    return F.timestamp_seconds(epoch_day(date_col).cast("bigint") * F.lit(86400))


# ---------------------------------------------------------------- cleaning


def _cleaning_batch(clean, quarantine, clean_path: str, quarantine_path: str):
    def _write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch_writer(clean_path, clean)(batch, batch_id)
            batch_writer(quarantine_path, quarantine)(batch, batch_id)
        finally:
            batch.unpersist()

    return _write


def start_clean_calls(raw_calls: DataFrame, call_mapping: DataFrame, sink: str, quarantine: str, checkpoint: str) -> StreamingQuery:
    """Clean every landed call as :func:`cleaning.clean_calls` does, with no month cutoff."""
    fn = _cleaning_batch(
        lambda b: cleaning.clean_calls(b, call_mapping, closed_months_only=False),
        cleaning.calls_quarantine,
        sink,
        quarantine,
    )
    return run_until_caught_up(raw_calls.sparkSession, raw_calls.writeStream.foreachBatch(fn), checkpoint)


def start_clean_forms(raw_forms: DataFrame, form_mapping: DataFrame, sink: str, quarantine: str, checkpoint: str) -> StreamingQuery:
    """Clean every landed web form as :func:`cleaning.clean_forms` does, with no month cutoff."""
    fn = _cleaning_batch(
        lambda b: cleaning.clean_forms(b, form_mapping, closed_months_only=False),
        cleaning.forms_quarantine,
        sink,
        quarantine,
    )
    return run_until_caught_up(raw_forms.sparkSession, raw_forms.writeStream.foreachBatch(fn), checkpoint)


# ---------------------------------------------------------------- call counts


def call_volume_updates(raw_calls: DataFrame) -> DataFrame:
    """Running calls and blocked calls per tracking number and clock hour (update mode)."""
    ts = parse_call_datetime("call_datetime")
    calls = raw_calls.select(
        phone_digits("tracking_phone").alias("tracking_number"),
        # Taken from the clock as written; date_trunc would go through the session's time zone.
        (ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), F.second(ts))).alias("hour"),
        (~F.coalesce(F.col("customer_phone").rlike("[0-9]"), F.lit(False))).alias("blocked"),
    ).where(F.col("hour").isNotNull())
    return calls.groupBy("tracking_number", "hour").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("blocked"), 1)).alias("blocked_calls"),
    )


def start_call_volume_hourly(raw_calls: DataFrame, updates_sink: str, checkpoint: str) -> StreamingQuery:
    writer = call_volume_updates(raw_calls).writeStream.outputMode("update").foreachBatch(batch_writer(updates_sink))
    return run_until_caught_up(raw_calls.sparkSession, writer, checkpoint, keeps_state=True)


def paid_search_calls(raw_calls: DataFrame, call_mapping: DataFrame) -> DataFrame:
    """Parsed calls whose mapping row says Paid Search, one row per such mapping row.

    Built from equi-joins only, so it runs on a stream as well as on a table.
    """
    calls = cleaning.typed_calls(raw_calls, closed_months_only=False)
    return paid_call_channels(calls, call_mapping, PAID_SEARCH)


def paid_caller_counts(raw_calls: DataFrame, call_mapping: DataFrame) -> DataFrame:
    """Paid-search calls per arrival day, call day, placement and caller.

    ``arrival`` is the UTC day of ``ingested_at``.  Callers stay rows, so no
    group holds the list of a busy day's phones.
    """
    calls = cleaning.typed_calls(raw_calls, closed_months_only=False, keep_ingested=True)
    paid = paid_call_channels(calls, call_mapping, PAID_SEARCH).withColumn("arrival", utc_date("ingested_at"))
    return paid.groupBy("arrival", "call_date", "placement", "customer_phone").agg(F.count(F.lit(1)).alias("calls"))


def newest_call_days(counts: DataFrame) -> DataFrame:
    """The newest call day among the calls of each arrival day; rows without an arrival day don't count."""
    return counts.where(F.col("arrival").isNotNull()).groupBy("arrival").agg(F.max("call_date").alias("newest"))


def on_time(counts: DataFrame, newest: DataFrame, days: int = CLOSE_AFTER_DAYS) -> DataFrame:
    """Drop calls whose day had closed before the day they arrived.

    A day is closed for an arrival day once it is more than ``days`` days
    behind the newest call day of all earlier arrival days in ``newest``
    (several rows per arrival day are fine).  ``newest`` has a row or so per
    calendar day, so one ordered window over it stays small at any volume.
    """
    earlier = Window.orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    per_day = newest.groupBy("arrival").agg(F.max("newest").alias("newest"))
    closed = per_day.select(
        F.col("arrival").alias("mark_day"), F.date_sub(F.max("newest").over(earlier), int(days)).alias("closed_before")
    )
    marked = counts.join(closed, F.col("arrival") == F.col("mark_day"), "left")
    kept = marked.where(F.col("closed_before").isNull() | (F.col("call_date") >= F.col("closed_before")))
    return kept.select(*counts.columns)


def start_daily_paid_touches(
    raw_calls: DataFrame, call_mapping: DataFrame, counts_sink: str, newest_sink: str, checkpoint: str
) -> StreamingQuery:
    """Append each micro-batch's on-time calls, judging every arrival day by the days before it.

    A micro-batch may hold any number of arrival days, as long as exports
    land in arrival order.  The newest call days of earlier micro-batches are
    read back from ``newest_sink``; a replayed micro-batch ignores what later
    ones wrote, so it writes the same rows again.
    """

    def _write(batch: DataFrame, batch_id: int) -> None:
        counts = paid_caller_counts(batch, call_mapping).persist()
        try:
            write_batch(newest_call_days(counts), newest_sink, batch_id)
            newest = read_batches(batch.sparkSession, newest_sink).where(F.col(BATCH_COLUMN) <= batch_id)
            write_batch(on_time(counts, newest), counts_sink, batch_id)
        finally:
            counts.unpersist()

    return run_until_caught_up(raw_calls.sparkSession, raw_calls.writeStream.foreachBatch(_write), checkpoint)


def daily_paid_touches(counts: DataFrame) -> DataFrame:
    """Calls and distinct callers per call day and placement, from the counts written so far."""
    return counts.groupBy("call_date", "placement").agg(
        F.sum("calls").alias("calls"), F.countDistinct("customer_phone").alias("callers")
    )


# ---------------------------------------------------------------- current jobs


def _merge_stream(raw_jobs: DataFrame, merge, checkpoint: str) -> StreamingQuery:
    """Run ``merge(batch, batch_id)`` on every micro-batch, which is read once."""

    def _write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            merge(batch, batch_id)
        finally:
            batch.unpersist()

    return run_until_caught_up(raw_jobs.sparkSession, raw_jobs.writeStream.foreachBatch(_write), checkpoint)


def start_current_jobs(raw_jobs: DataFrame, business_units: DataFrame, table: KeyedTable, checkpoint: str) -> StreamingQuery:
    """Merge each micro-batch's winning version per job into the jobs table keyed by ``job_id``.

    The winner rule is a maximum, so order and repeats of exports don't matter.
    """
    return _merge_stream(
        raw_jobs,
        lambda batch, i: table.merge(jobs_history.current_jobs(batch, business_units), jobs_history.latest_versions, i),
        checkpoint,
    )


def start_customer_history(raw_jobs: DataFrame, table: KeyedTable, checkpoint: str) -> StreamingQuery:
    """Merge each micro-batch of job rows into the history of customers' details."""
    return _merge_stream(raw_jobs, lambda batch, i: customer_history.merge_export(table, batch, i), checkpoint)


# ---------------------------------------------------------------- call and job pairs


def call_job_pairs(
    raw_jobs: DataFrame,
    business_units: DataFrame,
    raw_calls: DataFrame,
    call_mapping: DataFrame,
    days: int = DEFAULT_DAYS,
    max_lateness_days: int = MAX_LATENESS_DAYS,
) -> DataFrame:
    """Stream-stream join of cleaned jobs and paid-search calls on phone within ``days``.

    Both sides carry a watermark ``max_lateness_days`` (plus one, as a row
    exactly at the watermark counts as late) behind their newest event, so
    Spark keeps a call in state until no job that could still arrive can
    pair with it, and likewise for jobs.  As in the batch lookback join, the
    join key adds a time bucket of ``days + 1`` days, so one busy phone is
    spread over many state partitions instead of one.
    """
    delay = f"{max_lateness_days + 1} days"
    jobs = (
        cleaning.clean_jobs(raw_jobs, business_units)
        .select("job_id", "completion_date", "customer_phone")
        .withColumn("job_event", _day_instant("completion_date"))
        .withColumn("job_bucket", job_buckets("completion_date", days))
        .withWatermark("job_event", delay)
    )
    calls = (
        paid_search_calls(raw_calls, call_mapping)
        .select(
            F.col("customer_phone").alias("call_phone"),
            "call_date",
            "call_time",
            "utm_term",
            "gclid",
        )
        .withColumn("call_event", _day_instant("call_date"))
        .withColumn("call_bucket", touch_bucket("call_date", days))
        .withWatermark("call_event", delay)
    )
    cond = (
        (F.col("customer_phone") == F.col("call_phone"))
        & (F.col("job_bucket") == F.col("call_bucket"))
        & (F.col("call_event") >= F.col("job_event") - F.expr(f"INTERVAL {int(days)} DAYS"))
        & (F.col("call_event") <= F.col("job_event"))
    )
    pairs = jobs.join(calls, cond, "inner")
    return pairs.select("job_id", "completion_date", "customer_phone", "call_date", "call_time", "utm_term", "gclid")


def start_call_job_matches(
    raw_jobs: DataFrame,
    business_units: DataFrame,
    raw_calls: DataFrame,
    call_mapping: DataFrame,
    sink: str,
    checkpoint: str,
    days: int = DEFAULT_DAYS,
) -> StreamingQuery:
    pairs = call_job_pairs(raw_jobs, business_units, raw_calls, call_mapping, days)
    writer = pairs.writeStream.outputMode("append").foreachBatch(batch_writer(sink))
    return run_until_caught_up(pairs.sparkSession, writer, checkpoint, keeps_state=True)


__all__ = [
    "call_job_pairs",
    "call_volume_updates",
    "daily_paid_touches",
    "newest_call_days",
    "on_time",
    "paid_caller_counts",
    "paid_search_calls",
    "start_call_job_matches",
    "start_call_volume_hourly",
    "start_clean_calls",
    "start_clean_forms",
    "start_current_jobs",
    "start_customer_history",
    "start_daily_paid_touches",
]
