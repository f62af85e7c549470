"""Cleaning raw job, call and form exports into typed, channel-enriched tables.

Each cleaner is a pure ``DataFrame -> DataFrame`` plan: parse, normalise, filter
and left-join the small mapping tables.  Rows whose date or amount text does
not parse are not output; the matching ``*_quarantine`` plan returns them with
the reason, so one bad export row never fails a whole refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.dates import (
    clock_text,
    month_cutoff,
    parse_call_datetime,
    parse_form_datetime,
    parse_job_date,
)
from touchledger.functions.money import parse_amount
from touchledger.functions.text import phone_digits, reorder_last_first, title_case
from touchledger.operators.filters import with_column_once
from touchledger.operators.lookups import call_channel_lookup, form_source_lookup, lookup_join

# Business units containing this word (any case) are internal and never reported.
ADMINISTRATIVE = "administrative"

JOBS_CLEAN_COLUMNS = (
    "completion_date",
    "customer_id",
    "customer_name",
    "customer_phone",
    "customer_email",
    "customer_address",
    "customer_zip",
    "customer_type",
    "business_unit",
    "job_id",
    "jobs_total_revenue",
    "campaign",
)

CALLS_CLEAN_COLUMNS = (
    "call_time",
    "call_date",
    "customer_name",
    "customer_phone",
    "tracking_number",
    "tracking_name",
    "call_source",
    "utm_source",
    "call_medium",
    "utm_term",
    "geography",
    "media",
    "placement",
    "source_type",
    "platform",
    "channel",
    "gclid",
)

FORMS_CLEAN_COLUMNS = (
    "time",
    "date",
    "customer_name",
    "customer_phone",
    "customer_email",
    "utm_term",
    "source",
    "source_type",
    "platform",
    "channel",
    "media",
    "placement",
    "gclid",
)


# ---------------------------------------------------------------- jobs


def _reportable_jobs(raw_jobs: DataFrame) -> DataFrame:
    """Dated, non-administrative job rows with their parsed date and amount."""
    bu = F.col("business_unit")
    kept = raw_jobs.where(
        F.col("completion_date").isNotNull()
        & bu.isNotNull()
        & ~F.lower(bu).contains(ADMINISTRATIVE)
    )
    return kept.withColumns(
        {
            "__date": parse_job_date("completion_date"),
            "__amount": parse_amount("jobs_total_rev"),
        }
    ).withColumns(
        {
            "__bad_date": F.col("__date").isNull(),
            "__bad_amount": F.col("jobs_total_rev").isNotNull() & F.col("__amount").isNull(),
        }
    )


def typed_jobs(raw_jobs: DataFrame, keep_ingested: bool = False) -> DataFrame:
    """Cleaned job columns before the campaign lookup (quarantined rows removed)."""
    t = _reportable_jobs(raw_jobs).where(~F.col("__bad_date") & ~F.col("__bad_amount"))
    cols = [
        F.col("__date").alias("completion_date"),
        "customer_id",
        title_case("customer_name_string").alias("customer_name"),
        F.col("customer_phone_string").alias("customer_phone"),
        F.lower("customer_email_string").alias("customer_email"),
        "customer_address",
        "customer_zip",
        "customer_type",
        "business_unit",
        "job_id",
        F.col("__amount").alias("jobs_total_revenue"),
    ]
    if keep_ingested:
        cols.append("ingested_at")
    return t.select(*cols)


def clean_jobs(raw_jobs: DataFrame, business_units: DataFrame, keep_ingested: bool = False) -> DataFrame:
    """Typed, tidied jobs with the campaign of their business unit.

    Keeps dated rows whose business unit does not mention ``administrative``
    (a NULL unit is dropped).  Names are title-cased, emails lower-cased (not
    trimmed), amounts lose ``$`` and ``,``.  The phone is passed through as
    exported.  A unit listed twice in ``business_units`` gives two rows;
    repeated export rows are kept.
    """
    jobs = typed_jobs(raw_jobs, keep_ingested)
    out = lookup_join(jobs, business_units, ["business_unit"], ["campaign"])
    cols = list(JOBS_CLEAN_COLUMNS) + (["ingested_at"] if keep_ingested else [])
    return out.select(*cols)


def jobs_quarantine(raw_jobs: DataFrame) -> DataFrame:
    """Reportable raw job rows set aside because their date or amount does not parse."""
    t = _reportable_jobs(raw_jobs).where(F.col("__bad_date") | F.col("__bad_amount"))
    reason = F.concat_ws(
        "; ",
        F.when(F.col("__bad_date"), F.lit("unparseable completion_date")),
        F.when(F.col("__bad_amount"), F.lit("unparseable jobs_total_rev")),
    )
    return t.select(F.lit("raw_jobs").alias("table_name"), reason.alias("reason"), *raw_jobs.columns)


# ---------------------------------------------------------------- calls


def _parsed_calls(raw_calls: DataFrame) -> DataFrame:
    return with_column_once(raw_calls, "__ts", parse_call_datetime("call_datetime"))


def typed_calls(raw_calls: DataFrame, as_of=None, closed_months_only: bool = True, keep_ingested: bool = False) -> DataFrame:
    """Parsed and normalised calls before the channel lookup."""
    p = _parsed_calls(raw_calls).where(F.col("__ts").isNotNull())
    cols = [
        clock_text(F.col("__ts")).alias("call_time"),
        F.col("__ts").cast("date").alias("call_date"),
        title_case(reorder_last_first("customer_name")).alias("customer_name"),
        phone_digits("customer_phone").alias("customer_phone"),
        phone_digits("tracking_phone").alias("tracking_number"),
        "tracking_name",
        F.col("tracking_source").alias("call_source"),
        "utm_source",
        F.col("utm_medium").alias("call_medium"),
        "utm_term",
        "gclid",
    ]
    if keep_ingested:
        cols.append("ingested_at")
    calls = p.select(*cols)
    if closed_months_only:
        calls = calls.where(F.col("call_date") < month_cutoff(as_of))
    return calls


def clean_calls(
    raw_calls: DataFrame,
    call_mapping: DataFrame,
    as_of=None,
    closed_months_only: bool = True,
    keep_ingested: bool = False,
) -> DataFrame:
    """Calls of closed months, parsed, normalised and enriched with channel attributes.

    ``call_date`` and ``call_time`` come from ``YYYY-MM-DD HH:MM:SS`` text;
    ``Last, First`` names are reordered and title-cased; phones keep digits
    and commas only (the blocked caller id ``Restricted`` becomes '').  Each
    call gets one row per mapping row matching its tracking number or its
    tracking source; unmatched calls keep NULL channel columns.  Only calls
    before the first day of ``as_of``'s month are kept (today by default).
    """
    calls = typed_calls(raw_calls, as_of, closed_months_only, keep_ingested)
    out = call_channel_lookup(calls, call_mapping)
    cols = list(CALLS_CLEAN_COLUMNS) + (["ingested_at"] if keep_ingested else [])
    return out.select(*cols)


def calls_quarantine(raw_calls: DataFrame) -> DataFrame:
    """Raw calls whose ``call_datetime`` is present but does not parse."""
    p = _parsed_calls(raw_calls).where(F.col("call_datetime").isNotNull() & F.col("__ts").isNull())
    return p.select(
        F.lit("raw_calls").alias("table_name"), F.lit("unparseable call_datetime").alias("reason"), *raw_calls.columns
    )


# ---------------------------------------------------------------- forms


def _parsed_forms(raw_forms: DataFrame) -> DataFrame:
    return with_column_once(raw_forms, "__ts", parse_form_datetime("form_datetime"))


def typed_forms(raw_forms: DataFrame, as_of=None, closed_months_only: bool = True, keep_ingested: bool = False) -> DataFrame:
    p = _parsed_forms(raw_forms).where(F.col("__ts").isNotNull())
    cols = [
        clock_text(F.col("__ts")).alias("time"),
        F.col("__ts").cast("date").alias("date"),
        title_case("customer_name").alias("customer_name"),
        phone_digits("customer_phone").alias("customer_phone"),
        F.lower("customer_email").alias("customer_email"),
        "utm_source",
        "utm_term",
        "gclid",
    ]
    if keep_ingested:
        cols.append("ingested_at")
    forms = p.select(*cols)
    if closed_months_only:
        forms = forms.where(F.col("date") < month_cutoff(as_of))
    return forms


def clean_forms(
    raw_forms: DataFrame,
    form_mapping: DataFrame,
    as_of=None,
    closed_months_only: bool = True,
    keep_ingested: bool = False,
) -> DataFrame:
    """Dated web forms of closed months, normalised and enriched with source attributes.

    ``M/D/YY h:MM AM|PM`` text gives ``date`` and a 24-hour ``time``; names are
    title-cased, phones keep digits and commas, emails are lower-cased.  Each
    form gets one row per mapping row whose source equals its ``utm_source``
    ignoring case, with the mapping's spelling of ``source``.
    """
    forms = typed_forms(raw_forms, as_of, closed_months_only, keep_ingested)
    out = form_source_lookup(forms, form_mapping)
    cols = list(FORMS_CLEAN_COLUMNS) + (["ingested_at"] if keep_ingested else [])
    return out.select(*cols)


def forms_quarantine(raw_forms: DataFrame) -> DataFrame:
    """Raw forms whose ``form_datetime`` is present but does not parse."""
    p = _parsed_forms(raw_forms).where(F.col("form_datetime").isNotNull() & F.col("__ts").isNull())
    return p.select(
        F.lit("raw_forms").alias("table_name"), F.lit("unparseable form_datetime").alias("reason"), *raw_forms.columns
    )
