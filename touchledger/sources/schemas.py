"""Declared schemas of every input table.

Inputs are always read with these schemas, never inferred, so a drifting
export fails loudly at the scan instead of silently changing types downstream.
All columns are nullable.  Money and fractional measures are ``decimal(38,9)``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_S = StringType()
_L = LongType()
_D = DateType()
_DEC = DecimalType(38, 9)
_TS = TimestampType()


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


RAW_JOBS = _schema(
    ("completion_date", _S),
    ("customer_id", _L),
    ("customer_name_string", _S),
    ("customer_phone_string", _S),
    ("customer_email_string", _S),
    ("customer_address", _S),
    ("customer_zip", _S),
    ("customer_type", _S),
    ("business_unit", _S),
    ("job_id", _L),
    ("jobs_total_rev", _S),
    ("ingested_at", _TS),
)

RAW_CALLS = _schema(
    ("call_datetime", _S),
    ("customer_name", _S),
    ("customer_phone", _S),
    ("tracking_phone", _S),
    ("tracking_name", _S),
    ("tracking_source", _S),
    ("utm_source", _S),
    ("utm_medium", _S),
    ("utm_term", _S),
    ("gclid", _S),
    ("ingested_at", _TS),
)

RAW_FORMS = _schema(
    ("form_datetime", _S),
    ("customer_name", _S),
    ("customer_phone", _S),
    ("customer_email", _S),
    ("utm_source", _S),
    ("utm_term", _S),
    ("gclid", _S),
    ("ingested_at", _TS),
)

KEYWORD_METRICS = _schema(
    ("day", _D),
    ("account_name", _S),
    ("campaign", _S),
    ("search_keyword_match_type", _S),
    ("search_keyword", _S),
    ("cost", _DEC),
    ("impressions", _L),
    ("clicks", _L),
    ("video_played_to_100", _DEC),
)

KEYWORD_CONVERSIONS = _schema(
    ("day", _D),
    ("account_name", _S),
    ("campaign", _S),
    ("search_keyword_match_type", _S),
    ("search_keyword", _S),
    ("conversion_source", _S),
    ("conversion_action", _S),
    ("conversions", _DEC),
)

AD_CONVERSIONS = _schema(
    ("date", _D),
    ("profile_id", _L),
    ("profile", _S),
    ("campaign_id", _L),
    ("campaign_name", _S),
    ("conversion_tracker_id", _L),
    ("conversion_type_name", _S),
    ("conversions", _DEC),
    ("estimated_total_conversions", _DEC),
)

TOUCH_CONTACTS = _schema(
    ("touch_type", _S),
    ("call_date", _D),
    ("geography", _S),
    ("placement", _S),
    ("caller_phone", _S),
    ("customer_phone", _S),
    ("customer_email", _S),
    ("media", _S),
)

BUSINESS_UNITS = _schema(("business_unit", _S), ("campaign", _S), ("geography", _S))

CALL_MAPPING = _schema(
    ("number_dialed", _S),
    ("callrail_campaign", _S),
    ("geography", _S),
    ("media", _S),
    ("placement", _S),
    ("source_type", _S),
    ("platform", _S),
    ("channel", _S),
)

FORM_MAPPING = _schema(
    ("source", _S),
    ("source_type", _S),
    ("platform", _S),
    ("channel", _S),
    ("media", _S),
    ("placement", _S),
)

ACCOUNT_MAPPING = _schema(("vendor_account_id", _L), ("client_name", _S), ("account_name", _S))

TACTIC_MAPPING = _schema(("tactic_string", _S), ("vendor", _S), ("media_ppc", _S), ("ad_type", _S))

MEDIA_PLAN = _schema(
    ("line_id", _L), ("plan_month", _D), ("campaign", _S), ("geography", _S), ("placement", _S), ("planned_spend", _DEC)
)

JOB_SCOPES = _schema(
    ("job_id", _L),
    ("booked_on", _D),
    ("visit_kind", _S),
    ("planned_hours", _DEC),
    ("parts_list_cost", _DEC),
    ("equipment_age_years", _L),
)

SERVICE_REQUESTS = _schema(
    ("request_id", _L),
    ("touch_type", _S),
    ("request_date", _D),
    ("customer_name", _S),
    ("customer_phone", _S),
    ("customer_email", _S),
    ("service_address", _S),
    ("service_zip", _S),
)

SCHEMAS: dict[str, StructType] = {
    "raw_jobs": RAW_JOBS,
    "raw_calls": RAW_CALLS,
    "raw_forms": RAW_FORMS,
    "keyword_metrics": KEYWORD_METRICS,
    "keyword_conversions": KEYWORD_CONVERSIONS,
    "ad_conversions": AD_CONVERSIONS,
    "touch_contacts": TOUCH_CONTACTS,
    "media_plan": MEDIA_PLAN,
    "job_scopes": JOB_SCOPES,
    "service_requests": SERVICE_REQUESTS,
    "business_units": BUSINESS_UNITS,
    "call_mapping": CALL_MAPPING,
    "form_mapping": FORM_MAPPING,
    "account_mapping": ACCOUNT_MAPPING,
    "tactic_mapping": TACTIC_MAPPING,
}

# Small reference tables that do not grow with the facts.
LOOKUP_TABLES = ("business_units", "call_mapping", "form_mapping", "account_mapping", "tactic_mapping")
