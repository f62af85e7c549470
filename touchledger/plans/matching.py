"""Matching completed jobs to the paid touches that share a contact with them.

Jobs, calls and forms each carry comma-separated phone and email lists.  A
job matches a touch when a phone entry or an email entry is shared and the
touch lies within the lookback window before completion.  The report lists,
per window, each matched job with the touch's placement and geography.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.naming import middle_segment
from touchledger.functions.text import split_list, title_case
from touchledger.operators.contacts import EMAIL, PHONE, contact_tokens, explode_tokens, merge_phones
from touchledger.operators.filters import PAID_SEARCH, filter_media
from touchledger.operators.lookback import lag_days, lookback_join

DEFAULT_WINDOWS = (30, 14, 7)

# Call emails starting with this text are print-shop placeholders, not contacts.
CALL_EMAIL_EXCLUDED_PREFIX = "print"

MATCH_JOB_COLUMNS = (
    "completion_date",
    "customer_id",
    "customer_name",
    "customer_phone",
    "customer_email",
    "customer_address",
    "customer_zip",
    "business_unit",
    "job_id",
    "jobs_total_revenue",
)

MATCH_COLUMNS = MATCH_JOB_COLUMNS + (
    "campaign",
    "lookback_window",
    "placement",
    "media",
    "geography",
)


def touch_contact_lists(touches: DataFrame) -> DataFrame:
    """Touches with ``phone_list`` and ``email_list``.

    A call's phones are its caller phone and customer phone (caller NULL
    means no list at all); a form's phones are its customer phone.
    """
    is_call = F.col("touch_type") == F.lit("call")
    phones = F.when(is_call, merge_phones("caller_phone", "customer_phone")).otherwise(F.col("customer_phone"))
    return touches.withColumns({"phone_list": split_list(phones), "email_list": split_list("customer_email")})


def _touch_tokens(touches: DataFrame, email_prefix_for_calls: str | None) -> DataFrame:
    t = touch_contact_lists(touches).where(F.col("phone_list").isNotNull())
    call_tokens = contact_tokens(F.col("phone_list"), F.col("email_list"), email_prefix_for_calls)
    form_tokens = contact_tokens(F.col("phone_list"), F.col("email_list"))
    tokens = F.when(F.col("touch_type") == F.lit("call"), call_tokens).otherwise(form_tokens)
    t = t.select(
        F.col("call_date").alias("touch_date"),
        F.col("placement").alias("touch_placement"),
        F.col("geography").alias("touch_geography"),
        tokens.alias("__tokens"),
    )
    return explode_tokens(t, F.col("__tokens"), "touch_kind", "touch_token").drop("__tokens")


def _job_tokens(jobs: DataFrame, require_phone: bool = True) -> DataFrame:
    j = jobs.select(*MATCH_JOB_COLUMNS).withColumns(
        {"__phones": split_list("customer_phone"), "__emails": split_list("customer_email")}
    )
    if require_phone:
        j = j.where(F.col("__phones").isNotNull())
    # Tokens compare the exported text; the reported name and email are tidied.
    j = j.withColumns(
        {
            "__tokens": contact_tokens(F.col("__phones"), F.col("__emails")),
            "customer_name": title_case("customer_name"),
            "customer_email": F.lower("customer_email"),
        }
    )
    j = explode_tokens(j, F.col("__tokens"), "job_kind", "job_token")
    return j.drop("__phones", "__emails", "__tokens")


def match_jobs_to_touches(
    jobs: DataFrame,
    touches: DataFrame,
    windows: Sequence[int] = DEFAULT_WINDOWS,
    media: str = PAID_SEARCH,
    email_prefix_for_calls: str | None = CALL_EMAIL_EXCLUDED_PREFIX,
    sort: bool = True,
) -> DataFrame:
    """Jobs that shared a phone or email with a paid touch, per lookback window.

    ``touches`` has ``touch_type`` (call or form), ``call_date``,
    ``geography``, ``placement``, ``caller_phone``, ``customer_phone``,
    ``customer_email`` and ``media``.  Entries are compared trimmed and in
    exact case; empty entries match each other; a job or touch without a
    phone list never matches.  For calls, email entries starting with
    ``email_prefix_for_calls`` do not count.

    One token join at the widest window finds every pair; the smallest lag
    per job, placement and geography then decides which windows list it, so
    the output is distinct without comparing pairs again.
    """
    jt = _job_tokens(jobs)
    # Only day, placement and geography are reported, so a busy contact's repeats needn't be joined.
    tt = _touch_tokens(filter_media(touches, media), email_prefix_for_calls).distinct()
    pairs = lookback_join(
        jt,
        tt,
        [("job_kind", "touch_kind"), ("job_token", "touch_token")],
        "completion_date",
        "touch_date",
        max(windows),
    )
    nearest = pairs.groupBy(*MATCH_JOB_COLUMNS, "touch_placement", "touch_geography").agg(
        F.min(lag_days("completion_date", "touch_date")).alias("__lag")
    )
    ws = F.array(*[F.lit(int(w)).cast("bigint") for w in sorted(set(windows))])
    out = nearest.select(
        *MATCH_JOB_COLUMNS,
        middle_segment("business_unit").alias("campaign"),
        F.explode(F.filter(ws, lambda w: w >= F.col("__lag"))).alias("lookback_window"),
        F.col("touch_placement").alias("placement"),
        F.lit(media).alias("media"),
        F.col("touch_geography").alias("geography"),
    )
    # Grouping used the reported (tidied) job values, so rows are already distinct.
    return out.orderBy("lookback_window", "completion_date") if sort else out


def contact_token_index(jobs: DataFrame, touches: DataFrame, email_prefix_for_calls: str = CALL_EMAIL_EXCLUDED_PREFIX) -> DataFrame:
    """Every phone and email token on jobs and touches, with row counts and date range.

    A row counts once per token even when its list repeats the token;
    repeated rows count each time.  Touches of any media are indexed.
    """
    j = _job_tokens(jobs, require_phone=False).select(
        F.col("job_kind").alias("kind"),
        F.col("job_token").alias("token"),
        F.lit("job").alias("source"),
        F.col("completion_date").alias("day"),
    )
    t = touch_contact_lists(touches)
    call_tokens = contact_tokens(F.col("phone_list"), F.col("email_list"), email_prefix_for_calls)
    form_tokens = contact_tokens(F.col("phone_list"), F.col("email_list"))
    t = t.select(
        F.col("touch_type").alias("source"),
        F.col("call_date").alias("day"),
        F.when(F.col("touch_type") == F.lit("call"), call_tokens).otherwise(form_tokens).alias("__tokens"),
    )
    t = explode_tokens(t, F.col("__tokens"), "kind", "token").select("kind", "token", "source", "day")
    allrows = j.unionByName(t)
    return allrows.groupBy("kind", "token").agg(
        F.count(F.when(F.col("source") == "job", 1)).alias("job_rows"),
        F.count(F.when(F.col("source") == "call", 1)).alias("call_rows"),
        F.count(F.when(F.col("source") == "form", 1)).alias("form_rows"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )


__all__ = ["EMAIL", "PHONE", "contact_token_index", "match_jobs_to_touches", "touch_contact_lists"]
