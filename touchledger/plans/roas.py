"""Paid-search return on ad spend: job revenue split over the touches before it,
stacked with keyword spend and conversions.

Revenue side: every cleaned job is paired with the paid-search calls whose
phone equals the job's phone string and the paid-search forms whose phone or
email equals the job's, dated within the lookback window before completion.
Each pair is one revenue row; the job's revenue is split equally over its
rows.  Spend side: one row per keyword metric and keyword conversion row of
the account.  Both sides share one 25-column layout so revenue and spend can
be grouped together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from touchledger.functions.money import MEASURE, booked_flag
from touchledger.functions.naming import campaign_of, geography_of
from touchledger.operators.allocation import allocate_revenue
from touchledger.operators.filters import PAID_SEARCH, filter_account_since, filter_media
from touchledger.operators.lookback import lag_days, lookback_join
from touchledger.operators.lookups import lookup_join
from touchledger.operators.stacking import pad_schema, stack

DEFAULT_ACCOUNT = "Anonymized Account"
DEFAULT_SINCE = "2023-11-01"
DEFAULT_DAYS = 30

# Fixed labels of every row of the ROAS table.
ROAS_LABELS = {
    "platform": "Digital",
    "media": "Paid Search",
    "placement": "Google PPC",
    "attribution_model": "Last Touch",
}

# Job columns whose equal values (NULLs equal) identify one job for the revenue split.
JOB_KEY_COLUMNS = (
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

_S, _L, _D = StringType(), LongType(), DateType()

KEYWORD_FACTS_SCHEMA = StructType(
    [
        StructField("day", _D),
        StructField("account_name", _S),
        StructField("campaign", _S),
        StructField("geography", _S),
        StructField("search_keyword_match_type", _S),
        StructField("search_keyword", _S),
        StructField("cost", MEASURE),
        StructField("impressions", MEASURE),
        StructField("clicks", MEASURE),
        StructField("video_played_to_100", MEASURE),
        StructField("conversion_source", _S),
        StructField("conversion_action", _S),
        StructField("conversions", MEASURE),
    ]
)

ROAS_SCHEMA = StructType(
    [
        StructField("date", _D),
        StructField("customer_id", _L),
        StructField("customer_name", _S),
        StructField("customer_phone", _S),
        StructField("customer_email", _S),
        StructField("customer_address", _S),
        StructField("customer_zip", _S),
        StructField("business_unit", _S),
        StructField("job_id", _L),
        StructField("search_keyword", _S),
        StructField("gclid", _S),
        StructField("campaign", _S),
        StructField("geography", _S),
        StructField("platform", _S),
        StructField("media", _S),
        StructField("placement", _S),
        StructField("attribution_model", _S),
        StructField("lookback_window", _S),
        StructField("jobs_booked", _L),
        StructField("media_spend", MEASURE),
        StructField("impressions", MEASURE),
        StructField("clicks", MEASURE),
        StructField("conversions", MEASURE),
        StructField("all_conversions", MEASURE),
        StructField("jobs_revenue", MEASURE),
    ]
)

ROAS_MEASURES = ("jobs_booked", "media_spend", "impressions", "clicks", "conversions", "all_conversions", "jobs_revenue")


# ---------------------------------------------------------------- spend side


def _decoded_facts(df: DataFrame, account: str, since: str) -> DataFrame:
    df = filter_account_since(df, account, since)
    return df.withColumns({"geography": geography_of("campaign"), "campaign": campaign_of("campaign")})


def metric_facts(metrics: DataFrame, account: str = DEFAULT_ACCOUNT, since: str = DEFAULT_SINCE) -> DataFrame:
    """Keyword metrics rows in the padded fact layout (0 conversions)."""
    return pad_schema(_decoded_facts(metrics, account, since), KEYWORD_FACTS_SCHEMA, measures=("conversions",))


def conversion_facts(conversions: DataFrame, account: str = DEFAULT_ACCOUNT, since: str = DEFAULT_SINCE) -> DataFrame:
    """Keyword conversion rows in the padded fact layout (0 cost, impressions, clicks, plays)."""
    return pad_schema(
        _decoded_facts(conversions, account, since),
        KEYWORD_FACTS_SCHEMA,
        measures=("cost", "impressions", "clicks", "video_played_to_100"),
    )


def keyword_facts(
    metrics: DataFrame,
    conversions: DataFrame,
    account: str = DEFAULT_ACCOUNT,
    since: str = DEFAULT_SINCE,
) -> DataFrame:
    """One account's keyword metrics and conversions since ``since``, stacked and padded.

    The two tables are appended, not joined: metrics rows carry cost,
    impressions, clicks and video plays with 0 conversions; conversion rows
    carry conversions with 0 for the metrics.  Campaign and geography are
    decoded from the campaign name.  Repeated rows stay repeated; NULLs
    already present stay NULL.
    """
    return stack([metric_facts(metrics, account, since), conversion_facts(conversions, account, since)])


def keyword_facts_dedup(
    metrics: DataFrame,
    conversions: DataFrame,
    account: str = DEFAULT_ACCOUNT,
    since: str = DEFAULT_SINCE,
) -> DataFrame:
    """Keyword facts after each source table keeps one copy of identical rows.

    The account filter runs before the de-duplication so only the account's
    rows are shuffled; ``fact_type`` tells metrics from conversions.
    """
    m = metric_facts(filter_account_since(metrics, account, since).distinct(), account, since)
    c = conversion_facts(filter_account_since(conversions, account, since).distinct(), account, since)
    return stack(
        [
            m.select(F.lit("metrics").alias("fact_type"), "*"),
            c.select(F.lit("conversions").alias("fact_type"), "*"),
        ]
    )


# ---------------------------------------------------------------- revenue side


def paid_calls(calls_clean: DataFrame, media: str | None = PAID_SEARCH, extra: Sequence[str] = ()) -> DataFrame:
    """Calls of one media (all calls when ``media`` is None) as touches with prefixed names."""
    calls = calls_clean if media is None else filter_media(calls_clean, media)
    return calls.select(
        F.lit("call").alias("touch_type"),
        F.col("call_date").alias("touch_date"),
        F.col("call_time").alias("touch_time"),
        F.col("customer_phone").alias("touch_phone"),
        F.lit(None).cast("string").alias("touch_email"),
        "utm_term",
        "gclid",
        F.col("placement").alias("touch_placement"),
        *extra,
    )


def paid_forms(forms_clean: DataFrame, media: str | None = PAID_SEARCH) -> DataFrame:
    """Forms of one media (all forms when ``media`` is None) as touches with prefixed names."""
    forms = forms_clean if media is None else filter_media(forms_clean, media)
    return forms.select(
        F.lit("form").alias("touch_type"),
        F.col("date").alias("touch_date"),
        F.col("time").alias("touch_time"),
        F.col("customer_phone").alias("touch_phone"),
        F.col("customer_email").alias("touch_email"),
        "utm_term",
        "gclid",
        F.col("placement").alias("touch_placement"),
    )


def call_pairs(jobs: DataFrame, calls: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Jobs paired with call touches on the whole phone string within ``days``."""
    return lookback_join(jobs, calls, [("customer_phone", "touch_phone")], "completion_date", "touch_date", days)


def form_pairs(jobs: DataFrame, forms: DataFrame, days: int = DEFAULT_DAYS, with_match_kind: bool = False) -> DataFrame:
    """Jobs paired with form touches on phone **or** email within ``days``.

    The OR join is two disjoint equi-joins: one on phone, one on email for
    pairs whose phones are not equal (NULL phones included).  A form matching
    both ways is counted once; repeated forms each count.
    """
    by_phone = lookback_join(jobs, forms, [("customer_phone", "touch_phone")], "completion_date", "touch_date", days)
    by_email = lookback_join(
        jobs,
        forms,
        [("customer_email", "touch_email")],
        "completion_date",
        "touch_date",
        days,
        condition=~F.coalesce(F.col("customer_phone") == F.col("touch_phone"), F.lit(False)),
    )
    if with_match_kind:
        both = F.coalesce(F.col("customer_email") == F.col("touch_email"), F.lit(False))
        by_phone = by_phone.withColumn("matched_on", F.when(both, "both").otherwise("phone"))
        by_email = by_email.withColumn("matched_on", F.lit("email"))
    return by_phone.unionByName(by_email)


def touch_pairs(
    jobs: DataFrame,
    calls_clean: DataFrame,
    forms_clean: DataFrame,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """All paid-search (job, touch) pairs within ``days``, calls and forms together.

    One keyed join covers both touch types: each job offers its phone and its
    email as ``(kind, key)`` rows, a call offers its phone, a form its phone
    and its email.  An email match only counts when the phones are not equal,
    so a form matching both ways pairs once.  Keeps ``touch_type``,
    ``touch_date``, ``touch_time``, ``utm_term``, ``gclid``,
    ``touch_placement`` and ``lag_days``.
    """
    kinds = lambda phone, email: F.explode(
        F.array(
            F.struct(F.lit("phone").alias("k"), F.col(phone).alias("v")),
            F.struct(F.lit("email").alias("k"), F.col(email).alias("v")),
        )
    )
    j = jobs.select("*", kinds("customer_phone", "customer_email").alias("__jk"))
    j = j.select(*jobs.columns, F.col("__jk.k").alias("job_key_kind"), F.col("__jk.v").alias("job_key"))
    touches = paid_calls(calls_clean).unionByName(paid_forms(forms_clean))
    t = touches.select("*", kinds("touch_phone", "touch_email").alias("__tk"))
    t = t.select(*touches.columns, F.col("__tk.k").alias("touch_key_kind"), F.col("__tk.v").alias("touch_key"))
    once = (F.col("job_key_kind") == F.lit("phone")) | ~F.coalesce(
        F.col("customer_phone") == F.col("touch_phone"), F.lit(False)
    )
    pairs = lookback_join(
        j,
        t,
        [("job_key_kind", "touch_key_kind"), ("job_key", "touch_key")],
        "completion_date",
        "touch_date",
        days,
        condition=once,
    ).drop("job_key_kind", "job_key", "touch_key_kind", "touch_key")
    return pairs.withColumn("lag_days", lag_days("completion_date", "touch_date"))


def expand_windows(pairs: DataFrame, windows: Sequence[int], lag_col: str = "lag_days", out: str = "lookback_window") -> DataFrame:
    """Repeat each pair once per lookback window that reaches back to its touch."""
    ws = F.array(*[F.lit(int(w)) for w in sorted(set(windows))])
    return pairs.withColumn(out, F.explode(F.filter(ws, lambda w: w >= F.col(lag_col))))


def revenue_rows(
    jobs: DataFrame,
    calls_clean: DataFrame,
    forms_clean: DataFrame,
    business_units: DataFrame,
    windows: Sequence[int] = (DEFAULT_DAYS,),
) -> DataFrame:
    """Revenue rows for each lookback window: the job, its touch, and its revenue share.

    One join at the widest window finds every pair; each pair is then repeated
    for the windows that reach it.  ``campaign`` and ``geography`` come from
    the business unit (a unit listed twice gives two rows); the revenue split
    is counted after that join and within each window.
    """
    pairs = touch_pairs(jobs, calls_clean, forms_clean, max(windows))
    pairs = expand_windows(pairs, windows)
    pairs = pairs.drop("campaign")
    enriched = lookup_join(pairs, business_units, ["business_unit"], ["campaign", "geography"])
    return allocate_revenue(enriched, "jobs_total_revenue", list(JOB_KEY_COLUMNS) + ["lookback_window"])


def _revenue_layout(rows: DataFrame) -> DataFrame:
    df = rows.select(
        F.col("completion_date").alias("date"),
        *JOB_KEY_COLUMNS[1:9],
        F.col("utm_term").alias("search_keyword"),
        "gclid",
        "campaign",
        "geography",
        F.col("lookback_window").cast("string").alias("lookback_window"),
        booked_flag("jobs_total_revenue").alias("jobs_booked"),
        "jobs_revenue",
    )
    return pad_schema(df, ROAS_SCHEMA, measures=ROAS_MEASURES, values=ROAS_LABELS)


def _spend_layout(facts: DataFrame, window_label: str) -> DataFrame:
    df = facts.select(
        F.col("day").alias("date"),
        "search_keyword",
        "campaign",
        "geography",
        F.col("cost").alias("media_spend"),
        "impressions",
        "clicks",
        "conversions",
        F.col("conversions").alias("all_conversions"),
    )
    return pad_schema(df, ROAS_SCHEMA, measures=ROAS_MEASURES, values={**ROAS_LABELS, "lookback_window": window_label})


def paid_search_roas(
    jobs: DataFrame,
    calls_clean: DataFrame,
    forms_clean: DataFrame,
    metrics: DataFrame,
    conversions: DataFrame,
    business_units: DataFrame,
    account: str = DEFAULT_ACCOUNT,
    since: str = DEFAULT_SINCE,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """The ROAS table: one row per job and paid touch, plus one per keyword fact.

    Revenue rows carry the job, the touch's keyword and click id, the business
    unit's campaign and geography, ``jobs_booked`` (1 when revenue > 0) and the
    revenue share; spend rows carry cost as ``media_spend``, impressions,
    clicks and conversions.  Unmatched jobs do not appear.
    """
    revenue = _revenue_layout(revenue_rows(jobs, calls_clean, forms_clean, business_units, (days,)))
    spend = _spend_layout(keyword_facts(metrics, conversions, account, since), str(days))
    return revenue.unionByName(spend)


def paid_search_roas_multi_window(
    jobs: DataFrame,
    calls_clean: DataFrame,
    forms_clean: DataFrame,
    business_units: DataFrame,
    windows: Sequence[int] = (7, 14, 30),
) -> DataFrame:
    """Revenue rows of the ROAS table for several lookback windows in one pass."""
    rows = _revenue_layout(revenue_rows(jobs, calls_clean, forms_clean, business_units, windows))
    return rows.select(
        "date", "job_id", "customer_id", "business_unit", "search_keyword", "gclid", "campaign", "geography",
        "lookback_window", "jobs_booked", "jobs_revenue",
    )


def call_touch_revenue(jobs: DataFrame, calls_clean: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Revenue earned by each paid-search call: job and call pairs on the whole phone string.

    ``touches`` is the number of pairs of the same job (its ten job columns,
    NULLs equal) and ``jobs_revenue`` the revenue divided by it.
    """
    pairs = call_pairs(jobs, paid_calls(calls_clean), days)
    pairs = pairs.withColumn("lag_days", lag_days("completion_date", "touch_date"))
    shared = allocate_revenue(pairs, "jobs_total_revenue", JOB_KEY_COLUMNS, touches_col="touches", keep_touches=True)
    return shared.select(
        "job_id",
        "completion_date",
        "customer_phone",
        F.col("touch_date").alias("call_date"),
        F.col("touch_time").alias("call_time"),
        "utm_term",
        "gclid",
        F.col("lag_days").cast("int").alias("lag_days"),
        F.col("touches").cast("bigint").alias("touches"),
        "jobs_revenue",
    )


def form_touch_matches(jobs: DataFrame, forms_clean: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Jobs matched to paid-search forms on phone or email, each form counted once.

    ``matched_on`` tells whether the phone, the email or both were equal.
    """
    pairs = form_pairs(jobs, paid_forms(forms_clean), days, with_match_kind=True)
    return pairs.select(
        "job_id",
        "completion_date",
        F.col("touch_date").alias("form_date"),
        F.col("touch_time").alias("form_time"),
        F.col("touch_phone").alias("customer_phone"),
        F.col("touch_email").alias("customer_email"),
        "utm_term",
        "gclid",
        "matched_on",
    )
