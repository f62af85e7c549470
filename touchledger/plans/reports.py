"""Reports over the ROAS table, the keyword facts and the matched touches.

All of them are grouped aggregates: partial aggregation runs map-side, so
only one row per group and task crosses the shuffle however skewed the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.dates import month_start
from touchledger.functions.money import MEASURE, zero_measure
from touchledger.functions.text import strip
from touchledger.operators.filters import PAID_SEARCH, filter_media
from touchledger.operators.lookback import facts_with_touch, touches_with_fact
from touchledger.operators.ranking import global_dense_rank
from touchledger.plans.roas import DEFAULT_DAYS, paid_calls, paid_forms, revenue_rows


def _sum0(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), zero_measure()).cast(MEASURE)


def _ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.when(den == 0, F.lit(None)).otherwise(num.cast("double") / den.cast("double")).cast("double")


def _decimal_ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(None)).otherwise(num / den).cast(MEASURE)


def _is_revenue_row():
    return F.col("job_id").isNotNull()


def _booked_jobs() -> Column:
    return F.countDistinct(F.when(_is_revenue_row() & (F.col("jobs_booked") == 1), F.col("job_id")))


# ---------------------------------------------------------------- ROAS roll-ups


def roas_by_campaign_month(roas: DataFrame) -> DataFrame:
    """Revenue, spend, clicks, conversions, booked jobs and return per campaign and month."""
    g = roas.groupBy(month_start("date").alias("month"), "campaign").agg(
        _sum0("jobs_revenue").alias("revenue"),
        _sum0("media_spend").alias("spend"),
        _sum0("clicks").alias("clicks"),
        _sum0("conversions").alias("conversions"),
        _booked_jobs().alias("booked_jobs"),
        F.count(F.when(_is_revenue_row(), 1)).alias("touches"),
    )
    return g.withColumn("roas", _ratio(F.col("revenue"), F.col("spend")))


def roas_by_geography_month(roas: DataFrame) -> DataFrame:
    """Revenue, spend, touches and return per geography and month."""
    g = roas.groupBy(month_start("date").alias("month"), "geography").agg(
        _sum0("jobs_revenue").alias("revenue"),
        _sum0("media_spend").alias("spend"),
        F.count(F.when(_is_revenue_row(), 1)).alias("touches"),
    )
    return g.withColumn("roas", _ratio(F.col("revenue"), F.col("spend")))


def roas_by_keyword(roas: DataFrame) -> DataFrame:
    """Revenue, spend, impressions, clicks, touches and return per exact keyword text."""
    g = roas.groupBy("search_keyword").agg(
        _sum0("jobs_revenue").alias("revenue"),
        _sum0("media_spend").alias("spend"),
        _sum0("impressions").alias("impressions"),
        _sum0("clicks").alias("clicks"),
        F.count(F.when(_is_revenue_row(), 1)).alias("touches"),
    )
    return g.withColumn("roas", _ratio(F.col("revenue"), F.col("spend")))


def cost_per_booked_job_by_campaign(roas: DataFrame) -> DataFrame:
    """Spend and revenue per booked job for each campaign; a job counts once per campaign."""
    g = roas.groupBy("campaign").agg(
        _sum0("media_spend").alias("spend"),
        _booked_jobs().alias("booked_jobs"),
        _sum0("jobs_revenue").alias("revenue"),
    )
    return g.withColumns(
        {
            "cost_per_booked_job": _decimal_ratio(F.col("spend"), F.col("booked_jobs")),
            "revenue_per_booked_job": _decimal_ratio(F.col("revenue"), F.col("booked_jobs")),
        }
    )


def wasted_spend_keywords(roas: DataFrame) -> DataFrame:
    """Keywords with spend but no attributed revenue, ranked by spend (dense, 1 = largest)."""
    k = roas_by_keyword(roas).where(
        F.col("search_keyword").isNotNull() & (F.col("spend") > 0) & (F.col("revenue") == 0)
    )
    ranked = global_dense_rank(k.select("search_keyword", "spend", "clicks", "touches"), "spend", "rank")
    return ranked


def top_keywords_by_revenue(roas: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keywords with most attributed revenue in each month (ties by keyword text)."""
    g = (
        roas.where(_is_revenue_row() & F.col("search_keyword").isNotNull())
        .groupBy(month_start("date").alias("month"), "search_keyword")
        .agg(_sum0("jobs_revenue").alias("revenue"))
    )
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc(), F.col("search_keyword").asc())
    ranked = g.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("month", "rank", "search_keyword", "revenue")


def platform_vs_attributed_conversions(roas: DataFrame) -> DataFrame:
    """Platform-reported conversions against jobs booked from matched touches, per campaign and month."""
    g = roas.groupBy(month_start("date").alias("month"), "campaign").agg(
        _sum0(F.when(~_is_revenue_row(), F.col("conversions"))).alias("reported_conversions"),
        _booked_jobs().alias("booked_jobs"),
        _sum0("jobs_revenue").alias("attributed_revenue"),
    )
    return g.withColumn("ratio", _ratio(F.col("booked_jobs"), F.col("reported_conversions")))


# ---------------------------------------------------------------- keyword facts


def keyword_spend_daily(facts: DataFrame) -> DataFrame:
    """Daily cost, impressions, clicks and conversions per campaign, geography and keyword."""
    g = facts.groupBy("day", "campaign", "geography", "search_keyword").agg(
        _sum0("cost").alias("cost"),
        _sum0("impressions").alias("impressions"),
        _sum0("clicks").alias("clicks"),
        _sum0("conversions").alias("conversions"),
    )
    return g.withColumns(
        {
            "ctr": _ratio(F.col("clicks"), F.col("impressions")),
            "cpc": _decimal_ratio(F.col("cost"), F.col("clicks")),
        }
    )


def keyword_match_type_performance(facts: DataFrame, roas: DataFrame) -> DataFrame:
    """Spend, clicks, conversions and attributed revenue per keyword match type (lower-cased).

    A keyword seen with several match types contributes its revenue to each.
    """
    ft = facts.withColumn("match_type", F.lower("search_keyword_match_type"))
    perf = ft.groupBy("match_type").agg(
        _sum0("cost").alias("spend"), _sum0("clicks").alias("clicks"), _sum0("conversions").alias("conversions")
    )
    kw_types = ft.select("match_type", "search_keyword").distinct()
    kw_rev = (
        roas.where(_is_revenue_row() & F.col("search_keyword").isNotNull())
        .groupBy("search_keyword")
        .agg(F.sum("jobs_revenue").alias("__rev"))
    )
    by_type = kw_types.join(kw_rev, "search_keyword", "inner").groupBy("match_type").agg(F.sum("__rev").alias("__rev"))
    out = perf.join(by_type, perf["match_type"].eqNullSafe(by_type["match_type"]), "left")
    return out.select(
        perf["match_type"], "spend", "clicks", "conversions", F.coalesce(F.col("__rev"), zero_measure()).cast(MEASURE).alias("attributed_revenue")
    )


# ---------------------------------------------------------------- lookback analyses


def lookback_window_sensitivity(
    jobs: DataFrame,
    calls_clean: DataFrame,
    forms_clean: DataFrame,
    business_units: DataFrame,
    windows: Sequence[int] = (0, 7, 14, 30, 60, 90),
) -> DataFrame:
    """Matched jobs, touch rows and attributed revenue for each lookback length (one join pass)."""
    rows = revenue_rows(jobs, calls_clean, forms_clean, business_units, windows)
    found = rows.groupBy(F.col("lookback_window").cast("int").alias("lookback_window")).agg(
        F.countDistinct("job_id").alias("matched_jobs"),
        F.count(F.lit(1)).alias("touch_rows"),
        _sum0("jobs_revenue").alias("attributed_revenue"),
    )
    # A window that matches nothing still has its row.
    every = jobs.sparkSession.createDataFrame([(int(w),) for w in sorted(set(windows))], "lookback_window int")
    return every.join(found, "lookback_window", "left").select(
        "lookback_window", *[F.coalesce(c, F.lit(0).cast(t)).alias(c) for c, t in found.dtypes if c != "lookback_window"]
    )


def touch_to_job_lag_histogram(
    jobs: DataFrame,
    calls_clean: DataFrame,
    forms_clean: DataFrame,
    business_units: DataFrame,
    days: int = 90,
) -> DataFrame:
    """Pairs and jobs per touch type and lag in days, with the cumulative share of pairs."""
    rows = revenue_rows(jobs, calls_clean, forms_clean, business_units, (days,))
    g = rows.groupBy("touch_type", F.col("lag_days").cast("int").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("pairs"), F.countDistinct("job_id").alias("jobs")
    )
    # At most days + 1 rows per touch type: these windows are small.
    running = F.sum("pairs").over(
        Window.partitionBy("touch_type").orderBy("lag_days").rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum("pairs").over(Window.partitionBy("touch_type"))
    return g.withColumn("cumulative_share", (running / total).cast("double"))


def cross_channel_jobs(
    jobs: DataFrame,
    calls_clean: DataFrame,
    forms_clean: DataFrame,
    business_units: DataFrame,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """Jobs reached by paid calls and forms both, against one channel only, per month."""
    rows = revenue_rows(jobs, calls_clean, forms_clean, business_units, (days,))
    per_job = rows.groupBy("job_id").agg(
        F.max(F.when(F.col("touch_type") == "call", 1).otherwise(0)).alias("__call"),
        F.max(F.when(F.col("touch_type") == "form", 1).otherwise(0)).alias("__form"),
    )
    reached = F.when((F.col("__call") == 1) & (F.col("__form") == 1), "both").when(F.col("__call") == 1, "calls").otherwise("forms")
    per_job = per_job.select("job_id", reached.alias("reached_by"))
    per_month = rows.groupBy(month_start("completion_date").alias("month"), "job_id").agg(
        F.max("jobs_total_revenue").alias("__rev")
    )
    j = per_month.join(per_job, "job_id", "inner")
    return j.groupBy("month", "reached_by").agg(
        F.countDistinct("job_id").alias("jobs"), _sum0("__rev").alias("revenue")
    )


def _flag_form_matches(jobs: DataFrame, forms: DataFrame, days: int, how: str) -> DataFrame:
    phone = [("customer_phone", "touch_phone")]
    email = [("customer_email", "touch_email")]
    if how == "left_anti":
        no_phone = touches_with_fact(forms, jobs, phone, "completion_date", "touch_date", days, "left_anti")
        return touches_with_fact(no_phone, jobs, email, "completion_date", "touch_date", days, "left_anti")
    by_phone = touches_with_fact(forms, jobs, phone, "completion_date", "touch_date", days, "left_semi")
    no_phone = touches_with_fact(forms, jobs, phone, "completion_date", "touch_date", days, "left_anti")
    by_email = touches_with_fact(no_phone, jobs, email, "completion_date", "touch_date", days, "left_semi")
    return by_phone.unionByName(by_email)


def orphan_paid_touches(
    jobs: DataFrame,
    calls_clean: DataFrame,
    forms_clean: DataFrame,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """Paid calls and forms that no job followed within ``days``, per month, type and placement."""
    calls = paid_calls(calls_clean)
    forms = paid_forms(forms_clean)
    orphan_calls = touches_with_fact(calls, jobs, [("customer_phone", "touch_phone")], "completion_date", "touch_date", days, "left_anti")
    orphan_forms = _flag_form_matches(jobs, forms, days, "left_anti")
    flagged = (
        calls.withColumn("__orphan", F.lit(0))
        .unionByName(forms.withColumn("__orphan", F.lit(0)))
        .unionByName(orphan_calls.withColumn("__orphan", F.lit(1)))
        .unionByName(orphan_forms.withColumn("__orphan", F.lit(1)))
    )
    g = flagged.groupBy(month_start("touch_date").alias("month"), "touch_type", F.col("touch_placement").alias("placement")).agg(
        F.count(F.when(F.col("__orphan") == 0, 1)).alias("touches"),
        F.count(F.when(F.col("__orphan") == 1, 1)).alias("orphans"),
    )
    return g.withColumn("orphan_share", _ratio(F.col("orphans"), F.col("touches")))


def unattributed_jobs(
    jobs: DataFrame,
    calls_clean: DataFrame,
    forms_clean: DataFrame,
    business_units: DataFrame,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """Jobs with no paid-search revenue row, and whether any touch of any media preceded them."""
    attributed = revenue_rows(jobs, calls_clean, forms_clean, business_units, (days,)).select("job_id").distinct()
    per_job = jobs.groupBy("job_id").agg(
        F.min("completion_date").alias("completion_date"), F.max("jobs_total_revenue").alias("jobs_total_revenue")
    )
    missing = per_job.join(attributed, "job_id", "left_anti")
    all_calls = paid_calls(calls_clean, media=None)
    all_forms = paid_forms(forms_clean, media=None)
    keys = jobs.select("job_id", "completion_date", "customer_phone", "customer_email")
    touched = (
        facts_with_touch(keys, all_calls, [("customer_phone", "touch_phone")], "completion_date", "touch_date", days)
        .unionByName(facts_with_touch(keys, all_forms, [("customer_phone", "touch_phone")], "completion_date", "touch_date", days))
        .unionByName(facts_with_touch(keys, all_forms, [("customer_email", "touch_email")], "completion_date", "touch_date", days))
        .select("job_id")
        .distinct()
        .withColumn("has_any_touch", F.lit(True))
    )
    out = missing.join(touched, "job_id", "left")
    return out.select(
        "job_id", "completion_date", "jobs_total_revenue", F.coalesce(F.col("has_any_touch"), F.lit(False)).alias("has_any_touch")
    )


def spend_response_curve(by_campaign_month: DataFrame, min_months: int = 3) -> DataFrame:
    """Least-squares fit of monthly revenue on ln(1 + spend) per campaign with enough months."""
    pts = by_campaign_month.where(F.col("campaign").isNotNull()).select(
        "campaign", F.log1p(F.col("spend").cast("double")).alias("x"), F.col("revenue").cast("double").alias("y")
    )
    g = pts.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("months"),
        F.covar_pop("x", "y").alias("__cxy"),
        F.var_pop("x").alias("__vx"),
        F.var_pop("y").alias("__vy"),
        F.avg("x").alias("__mx"),
        F.avg("y").alias("__my"),
    )
    g = g.where(F.col("months") >= min_months)
    degenerate = (F.col("__vx") == 0) | (F.col("__vy") == 0)
    slope = F.when(degenerate, F.lit(None)).otherwise(F.col("__cxy") / F.col("__vx"))
    r2 = F.when(degenerate, F.lit(None)).otherwise(F.col("__cxy") * F.col("__cxy") / (F.col("__vx") * F.col("__vy")))
    return g.select(
        "campaign",
        F.col("months").cast("bigint").alias("months"),
        slope.cast("double").alias("slope"),
        F.when(degenerate, F.lit(None)).otherwise(F.col("__my") - slope * F.col("__mx")).cast("double").alias("intercept"),
        r2.cast("double").alias("r2"),
    )


def tracking_number_performance(
    calls_clean: DataFrame,
    jobs: DataFrame,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """Calls, paid calls, matched jobs and attributed revenue per tracking number."""
    from touchledger.operators.allocation import allocate_revenue
    from touchledger.plans.roas import JOB_KEY_COLUMNS, call_pairs

    base = calls_clean.groupBy("tracking_number").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("media") == PAID_SEARCH, 1)).alias("paid_calls"),
        F.max(F.col("media").isNotNull()).alias("mapped"),
    )
    calls = paid_calls(calls_clean, extra=("tracking_number",))
    pairs = allocate_revenue(call_pairs(jobs, calls, days), "jobs_total_revenue", JOB_KEY_COLUMNS)
    per_number = pairs.groupBy(F.col("tracking_number").alias("__tn")).agg(
        F.countDistinct("job_id").alias("matched_jobs"), F.sum("jobs_revenue").alias("__rev")
    )
    out = base.join(per_number, base["tracking_number"].eqNullSafe(per_number["__tn"]), "left")
    return out.select(
        "tracking_number",
        "calls",
        "paid_calls",
        F.coalesce(F.col("matched_jobs"), F.lit(0)).cast("bigint").alias("matched_jobs"),
        F.coalesce(F.col("__rev"), zero_measure()).cast(MEASURE).alias("attributed_revenue"),
        "mapped",
    )


def zip_code_revenue(current_jobs: DataFrame, roas: DataFrame) -> DataFrame:
    """Jobs, customers and revenue per five-digit zip, with the share reached by paid search."""
    paid = roas.where(_is_revenue_row()).select("job_id").distinct().withColumn("__paid", F.lit(1))
    j = current_jobs.withColumn("zip5", F.substring(strip("customer_zip"), 1, 5)).join(paid, "job_id", "left")
    g = j.groupBy("zip5").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.countDistinct("customer_id").alias("customers"),
        _sum0("jobs_total_revenue").alias("revenue"),
        F.count("__paid").alias("paid_jobs"),
    )
    return g.withColumn("paid_share", _ratio(F.col("paid_jobs"), F.col("jobs")))


def daily_marketing_dashboard(
    facts: DataFrame,
    calls_clean: DataFrame,
    forms_clean: DataFrame,
    current_jobs: DataFrame,
    roas: DataFrame,
    start: str = "2023-11-01",
    end: str = "2024-11-30",
) -> DataFrame:
    """One row per calendar day with spend, clicks, paid touches, jobs, revenue and attributed revenue."""
    spark = facts.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day")
    )
    spend = facts.groupBy("day").agg(F.sum("cost").alias("spend"), F.sum("clicks").alias("clicks"))
    pc = filter_media(calls_clean).groupBy(F.col("call_date").alias("day")).agg(F.count(F.lit(1)).alias("paid_calls"))
    pf = filter_media(forms_clean).groupBy(F.col("date").alias("day")).agg(F.count(F.lit(1)).alias("paid_forms"))
    jb = current_jobs.groupBy(F.col("completion_date").alias("day")).agg(
        F.count(F.lit(1)).alias("jobs"), F.sum("jobs_total_revenue").alias("revenue")
    )
    ar = roas.where(_is_revenue_row()).groupBy(F.col("date").alias("day")).agg(F.sum("jobs_revenue").alias("attributed_revenue"))
    out = days
    for part in (spend, pc, pf, jb, ar):
        out = out.join(part, "day", "left")
    return out.select(
        "day",
        F.coalesce("spend", zero_measure()).cast(MEASURE).alias("spend"),
        F.coalesce("clicks", zero_measure()).cast(MEASURE).alias("clicks"),
        F.coalesce("paid_calls", F.lit(0)).cast("bigint").alias("paid_calls"),
        F.coalesce("paid_forms", F.lit(0)).cast("bigint").alias("paid_forms"),
        F.coalesce("jobs", F.lit(0)).cast("bigint").alias("jobs"),
        F.coalesce("revenue", zero_measure()).cast(MEASURE).alias("revenue"),
        F.coalesce("attributed_revenue", zero_measure()).cast(MEASURE).alias("attributed_revenue"),
    )
