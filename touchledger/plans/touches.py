"""Reports on calls and forms themselves: contact episodes, call timing, cohorts
and approximate counts cheap enough for all history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.dates import month_start
from touchledger.functions.text import has_digit
from touchledger.operators.filters import PAID_SEARCH, filter_media
from touchledger.operators.lookback import lookback_join
from touchledger.operators.stacking import stack

# A new contact episode starts when a touch comes more than this many days after the previous one.
EPISODE_GAP_DAYS = 2


def touch_sessionization(calls_clean: DataFrame, forms_clean: DataFrame, gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """Each phone's calls and forms grouped into episodes split by gaps over ``gap_days``.

    Episodes depend only on the distinct days a phone was active, so touches
    are first combined per (phone, day) — a partial aggregate that also tames
    the busiest phones — and the gap logic then runs over at most one row per
    calendar day of each phone.
    """
    calls = calls_clean.select("customer_phone", F.col("call_date").alias("day"), F.lit(1).alias("is_call"), "media")
    forms = forms_clean.select("customer_phone", F.col("date").alias("day"), F.lit(0).alias("is_call"), "media")
    t = stack([calls, forms]).where(F.coalesce(has_digit("customer_phone"), F.lit(False)))
    per_day = t.groupBy("customer_phone", "day").agg(
        F.count(F.lit(1)).alias("touches"),
        F.sum("is_call").alias("calls"),
        F.count(F.when(F.col("media") == PAID_SEARCH, 1)).alias("paid_touches"),
    )
    w = Window.partitionBy("customer_phone").orderBy("day")
    starts = F.when(
        F.lag("day").over(w).isNull() | (F.datediff("day", F.lag("day").over(w)) > gap_days), 1
    ).otherwise(0)
    numbered = per_day.withColumn("__start", starts).withColumn(
        "episode", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    return numbered.groupBy("customer_phone", "episode").agg(
        F.min("day").alias("start_date"),
        F.max("day").alias("end_date"),
        F.sum("touches").cast("bigint").alias("touches"),
        F.sum("calls").cast("bigint").alias("calls"),
        (F.sum("touches") - F.sum("calls")).cast("bigint").alias("forms"),
        F.sum("paid_touches").cast("bigint").alias("paid_touches"),
    )


def calls_by_hour_of_week(calls_clean: DataFrame) -> DataFrame:
    """Call volume by weekday (1 = Monday) and hour, split into paid and blocked calls."""
    # The first and last call day: two values, fetched once.
    span = calls_clean.agg(F.min("call_date").alias("lo"), F.max("call_date").alias("hi")).first()
    if span["lo"] is None:
        weeks = F.lit(None).cast("double")
    else:
        monday = lambda d: F.date_sub(F.lit(d), (F.dayofweek(F.lit(d)) + 5) % 7)
        weeks = (F.datediff(monday(span["hi"]), monday(span["lo"])) / 7 + 1).cast("double")
    weekday = ((F.dayofweek("call_date") + 5) % 7 + 1).cast("int")
    hour = F.substring("call_time", 1, 2).cast("int")
    g = calls_clean.groupBy(weekday.alias("weekday"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("media") == PAID_SEARCH, 1)).alias("paid_calls"),
        F.count(F.when(F.col("customer_phone") == "", 1)).alias("blocked_calls"),
    )
    return g.withColumn("avg_calls_per_week", (F.col("calls") / weeks).cast("double"))


# Size (as a power of two) of the sketches that count distinct values; small groups are counted almost exactly.
SKETCH_SIZE = 14


def _distinct_estimate(value: Column) -> Column:
    """Estimated number of distinct non-null values; the sketch skips empty strings, so each gets a first character."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), value), SKETCH_SIZE)), F.lit(0)).cast("bigint")


def approx_distinct_callers_daily(calls_clean: DataFrame) -> DataFrame:
    """Approximate distinct calling phones per day and placement."""
    g = calls_clean.groupBy("call_date", "placement").agg(
        F.count(F.lit(1)).alias("calls"), _distinct_estimate(F.col("customer_phone")).alias("__est")
    )
    return g.select("call_date", "placement", "calls", F.least("__est", "calls").alias("callers_estimate"))


def approx_distinct_keywords_by_campaign(keyword_metrics: DataFrame) -> DataFrame:
    """Approximate distinct keywords with impressions per campaign and month."""
    kw = F.when(F.col("impressions") > 0, F.col("search_keyword"))
    return keyword_metrics.groupBy(month_start("day").alias("month"), "campaign").agg(
        F.count(F.lit(1)).alias("rows"), _distinct_estimate(kw).alias("keywords_estimate")
    )


def top_keywords_by_clicks(keyword_metrics: DataFrame, phi: float = 0.005) -> DataFrame:
    """Keywords taking at least ``phi`` of all clicks.

    Clicks are summed per keyword with map-side partial aggregation, so the
    shuffle carries one row per keyword and task; the counts are exact, which
    is inside any error an approximate heavy-hitter sketch would allow.
    """
    g = keyword_metrics.groupBy("search_keyword").agg(F.sum("clicks").alias("__c"))
    total = g.agg(F.sum("__c")).first()[0] or 0
    return g.where(F.col("__c") >= F.lit(phi * total)).select(
        "search_keyword", F.col("__c").cast("bigint").alias("clicks_estimate")
    )


def paid_lead_cohort_conversion(calls_clean: DataFrame, jobs_clean: DataFrame, horizons=(30, 60, 90)) -> DataFrame:
    """Phones by month of first paid-search call and the share booking a job within each horizon."""
    paid = filter_media(calls_clean).where(F.coalesce(has_digit("customer_phone"), F.lit(False)))
    firsts = paid.groupBy(F.col("customer_phone").alias("lead_phone")).agg(F.min("call_date").alias("first_call"))
    longest = max(horizons)
    leads = firsts.withColumn("__until", F.date_add("first_call", longest))
    booked = jobs_clean.where(F.col("jobs_total_revenue") > 0).select(
        F.col("customer_phone").alias("job_phone"), F.col("completion_date").alias("job_date")
    )
    # completion in [first_call, first_call + longest] is a lookback of `longest` days from __until.
    pairs = lookback_join(leads, booked, [("lead_phone", "job_phone")], "__until", "job_date", longest)
    soonest = pairs.groupBy("lead_phone").agg(F.min(F.datediff("job_date", "first_call")).alias("__lag"))
    j = firsts.join(soonest, "lead_phone", "left")
    return j.groupBy(month_start("first_call").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("phones"),
        *[F.count(F.when(F.col("__lag") <= h, 1)).alias(f"converted_{h}") for h in horizons],
    )
