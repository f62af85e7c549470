"""Next quarter's revenue per campaign, from its past and its budget.

Budgets already follow the season: more is planned for months in which more
work is expected.  So a month's revenue is forecast as its planned spend times
what the campaign earned per planned dollar in its median month of the year
before, which a single month with a very large job doesn't move.  Young
campaigns lean on what all campaigns earn per planned dollar.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.dates import month_start

# A campaign with so many months of history leans half on its own and half on all campaigns' earnings.
HALF_MONTHS = 1.0


def campaign_months(roas: DataFrame, plan: DataFrame) -> DataFrame:
    """``campaign, month, revenue, planned`` for every campaign and month with either; revenue is 0 where none was earned."""
    earned = roas.where("job_id is not null and campaign is not null").groupBy("campaign", month_start("date").alias("month")).agg(F.sum("jobs_revenue").cast("double").alias("revenue"))
    planned = plan.groupBy("campaign", month_start("plan_month").alias("month")).agg(F.sum("planned_spend").cast("double").alias("planned"))
    return planned.join(earned, ["campaign", "month"], "full").fillna(0.0, ["revenue", "planned"])


def next_quarter(day: date) -> date:
    """First day of the quarter after the one that ``day`` is in."""
    month = 3 * ((day.month - 1) // 3) + 4
    return date(day.year + (month > 12), month if month <= 12 else 1, 1)


def revenue_forecast(months: DataFrame, start: date, known_until: date | None = None, horizon: int = 3) -> DataFrame:
    """``campaign, month, planned, forecast`` for ``horizon`` months from ``start``.

    Learned from the twelve months before that of ``known_until`` (``start`` if
    left out), whose own revenue may still be incomplete.  Only budgeted
    months are forecast.
    """
    first, closed = F.lit(start), F.trunc(F.lit(known_until or start), "month")
    past = months.where((F.col("month") < closed) & (F.col("month") >= F.add_months(closed, -12)) & (F.col("planned") > 0))
    earned = past.withColumn("per_dollar", F.col("revenue") / F.col("planned"))
    sums = earned.groupBy("campaign").agg(F.median("per_dollar").alias("own"), F.count("*").alias("months"))  # twelve rows at most
    everywhere = earned.agg(F.percentile_approx("per_dollar", 0.5).alias("usual"))  # one row
    ahead = months.where((F.col("month") >= first) & (F.col("month") < F.add_months(first, horizon)) & (F.col("planned") > 0))
    joined = ahead.select("campaign", "month", "planned").join(sums, "campaign", "left").join(F.broadcast(everywhere))
    known = F.coalesce("months", F.lit(0))
    share = known / (known + HALF_MONTHS)
    per_dollar = share * F.coalesce("own", F.lit(0.0)) + (1 - share) * F.coalesce("usual", F.lit(0.0))
    return joined.select("campaign", "month", "planned", (F.col("planned") * per_dollar).alias("forecast"))
