"""Job versions over time: the current version of every job, merged batch by batch,
and reports built on it.

Exports re-send jobs (exact repeats) and revise them (a new revenue days
later).  The current version of a job is the one ingested last; among
versions ingested at the same instant the larger revenue wins (NULL lowest),
and identical rows collapse.  Picking it is one grouped ``max`` over a struct
ordered by those keys, which aggregates partially on every task, so a job
exported thousands of times never gathers in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.dates import month_start, utc_date
from touchledger.functions.money import MEASURE, zero_measure
from touchledger.plans.cleaning import typed_jobs

CURRENT_JOB_COLUMNS = (
    "job_id",
    "completion_date",
    "customer_id",
    "customer_name",
    "customer_phone",
    "customer_email",
    "customer_address",
    "customer_zip",
    "customer_type",
    "business_unit",
    "jobs_total_revenue",
    "campaign",
    "ingested_at",
)

# Struct field order decides which version wins: latest export, then larger revenue.
_VERSION_ORDER = ("ingested_at", "jobs_total_revenue")


def unit_campaigns(business_units: DataFrame) -> DataFrame:
    """One campaign per business unit: the lexically smallest when a unit is listed twice."""
    return business_units.groupBy("business_unit").agg(F.min("campaign").alias("campaign"))


def job_versions(raw_jobs: DataFrame, business_units: DataFrame) -> DataFrame:
    """Cleaned job rows with ``ingested_at`` and their unit's single campaign."""
    jobs = typed_jobs(raw_jobs, keep_ingested=True)
    camp = unit_campaigns(business_units).withColumnRenamed("business_unit", "__bu")
    j = jobs.join(camp, jobs["business_unit"] == camp["__bu"], "left").drop("__bu")
    return j.select(*CURRENT_JOB_COLUMNS)


def _version_struct(df: DataFrame) -> Column:
    rest = [c for c in CURRENT_JOB_COLUMNS if c not in _VERSION_ORDER and c != "job_id"]
    return F.struct(*[F.col(c) for c in _VERSION_ORDER], *[F.col(c) for c in rest])


def latest_versions(versions: DataFrame, keys=("job_id",)) -> DataFrame:
    """Keep the winning version per ``keys`` (see module docstring)."""
    g = versions.groupBy(*keys).agg(F.max(_version_struct(versions)).alias("__v"))
    return g.select(*keys, *[F.col("__v." + c).alias(c) for c in CURRENT_JOB_COLUMNS if c not in keys]).select(
        *CURRENT_JOB_COLUMNS
    )


def current_jobs(raw_jobs: DataFrame, business_units: DataFrame) -> DataFrame:
    """One current row per job_id over every export."""
    return latest_versions(job_versions(raw_jobs, business_units))


# ---------------------------------------------------------------- reports on current jobs


def _sum0(c) -> Column:
    return F.coalesce(F.sum(c), zero_measure()).cast(MEASURE)


def customer_lifetime_revenue(current: DataFrame) -> DataFrame:
    """Revenue, job count, tenure and latest customer type per customer."""
    latest = F.max_by(F.col("customer_type"), F.struct("completion_date", "job_id"))
    g = current.groupBy("customer_id").agg(
        F.count("job_id").alias("jobs"),
        _sum0("jobs_total_revenue").alias("revenue"),
        F.min("completion_date").alias("first_job"),
        F.max("completion_date").alias("last_job"),
        F.avg("jobs_total_revenue").alias("__avg"),
        latest.alias("customer_type"),
    )
    return g.select(
        "customer_id",
        "jobs",
        "revenue",
        "first_job",
        "last_job",
        F.datediff("last_job", "first_job").cast("int").alias("tenure_days"),
        F.col("__avg").cast(MEASURE).alias("avg_job_revenue"),
        "customer_type",
    )


def new_vs_returning_customers_month(current: DataFrame) -> DataFrame:
    """Jobs, customers and revenue per month from first-time against returning customers."""
    first = current.groupBy("customer_id").agg(F.min("completion_date").alias("__first"))
    j = current.join(first, current["customer_id"].eqNullSafe(first["customer_id"]), "inner").drop(first["customer_id"])
    kind = F.when(F.col("completion_date") == F.col("__first"), "new").otherwise("returning")
    return j.groupBy(month_start("completion_date").alias("month"), kind.alias("customer_kind")).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.countDistinct("customer_id").alias("customers"),
        _sum0("jobs_total_revenue").alias("revenue"),
    )


def jobs_revenue_by_business_unit_month(current: DataFrame) -> DataFrame:
    """Jobs, booked jobs, revenue and refunds per business unit, campaign and month."""
    rev = F.col("jobs_total_revenue")
    return current.groupBy(month_start("completion_date").alias("month"), "business_unit", "campaign").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count(F.when(rev > 0, 1)).alias("booked_jobs"),
        _sum0(rev).alias("revenue"),
        _sum0(F.when(rev < 0, rev)).alias("refunds"),
    )


def approx_revenue_quantiles_by_business_unit(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of revenue per business unit.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most ``1 / accuracy`` of the group size, from mergeable
    per-task sketches.
    """
    g = current.where(F.col("jobs_total_revenue").isNotNull()).groupBy("business_unit").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.percentile_approx("jobs_total_revenue", [0.5, 0.9], accuracy).alias("__q"),
    )
    return g.select(
        "business_unit",
        "jobs",
        F.col("__q")[0].cast(MEASURE).alias("p50"),
        F.col("__q")[1].cast(MEASURE).alias("p90"),
    )


def monthly_revenue_restatement(raw_jobs: DataFrame, business_units: DataFrame, start: str = "2023-07-01") -> DataFrame:
    """Completed-job revenue per month as known at the end of each later month.

    At as-of month ``A`` the current version of a job is the best one
    ingested up to the end of ``A``.  A job's versions are grouped by the
    month they arrived in; the best version of each arrival month holds from
    that month until the job's next arrival month.  Each such span adds its
    revenue at its first month and removes it after its last, so running
    sums of these changes over a small (completion month x as-of month)
    grid give every restated total without re-deduplicating per month.
    """
    v = job_versions(raw_jobs, business_units).withColumn("__arrived", month_start(utc_date("ingested_at")))
    per_month = v.groupBy("job_id", "__arrived").agg(F.max(_version_struct(v)).alias("__v"))
    # Versions per job are few, so this window over one job's arrival months is small.
    nxt = F.lead("__arrived").over(Window.partitionBy("job_id").orderBy("__arrived"))
    spans = per_month.select(
        "job_id",
        F.col("__arrived").alias("from_month"),
        nxt.alias("to_month"),
        month_start(F.col("__v.completion_date")).alias("completion_month"),
        F.col("__v.jobs_total_revenue").alias("rev"),
    )
    adds = spans.select("completion_month", F.col("from_month").alias("as_of_month"), "rev", F.lit(1).alias("n"))
    removes = spans.where(F.col("to_month").isNotNull()).select(
        "completion_month", F.col("to_month").alias("as_of_month"), (-F.col("rev")).alias("rev"), F.lit(-1).alias("n")
    )
    deltas = adds.unionByName(removes).groupBy("completion_month", "as_of_month").agg(
        F.sum("rev").alias("d_rev"), F.sum("n").alias("d_jobs")
    )
    # The latest arrival month closes every series; it is one value.
    hi = deltas.agg(F.max("as_of_month")).first()[0]
    if hi is None:
        return deltas.select(
            "completion_month", "as_of_month", F.col("d_rev").cast(MEASURE).alias("revenue"),
            F.col("d_jobs").cast("bigint").alias("jobs"), F.col("d_rev").cast(MEASURE).alias("change"),
        )
    # One series per completion month, from its first change to the latest month.
    series = deltas.groupBy("completion_month").agg(F.min("as_of_month").alias("__lo"))
    grid = series.select(
        "completion_month",
        F.explode(F.sequence("__lo", F.lit(hi), F.expr("interval 1 month"))).alias("as_of_month"),
    )
    g = grid.join(deltas, ["completion_month", "as_of_month"], "left")
    w = Window.partitionBy("completion_month").orderBy("as_of_month").rowsBetween(Window.unboundedPreceding, 0)
    running = g.select(
        "completion_month",
        "as_of_month",
        F.coalesce(F.sum(F.coalesce("d_rev", zero_measure())).over(w), zero_measure()).cast(MEASURE).alias("revenue"),
        F.sum(F.coalesce("d_jobs", F.lit(0))).over(w).cast("bigint").alias("jobs"),
    )
    prev = F.lag("revenue").over(Window.partitionBy("completion_month").orderBy("as_of_month"))
    out = running.withColumn("change", F.coalesce(F.col("revenue") - prev, F.col("revenue")).cast(MEASURE))
    keep = (
        (F.col("as_of_month") >= F.lit(start).cast("date"))
        & (F.col("completion_month") <= F.col("as_of_month"))
        & (F.col("jobs") > 0)
    )
    return out.where(keep).select(
        "completion_month", "as_of_month", "revenue", "jobs", "change"
    )
