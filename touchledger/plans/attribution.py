"""Multi-touch attribution models over the distinct paid touches before each job.

Jobs are the current version of each job.  Touches are cleaned paid-search
calls and forms matched to a job by the ROAS rules (calls on the whole phone
string; forms on phone or email) within the lookback window; identical touch
rows count once.  Touches are ordered by date, time, calls before forms,
keyword and click id (NULLs last).  Every model is a window over one job's
touches, a group bounded by what one customer did in one lookback window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.money import MEASURE
from touchledger.plans.roas import DEFAULT_DAYS, paid_calls, paid_forms

TOUCH_COLUMNS = ("touch_type", "touch_date", "touch_time", "utm_term", "gclid", "touch_placement")
NO_PLACEMENT = "(none)"
PATH_SEPARATOR = " > "


def _order() -> list[Column]:
    return [
        F.col("touch_date").asc_nulls_last(),
        F.col("touch_time").asc_nulls_last(),
        F.when(F.col("touch_type") == "call", 0).otherwise(1).asc(),
        F.col("utm_term").asc_nulls_last(),
        F.col("gclid").asc_nulls_last(),
        F.col("touch_placement").asc_nulls_last(),
    ]


def job_touches(
    current_jobs: DataFrame,
    calls_clean: DataFrame,
    forms_clean: DataFrame,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """Distinct paid touches of each job with ``position`` and ``touches`` (count per job)."""
    from touchledger.plans.roas import touch_pairs

    jobs = current_jobs.select("job_id", "completion_date", "customer_phone", "customer_email", "jobs_total_revenue")
    pairs = touch_pairs(jobs, calls_clean, forms_clean, days)
    distinct = pairs.select("job_id", "completion_date", "jobs_total_revenue", *TOUCH_COLUMNS, "lag_days").distinct()
    w = Window.partitionBy("job_id").orderBy(*_order())
    return distinct.withColumns(
        {
            "position": F.row_number().over(w).cast("int"),
            "touches": F.count(F.lit(1)).over(Window.partitionBy("job_id")).cast("bigint"),
        }
    )


def _single_touch(touches: DataFrame, last: bool) -> DataFrame:
    chosen = touches.where(F.col("position") == (F.col("touches") if last else F.lit(1)))
    return chosen.select(
        "job_id",
        "completion_date",
        "touch_type",
        "touch_date",
        "touch_time",
        F.col("utm_term").alias("search_keyword"),
        "gclid",
        F.col("touch_placement").alias("placement"),
        "touches",
        F.col("jobs_total_revenue").cast(MEASURE).alias("credit"),
    )


def last_touch_attribution(touches: DataFrame) -> DataFrame:
    """All of a job's revenue to its latest paid touch."""
    return _single_touch(touches, last=True)


def first_touch_attribution(touches: DataFrame) -> DataFrame:
    """All of a job's revenue to its earliest paid touch."""
    return _single_touch(touches, last=False)


def _shared(touches: DataFrame, share: Column, extra: Sequence[str] = ()) -> DataFrame:
    return touches.withColumn("share", share.cast("double")).withColumn(
        "credit", (F.col("jobs_total_revenue").cast("double") * F.col("share")).cast("double")
    )


def linear_attribution(touches: DataFrame) -> DataFrame:
    """Equal shares over a job's distinct touches."""
    t = _shared(touches, F.lit(1.0) / F.col("touches"))
    return t.select(
        "job_id", "position", "touch_type", "touch_date", "touch_time", F.col("utm_term").alias("search_keyword"),
        "gclid", F.col("touch_placement").alias("placement"), "touches", "share", "credit",
    )


def _decay_share(half_life_days: float = 7.0) -> Column:
    weight = F.pow(F.lit(2.0), -F.col("lag_days").cast("double") / F.lit(float(half_life_days)))
    return weight / F.sum(weight).over(Window.partitionBy("job_id"))


def _position_share(ends: float = 0.4) -> Column:
    n = F.col("touches")
    pos = F.col("position")
    middle = (F.lit(1.0) - 2 * F.lit(ends)) / (n - 2)
    return (
        F.when(n == 1, F.lit(1.0))
        .when(n == 2, F.lit(0.5))
        .when((pos == 1) | (pos == n), F.lit(ends))
        .otherwise(middle)
    )


def time_decay_attribution(touches: DataFrame, half_life_days: float = 7.0) -> DataFrame:
    """Shares proportional to ``2 ** (-lag / half_life_days)``: recent touches earn more."""
    t = _shared(touches, _decay_share(half_life_days))
    return t.select(
        "job_id", "position", "touch_type", "touch_date", F.col("lag_days").cast("int").alias("lag_days"),
        F.col("utm_term").alias("search_keyword"), F.col("touch_placement").alias("placement"), "share", "credit",
    )


def position_based_attribution(touches: DataFrame, ends: float = 0.4) -> DataFrame:
    """``ends`` to the first and to the last touch, the rest split over the touches between."""
    t = _shared(touches, _position_share(ends))
    return t.select(
        "job_id", "position", "touch_type", "touch_date", F.col("utm_term").alias("search_keyword"),
        F.col("touch_placement").alias("placement"), "share", "credit",
    )


def attribution_model_comparison(touches: DataFrame) -> DataFrame:
    """Credit per placement and keyword under each model, side by side.

    One pass over the touches: every touch gets its share under each model
    (NULL where a model leaves it out).  Shares are summed within a job first,
    where its touches already lie together, so each job counts once.
    """
    pos = F.col("position")
    shares = {
        "first_touch": F.when(pos == 1, F.lit(1.0)),
        "last_touch": F.when(pos == F.col("touches"), F.lit(1.0)),
        "linear": F.lit(1.0) / F.col("touches"),
        "time_decay": _decay_share(),
        "position_based": _position_share(),
    }
    per_job = (
        touches.withColumns(shares)
        .groupBy("job_id", F.col("touch_placement").alias("placement"), F.col("utm_term").alias("search_keyword"))
        .agg(F.max(F.col("jobs_total_revenue").cast("double")).alias("revenue"), *[F.sum(m).alias(m) for m in shares])
    )
    models = F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("share")) for m in shares])
    credited = per_job.select("*", F.inline(models)).where(F.col("share").isNotNull())
    return credited.groupBy("model", "placement", "search_keyword").agg(
        F.sum(F.col("revenue") * F.col("share")).alias("credit"), F.count(F.lit(1)).alias("jobs")
    )


def touch_paths_per_job(touches: DataFrame) -> DataFrame:
    """The ordered placements of each job's touches, as a list and as text."""
    steps = F.struct(F.col("position"), F.coalesce("touch_placement", F.lit(NO_PLACEMENT)).alias("placement"))
    g = touches.groupBy("job_id").agg(
        F.array_sort(F.collect_list(steps)).alias("__steps"),
        F.min("touch_date").alias("__first"),
        F.max("completion_date").alias("__done"),
        F.max("jobs_total_revenue").alias("revenue"),
        F.max("touches").alias("touches"),
    )
    path = F.transform("__steps", lambda s: s["placement"])
    return g.select(
        "job_id",
        path.alias("path"),
        F.array_join(path, PATH_SEPARATOR).alias("path_text"),
        F.col("touches").cast("bigint").alias("touches"),
        F.datediff("__done", "__first").cast("int").alias("days_span"),
        F.col("revenue").cast(MEASURE).alias("revenue"),
    )


def top_conversion_paths(paths: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent touch paths, with their jobs and revenue."""
    g = paths.groupBy("path_text").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MEASURE).alias("revenue"),
        F.max(F.size("path")).cast("bigint").alias("path_length"),
    )
    order = [F.col("jobs").desc(), F.col("revenue").desc(), F.col("path_text").asc()]
    # orderBy + limit plans a distributed top-k: each task keeps k rows, one task merges them.
    top = g.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "path_text", "jobs", "revenue", "path_length"
    )


__all__ = [
    "attribution_model_comparison",
    "first_touch_attribution",
    "job_touches",
    "last_touch_attribution",
    "linear_attribution",
    "paid_calls",
    "paid_forms",
    "position_based_attribution",
    "time_decay_attribution",
    "top_conversion_paths",
    "touch_paths_per_job",
]
