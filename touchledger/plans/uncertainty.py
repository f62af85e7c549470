"""How far a campaign's return could differ by chance.

A few large jobs bring most of a campaign's revenue, so its return would look
different had other jobs come in.  This is measured by drawing as many jobs as
the campaign has from its own jobs, with replacement, many times over.

Jobs of nearly equal revenue are counted together first.  A draw then only
decides how many jobs each such group gives, which takes the same work for a
campaign of fifty jobs as for one of a billion.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.money import MEASURE, zero_measure

DRAWS = 10_000

# Groups per factor of e in revenue, so members of a group differ by 2 % at most.
_GROUPS = 50

_BOUNDS = "campaign string, revenue_low double, revenue_high double"


def resampled_bounds(groups: pd.DataFrame, draws: int = DRAWS, tail: float = 0.05) -> tuple[float, float]:
    """Lower and upper bound of the total over ``draws`` resamplings of groups with ``jobs, total, squares``."""
    jobs = groups["jobs"].to_numpy(float)
    mean = groups["total"].to_numpy(float) / jobs
    # What members differ by within their group, of which a draw takes a random part.
    spread = np.maximum(groups["squares"].to_numpy(float) / jobs - mean**2, 0)
    rnd = np.random.default_rng(zlib.crc32(str(groups["campaign"].iloc[0]).encode()))
    totals = np.empty(draws)
    for start in range(0, draws, 1000):
        taken = rnd.multinomial(int(jobs.sum()), jobs / jobs.sum(), size=min(1000, draws - start))
        totals[start : start + len(taken)] = taken @ mean + np.sqrt(taken @ spread) * rnd.standard_normal(len(taken))
    low, high = np.quantile(totals, [tail, 1 - tail])
    return float(low), float(high)


def roas_confidence_intervals(roas: DataFrame, least_jobs: int = 50) -> DataFrame:
    """Revenue, spend and return per campaign of ``least_jobs`` jobs or more, with 90 % intervals.

    ``roas`` is the ROAS table.  Ratios are NULL without spend.
    """
    named = roas.where(F.col("campaign").isNotNull())
    zero = zero_measure()
    jobs = named.where(F.col("job_id").isNotNull()).groupBy("campaign", "job_id").agg(F.coalesce(F.sum("jobs_revenue"), zero).alias("revenue"))
    value = F.col("revenue").cast("double")
    size = F.signum(value) * F.floor(F.log1p(F.abs(value)) * _GROUPS)
    groups = jobs.groupBy("campaign", size.alias("size")).agg(
        F.count("*").alias("jobs"), F.sum("revenue").alias("revenue"), F.sum(value).alias("total"), F.sum(value * value).alias("squares")
    )
    totals = groups.groupBy("campaign").agg(F.sum("jobs").alias("jobs"), F.sum("revenue").cast(MEASURE).alias("revenue")).where(F.col("jobs") >= least_jobs)

    def bounds(one: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(one["campaign"].iloc[0], *resampled_bounds(one.sort_values("size")))], columns=["campaign", "revenue_low", "revenue_high"])

    sized = groups.join(totals.select("campaign"), "campaign", "left_semi").select("campaign", "size", "jobs", "total", "squares")
    drawn = sized.groupBy("campaign").applyInPandas(bounds, _BOUNDS)
    spend = named.groupBy("campaign").agg(F.coalesce(F.sum("media_spend"), zero).cast(MEASURE).alias("spend"))
    per_spend = lambda c: F.when(F.col("spend") != 0, F.col(c).cast("double") / F.col("spend").cast("double"))
    return totals.join(spend, "campaign").join(drawn, "campaign").select(
        "campaign", "jobs", "revenue", "revenue_low", "revenue_high", "spend",
        per_spend("revenue").alias("roas"), per_spend("revenue_low").alias("roas_low"), per_spend("revenue_high").alias("roas_high"),
    )
