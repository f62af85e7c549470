"""Data-driven channel credit: Shapley values and Markov-chain removal effects.

Both models work on placements (the channel a paid touch came through).

Shapley: the worth of a coalition of placements is the revenue (and count)
of the jobs whose touched placements all lie inside it.  That game is a sum
of one unanimity game per job, and a unanimity game's Shapley value gives
equal parts to its members, so each job's revenue is split equally over its
distinct placements -- the exact Shapley value, with no enumeration of the
2^n coalitions and no job ever leaving its own group.

Markov: paths start, pass through placements and end in a booked job or in
nothing.  Job paths are the ordered touches of each job; a paid touch that
no job followed is a path of one step that ends in nothing.  Transition
counts are aggregated on the cluster; the driver inverts one matrix over the
distinct placements, which the mapping tables list and no number of calls
adds to.  The removal effect of a placement is the share of conversion
probability lost when every path through it fails.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from touchledger.functions.money import MEASURE
from touchledger.operators.lookback import touches_with_fact
from touchledger.plans.attribution import NO_PLACEMENT
from touchledger.plans.reports import _flag_form_matches
from touchledger.plans.roas import DEFAULT_DAYS, paid_calls, paid_forms

START = "(start)"
CONVERSION = "(conversion)"
NULL = "(null)"


def _placement() -> F.Column:
    return F.coalesce(F.col("touch_placement"), F.lit(NO_PLACEMENT))


def shapley_channel_attribution(touches: DataFrame) -> DataFrame:
    """Shapley credit per placement; ``touches`` is :func:`attribution.job_touches`."""
    per_job = touches.select("job_id", "jobs_total_revenue", _placement().alias("placement")).distinct()
    sized = per_job.withColumn("__members", F.count(F.lit(1)).over(Window.partitionBy("job_id")))
    credit = sized.groupBy("placement").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.sum(F.lit(1.0) / F.col("__members")).alias("shapley_conversions"),
        F.sum(F.coalesce(F.col("jobs_total_revenue").cast("double"), F.lit(0.0)) / F.col("__members")).alias(
            "shapley_revenue"
        ),
    )
    total = Window.partitionBy()
    return credit.select(
        "placement",
        F.col("jobs").cast("bigint").alias("jobs"),
        "shapley_conversions",
        F.col("shapley_revenue").cast(MEASURE).alias("shapley_revenue"),
        (F.col("shapley_conversions") / F.sum("shapley_conversions").over(total)).alias("share"),
    )


def _step(before: F.Column, after: F.Column) -> F.Column:
    return F.struct(before.alias("from_state"), after.alias("to_state"))


def path_transitions(
    touches: DataFrame,
    jobs: DataFrame,
    calls_clean: DataFrame,
    forms_clean: DataFrame,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """``(from_state, to_state, transitions)`` over job paths and unconverted single touches."""
    w = Window.partitionBy("job_id").orderBy("position")
    steps = touches.select("job_id", "position", "touches", _placement().alias("state"))
    before = F.when(F.col("position") == 1, F.lit(START)).otherwise(F.lag("state").over(w))
    last = F.when(F.col("position") == F.col("touches"), _step(F.col("state"), F.lit(CONVERSION)))
    taken = steps.select(before.alias("before"), "state", last.alias("last"))
    job_steps = taken.select(F.explode(F.array_compact(F.array(_step(F.col("before"), F.col("state")), F.col("last")))).alias("step"))
    calls = paid_calls(calls_clean)
    forms = paid_forms(forms_clean)
    lone_calls = touches_with_fact(
        calls, jobs, [("customer_phone", "touch_phone")], "completion_date", "touch_date", days, "left_anti"
    )
    lone_forms = _flag_form_matches(jobs, forms, days, "left_anti")
    lone = lone_calls.select(_placement().alias("state")).unionByName(lone_forms.select(_placement().alias("state")))
    lone_steps = lone.select(F.explode(F.array(_step(F.lit(START), F.col("state")), _step(F.col("state"), F.lit(NULL)))).alias("step"))
    return job_steps.unionByName(lone_steps).select("step.*").groupBy("from_state", "to_state").agg(
        F.count(F.lit(1)).alias("transitions")
    )


def removal_effects(counts: pd.DataFrame, placements: list[str]) -> np.ndarray:
    """Share of conversions that pass through each placement, in the order of ``placements``.

    With expected visits ``V = (I - Q)^-1`` over the passing states, a path
    from the start ever reaches ``p`` with probability ``V[start, p] / V[p, p]``
    and from there converts with ``p``'s own probability.
    """
    states = pd.Index([START, *placements])
    p = counts.transitions / counts.groupby("from_state").transitions.transform("sum")
    source, target = states.get_indexer(counts.from_state), states.get_indexer(counts.to_state)
    inner = target >= 0
    q = np.zeros((len(states), len(states)))
    np.add.at(q, (source[inner], target[inner]), p[inner])
    wins = (counts.to_state == CONVERSION).to_numpy()
    direct = np.bincount(source[wins], weights=p[wins], minlength=len(states))
    visits = np.linalg.inv(np.eye(len(states)) - q)
    converts = visits @ direct
    if converts[0] <= 0:
        return np.zeros(len(placements))
    return (visits[0] / visits.diagonal() * converts / converts[0])[1:]


def markov_chain_attribution(transitions: DataFrame, revenue: DataFrame) -> DataFrame:
    """Removal effect and credited jobs and revenue per placement.

    ``transitions`` comes from :func:`path_transitions`; ``revenue`` has one
    row per attributed job with ``jobs_total_revenue``.
    """
    spark = transitions.sparkSession
    counts = transitions.toPandas()
    schema = StructType(
        [
            StructField("placement", StringType()),
            StructField("removal_effect", DoubleType()),
            StructField("share", DoubleType()),
            StructField("transitions", LongType()),
        ]
    )
    placements = sorted(set(counts.from_state) - {START})
    if counts.empty or not placements:
        credit = spark.createDataFrame([], schema)
    else:
        effects = dict(zip(placements, removal_effects(counts, placements).tolist()))
        total = sum(effects.values())
        inflow = counts[counts.to_state.isin(placements)].groupby("to_state")["transitions"].sum()
        rows = [
            (p, effects[p], effects[p] / total if total > 0 else 0.0, int(inflow.get(p, 0)))
            for p in placements
        ]
        credit = spark.createDataFrame(rows, schema)
    totals = revenue.agg(
        F.count(F.lit(1)).alias("jobs"),
        F.coalesce(F.sum("jobs_total_revenue"), F.lit(0)).cast("double").alias("revenue"),
    ).first()
    return credit.select(
        "placement",
        "removal_effect",
        "share",
        "transitions",
        (F.col("share") * F.lit(float(totals["jobs"]))).alias("credited_jobs"),
        (F.col("share") * F.lit(float(totals["revenue"]))).cast(MEASURE).alias("credited_revenue"),
    )
