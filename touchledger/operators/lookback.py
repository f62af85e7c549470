"""Lookback interval joins: facts paired with the touches that came before them.

A job completed on day ``c`` pairs with a touch on day ``t`` when their keys
are equal and ``c - days <= t <= c`` (both ends count, so 30 days covers 31
dates).  Joining on the key alone would compare every job of a busy key with
every touch of that key; a phone shared by a third of all calls would then
become one enormous task.  Instead the calendar is cut into buckets of
``days + 1`` days: a touch falls in exactly one bucket, a job is copied into
the (at most two) buckets its window overlaps, and the join key becomes
``(key, bucket)``.  Each true pair is found exactly once, a hot key is spread
over as many tasks as its history has buckets, and adaptive execution can
still split what remains skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.dates import epoch_day

_BUCKET = "__lookback_bucket"


def bucket_width(days: int) -> int:
    return max(int(days), 0) + 1


def job_buckets(date_col: str, days: int) -> Column:
    """Buckets overlapped by ``[date - days, date]``."""
    w = bucket_width(days)
    d = epoch_day(date_col)
    return F.explode(F.sequence(F.floor((d - F.lit(int(days))) / w), F.floor(d / w)))


def touch_bucket(date_col: str, days: int) -> Column:
    return F.floor(epoch_day(date_col) / bucket_width(days))


def lookback_join(
    facts: DataFrame,
    touches: DataFrame,
    on: Sequence[tuple[str, str]],
    fact_date: str,
    touch_date: str,
    days: int,
    condition: Column | None = None,
) -> DataFrame:
    """Inner join: keys equal and ``fact_date - days <= touch_date <= fact_date``.

    ``facts`` and ``touches`` must have disjoint column names.  ``condition``
    is an extra predicate over columns of both sides.  The result has every
    column of both inputs.
    """
    if days < 0:
        raise ValueError("days must be >= 0")
    clash = set(facts.columns) & set(touches.columns)
    if clash:
        raise ValueError(f"rename overlapping columns first: {sorted(clash)}")
    f = facts.select("*", job_buckets(fact_date, days).alias(_BUCKET)).alias("f")
    t = touches.select("*", touch_bucket(touch_date, days).alias(_BUCKET)).alias("t")
    cond = [F.col("f." + a) == F.col("t." + b) for a, b in on]
    cond.append(F.col("f." + _BUCKET) == F.col("t." + _BUCKET))
    cond.append(F.col("t." + touch_date) >= F.date_sub(F.col("f." + fact_date), int(days)))
    cond.append(F.col("t." + touch_date) <= F.col("f." + fact_date))
    if condition is not None:
        cond.append(condition)
    joined = f.join(t, cond, "inner")
    return joined.select(*[F.col("f." + c) for c in facts.columns], *[F.col("t." + c) for c in touches.columns])


def lag_days(fact_date: str, touch_date: str) -> Column:
    """Whole days from the touch to the fact."""
    return F.datediff(F.col(fact_date), F.col(touch_date))


def _exists_condition(on, fact_alias, touch_alias, fact_date, touch_date, days, condition):
    cond = [F.col(f"{fact_alias}.{a}") == F.col(f"{touch_alias}.{b}") for a, b in on]
    cond.append(F.col(f"{fact_alias}.{_BUCKET}") == F.col(f"{touch_alias}.{_BUCKET}"))
    cond.append(F.col(f"{touch_alias}.{touch_date}") >= F.date_sub(F.col(f"{fact_alias}.{fact_date}"), int(days)))
    cond.append(F.col(f"{touch_alias}.{touch_date}") <= F.col(f"{fact_alias}.{fact_date}"))
    if condition is not None:
        cond.append(condition)
    return cond


def touches_with_fact(
    touches: DataFrame,
    facts: DataFrame,
    on: Sequence[tuple[str, str]],
    fact_date: str,
    touch_date: str,
    days: int,
    how: str = "left_semi",
    condition: Column | None = None,
) -> DataFrame:
    """Touches that some fact follows within ``days`` (``left_semi``), or that none does (``left_anti``).

    Each touch row is kept at most once and repeated touch rows each stay,
    so counts over the result are counts of touch rows.  ``on`` pairs are
    ``(fact_key, touch_key)``.
    """
    t = touches.select("*", touch_bucket(touch_date, days).alias(_BUCKET)).alias("t")
    f = facts.select(*{a for a, _ in on}, fact_date, job_buckets(fact_date, days).alias(_BUCKET)).alias("f")
    res = t.join(f, _exists_condition(on, "f", "t", fact_date, touch_date, days, condition), how)
    return res.select(*[F.col("t." + c) for c in touches.columns])


def facts_with_touch(
    facts: DataFrame,
    touches: DataFrame,
    on: Sequence[tuple[str, str]],
    fact_date: str,
    touch_date: str,
    days: int,
    how: str = "left_semi",
    condition: Column | None = None,
) -> DataFrame:
    """Facts preceded by some touch within ``days`` (``left_semi``), or by none (``left_anti``).

    A fact falls in one bucket and each touch is copied to the (at most two)
    buckets of the facts whose window can reach it, so every fact row is
    kept at most once.  ``on`` pairs are ``(fact_key, touch_key)``.
    """
    w = bucket_width(days)
    d = epoch_day(touch_date)
    touch_buckets = F.explode(F.sequence(F.floor(d / w), F.floor((d + F.lit(int(days))) / w)))
    f = facts.select("*", F.floor(epoch_day(fact_date) / w).alias(_BUCKET)).alias("f")
    t = touches.select(*{b for _, b in on}, touch_date, touch_buckets.alias(_BUCKET)).alias("t")
    res = f.join(t, _exists_condition(on, "f", "t", fact_date, touch_date, days, condition), how)
    return res.select(*[F.col("f." + c) for c in facts.columns])
