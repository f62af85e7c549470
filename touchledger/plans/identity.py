"""Identity resolution: jobs and touches grouped into people by shared contacts.

Every phone and email entry is a node ``kind:token``.  Two nodes are linked
when one job row or one touch row carries both.  Tokens carried by too many
rows (a switchboard number, a placeholder email) would glue unrelated people
together, so they are left out, as are empty entries and ``print...`` emails.
Identity groups are the connected components; a group is named by its
smallest node.

The components are found by :mod:`touchledger.operators.components`, entirely
as joins and aggregations, however long a chain of links is.  Edges are built as a star
from each distinct token set to its smallest kept token, so a row with many
tokens adds one edge per token, never all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.money import MEASURE
from touchledger.functions.text import split_list
from touchledger.operators.components import connected_components
from touchledger.operators.contacts import EMAIL, contact_tokens
from touchledger.operators.filters import PAID_SEARCH
from touchledger.plans.matching import CALL_EMAIL_EXCLUDED_PREFIX, contact_token_index, touch_contact_lists

# Tokens carried by more rows than this are too common to identify anyone.
DEFAULT_MAX_ROWS = 100_000


def _node(kind: Column, token: Column) -> Column:
    return F.concat(kind, F.lit(":"), token)


def job_token_sets(jobs: DataFrame) -> DataFrame:
    """Each job row with ``__tokens``: its distinct (kind, token) entries."""
    return jobs.withColumn(
        "__tokens", contact_tokens(split_list("customer_phone"), split_list("customer_email"))
    )


def touch_token_sets(touches: DataFrame) -> DataFrame:
    """Each touch row with ``__tokens`` (call emails starting with ``print`` dropped)."""
    t = touch_contact_lists(touches)
    call_tokens = contact_tokens(F.col("phone_list"), F.col("email_list"), CALL_EMAIL_EXCLUDED_PREFIX)
    form_tokens = contact_tokens(F.col("phone_list"), F.col("email_list"))
    return t.withColumn(
        "__tokens", F.when(F.col("touch_type") == F.lit("call"), call_tokens).otherwise(form_tokens)
    ).drop("phone_list", "email_list")


def kept_tokens(jobs: DataFrame, touches: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``(kind, token, node)`` of every token that may identify a person."""
    idx = contact_token_index(jobs, touches)
    rows = F.col("job_rows") + F.col("call_rows") + F.col("form_rows")
    keep = (
        (F.col("token") != F.lit(""))
        & (rows <= F.lit(int(max_rows)))
        & ~((F.col("kind") == F.lit(EMAIL)) & F.col("token").startswith(CALL_EMAIL_EXCLUDED_PREFIX))
    )
    return idx.where(keep).select("kind", "token", _node(F.col("kind"), F.col("token")).alias("node"))


def _set_nodes(token_sets: DataFrame, kept: DataFrame) -> DataFrame:
    """``(__tokens, node)`` for each distinct token set and each of its kept tokens.

    Rows with the same token set have the same links, so the sets are made
    distinct before anything is joined; a hot contact shared by millions of
    identical rows becomes one set.
    """
    sets = token_sets.select("__tokens").where(F.size("__tokens") > 0).distinct()
    e = sets.select("__tokens", F.explode("__tokens").alias("__t"))
    e = e.select("__tokens", F.col("__t.kind").alias("kind"), F.col("__t.token").alias("token"))
    return e.join(kept, ["kind", "token"]).select("__tokens", "node")


def _edges(set_nodes: DataFrame) -> DataFrame:
    roots = set_nodes.groupBy("__tokens").agg(F.min("node").alias("root"))
    star = set_nodes.join(roots, "__tokens").where(F.col("node") != F.col("root"))
    return star.select(F.col("node").alias("src"), F.col("root").alias("dst"))


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, label)``: the smallest node of each node's connected component.

    ``nodes`` has a ``node`` column; ``edges`` holds ``(src, dst)``.
    """
    found = connected_components(edges)
    return nodes.select("node").distinct().join(found, "node", "left").select("node", F.coalesce("component", "node").alias("label"))


def customer_identity_graph(jobs: DataFrame, touches: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """One row per kept token with ``identity_id``, the smallest ``kind:token`` of its group."""
    kept = kept_tokens(jobs, touches, max_rows)
    sets = job_token_sets(jobs).select("__tokens").unionByName(touch_token_sets(touches).select("__tokens"))
    set_nodes = _set_nodes(sets, kept)
    labels = connected_labels(kept.select("node"), _edges(set_nodes))
    return kept.join(labels, "node").select("kind", "token", F.col("label").alias("identity_id"))


def _set_identity(token_sets: DataFrame, identities: DataFrame) -> DataFrame:
    """Distinct token set -> identity of its kept tokens (they all share one)."""
    sets = token_sets.select("__tokens").where(F.size("__tokens") > 0).distinct()
    e = sets.select("__tokens", F.explode("__tokens").alias("__t"))
    e = e.select("__tokens", F.col("__t.kind").alias("kind"), F.col("__t.token").alias("token"))
    return e.join(identities, ["kind", "token"]).groupBy("__tokens").agg(F.min("identity_id").alias("identity_id"))


def household_revenue(jobs: DataFrame, touches: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Customers, jobs, revenue and touches per identity group.

    Rows are first reduced per token set (distinct customer and job ids, the
    largest revenue per job, touch counts), so the join to the identity map
    moves one row per token set and id instead of every raw row.
    """
    identities = customer_identity_graph(jobs, touches, max_rows)
    jt = job_token_sets(jobs)
    tt = touch_token_sets(touches)
    set_id = _set_identity(jt.select("__tokens").unionByName(tt.select("__tokens")), identities)

    job_sets = jt.groupBy("__tokens", "customer_id", "job_id").agg(F.max("jobs_total_revenue").alias("__rev"))
    per_job = job_sets.join(set_id, "__tokens").groupBy("identity_id", "job_id", "customer_id").agg(
        F.max("__rev").alias("__rev")
    )
    by_job = per_job.groupBy("identity_id", "job_id").agg(F.max("__rev").alias("__rev"))
    job_side = by_job.groupBy("identity_id").agg(
        F.count("job_id").alias("jobs"),
        F.coalesce(F.sum("__rev"), F.lit(0)).cast(MEASURE).alias("revenue"),
    )
    customers = per_job.groupBy("identity_id").agg(F.countDistinct("customer_id").alias("customer_ids"))

    touch_sets = tt.groupBy("__tokens").agg(
        F.count(F.lit(1)).alias("__n"),
        F.count(F.when(F.col("media") == F.lit(PAID_SEARCH), 1)).alias("__paid"),
    )
    touch_side = touch_sets.join(set_id, "__tokens").groupBy("identity_id").agg(
        F.sum("__n").alias("touches"), F.sum("__paid").alias("paid_touches")
    )
    groups = job_side.join(customers, "identity_id", "full").join(touch_side, "identity_id", "full")
    return groups.select(
        "identity_id",
        F.coalesce("customer_ids", F.lit(0)).cast("bigint").alias("customer_ids"),
        F.coalesce("jobs", F.lit(0)).cast("bigint").alias("jobs"),
        F.coalesce("revenue", F.lit(0).cast(MEASURE)).cast(MEASURE).alias("revenue"),
        F.coalesce("touches", F.lit(0)).cast("bigint").alias("touches"),
        F.coalesce("paid_touches", F.lit(0)).cast("bigint").alias("paid_touches"),
    )
