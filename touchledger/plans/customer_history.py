"""Dated history of each customer's contact details, kept up to date as job exports arrive.

Every export row says what was known of its customer at that moment; a detail
it leaves out stays as it was.  A new version of a customer starts whenever a
detail changes.  The stored table has a row for each moment at which a
customer was exported, also for those that changed nothing.  So an export that
arrives late, or twice, is merged in and the versions after it are set right.

A few commercial customers recur in every export.  Their moments are spread
over the months they fall in: each month is filled and numbered on its own,
starting from what a short summary of the months before says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.text import phone_digits, strip
from touchledger.sources.keyed import KeyedTable

DETAILS = ("phone", "email", "address", "zip")
HISTORY_COLUMNS = ("customer_id", "version", *DETAILS, "valid_from", "valid_to")

_KEYS = ("customer_id", "ingested_at")


def exported_details(raw_jobs: DataFrame) -> DataFrame:
    """One row per customer and moment of export with ``last_<detail>``: the last row that gave the detail.

    Rows of one moment are ordered by job and details.  The maximum of rows is
    the same however often and in whichever batches they come.
    """
    told = {
        "phone": phone_digits("customer_phone_string"),
        "email": F.lower(strip("customer_email_string")),
        "address": strip("customer_address"),
        "zip": F.substring(strip("customer_zip"), 1, 5),
    }
    rows = raw_jobs.select(*_KEYS, "job_id", *(F.when(c != "", c).alias(name) for name, c in told.items()))
    by_row = F.struct("job_id", *DETAILS)
    return rows.groupBy(*_KEYS).agg(*(F.max(F.when(F.col(d).isNotNull(), by_row)).alias(f"last_{d}") for d in DETAILS))


def merged_details(exported: DataFrame) -> DataFrame:
    """Rows of :func:`exported_details`, repeated ones merged, with their month and what each told.

    They are dealt out by customer and month, which is how :func:`versions` needs them.
    """
    placed = exported.withColumn("month", F.date_trunc("month", "ingested_at")).repartition("customer_id", "month")
    seen = placed.groupBy(*_KEYS, "month").agg(*(F.max(f"last_{d}").alias(f"last_{d}") for d in DETAILS))
    return seen.select("*", *(F.col(f"last_{d}")[d].alias(f"told_{d}") for d in DETAILS))


def with_versions(exported: DataFrame) -> DataFrame:
    """Rows of :func:`exported_details`, repeated ones merged, with the version that starts there or NULL."""
    return versions(merged_details(exported))


def versions(seen: DataFrame) -> DataFrame:
    """Rows of :func:`merged_details` with the version that starts there or NULL."""
    # One row per customer and month from here, so a customer's window stays short.
    earlier = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    ends = seen.groupBy("customer_id", "month").agg(
        *(F.max_by(f"told_{d}", F.when(F.col(f"told_{d}").isNotNull(), F.col("ingested_at"))).alias(f"end_{d}") for d in DETAILS)
    )
    before = ends.select(
        "customer_id", "month", (F.count("*").over(earlier) > 0).alias("known"),
        *(F.last(f"end_{d}", ignorenulls=True).over(earlier).alias(f"before_{d}") for d in DETAILS),
    )

    within = Window.partitionBy("customer_id", "month").orderBy("ingested_at")
    so_far = within.rowsBetween(Window.unboundedPreceding, 0)
    filled = seen.join(before, ["customer_id", "month"]).withColumns(
        {d: F.coalesce(F.last(f"told_{d}", ignorenulls=True).over(so_far), F.col(f"before_{d}")) for d in DETAILS}
    )
    first = F.row_number().over(within) == 1

    def differs(detail: str) -> Column:
        previous = F.when(first, F.col(f"before_{detail}")).otherwise(F.lag(detail).over(within))
        return ~F.col(detail).eqNullSafe(previous)

    starts = first & ~F.col("known")
    for detail in DETAILS:
        starts |= differs(detail)
    marked = filled.withColumn("starts", starts)

    changes = marked.where("starts").groupBy("customer_id", "month").agg(F.count("*").alias("changes"), F.min("ingested_at").alias("first_change"))
    by_month = Window.partitionBy("customer_id").orderBy("month")
    numbered = changes.select(
        "customer_id", "month", F.coalesce(F.sum("changes").over(earlier), F.lit(0)).alias("versions_before"),
        F.lead("first_change").over(by_month).alias("next_month"),
    )
    following = within.rowsBetween(1, Window.unboundedFollowing)
    started = F.when(F.col("starts"), F.col("ingested_at"))
    version = F.col("versions_before") + F.count(started).over(so_far)
    return marked.join(numbered, ["customer_id", "month"], "left").select(
        *_KEYS,
        *(f"last_{d}" for d in DETAILS),
        *DETAILS,
        F.when(F.col("starts"), version).cast("int").alias("version"),
        F.when(F.col("starts"), F.coalesce(F.first(started, ignorenulls=True).over(following), F.col("next_month"))).alias("valid_to"),
    )


def history(table: DataFrame) -> DataFrame:
    """One row per customer and version; the current version has no ``valid_to``."""
    return table.where("version is not null").withColumnRenamed("ingested_at", "valid_from").select(*HISTORY_COLUMNS)


def merge_export(table: KeyedTable, raw_jobs: DataFrame, merge_id: int) -> None:
    """Bring the stored history up to date with one export, early, late or repeated.

    Numbering reads the merged rows several times; they are kept meanwhile, so they are shuffled once.
    """
    kept = []

    def numbered(exported: DataFrame) -> DataFrame:
        kept.append(merged_details(exported).persist())
        return versions(kept[-1])

    try:
        table.merge(exported_details(raw_jobs), numbered, merge_id)
    finally:
        for rows in kept:
            rows.unpersist()


def details_on(table: DataFrame, facts: DataFrame, moment: str) -> DataFrame:
    """``facts`` (with ``customer_id``) and the details that were valid at each one's ``moment``; NULL before the first version."""
    known = history(table).select(F.col("customer_id").alias("of_customer"), *DETAILS, "valid_from", "valid_to")
    valid = (F.col("customer_id") == F.col("of_customer")) & (F.col(moment) >= F.col("valid_from"))
    valid &= F.col("valid_to").isNull() | (F.col(moment) < F.col("valid_to"))
    return facts.join(known, valid, "left").select(*facts.columns, *DETAILS)
