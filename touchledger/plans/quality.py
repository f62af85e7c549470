"""Data-quality reports over the raw exports and their mappings.

Each report is one aggregation per table.  Repeated-row counts group on every
column, so identical rows are combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.dates import month_start, parse_call_datetime, parse_form_datetime, parse_job_date, utc_date
from touchledger.functions.money import MEASURE, amount_is_malformed, zero_measure
from touchledger.functions.text import has_digit, phone_digits, strip
from touchledger.operators.lookups import FORM_SOURCE_COLUMNS
from touchledger.plans.cleaning import ADMINISTRATIVE
from touchledger.operators.stacking import stack

# Rows arriving more than this many days after the day they describe are late.
LATE_AFTER_DAYS = 7


def _rule_counts(raw: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """Violations per rule plus repeated rows, one row per rule, from one aggregation."""
    flags = {name: F.coalesce(cond, F.lit(False)).cast("int") for name, cond in rules.items()}
    grouped = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__n"))
    grouped = grouped.select("__n", *[flags[n].alias(n) for n in rules])
    totals = grouped.agg(
        F.sum("__n").alias("total_rows"),
        F.sum(F.col("__n") - 1).alias("repeated_row"),
        *[F.sum(F.col(n) * F.col("__n")).alias(n) for n in rules],
    )
    names = list(rules) + ["repeated_row"]
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return totals.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(names)}, {pairs}) as (rule, violations)"),
        "total_rows",
    ).select(
        "table_name",
        "rule",
        F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
    )


def validate_raw_inputs(raw_jobs: DataFrame, raw_calls: DataFrame, raw_forms: DataFrame) -> DataFrame:
    """How many rows of each raw table break each parsing or completeness rule."""
    bu = F.col("business_unit")
    jobs = _rule_counts(
        raw_jobs,
        "raw_jobs",
        {
            "null_date": F.col("completion_date").isNull(),
            "bad_date": F.col("completion_date").isNotNull() & parse_job_date("completion_date").isNull(),
            "bad_amount": amount_is_malformed("jobs_total_rev"),
            "null_phone": F.col("customer_phone_string").isNull(),
            "administrative": bu.isNull() | F.lower(bu).contains(ADMINISTRATIVE),
        },
    )
    calls = _rule_counts(
        raw_calls,
        "raw_calls",
        {
            "bad_datetime": parse_call_datetime("call_datetime").isNull(),
            "blank_phone": ~F.coalesce(has_digit("customer_phone"), F.lit(False)),
        },
    )
    forms = _rule_counts(
        raw_forms,
        "raw_forms",
        {
            "null_datetime": F.col("form_datetime").isNull(),
            "bad_datetime": F.col("form_datetime").isNotNull() & parse_form_datetime("form_datetime").isNull(),
        },
    )
    return stack([jobs, calls, forms])


def duplicate_job_report(raw_jobs: DataFrame) -> DataFrame:
    """Job ids exported more than once: exact re-sends against revisions."""
    content = F.struct(*[F.col(c) for c in raw_jobs.columns if c != "ingested_at"])
    g = raw_jobs.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(content).alias("versions"),
        F.countDistinct("jobs_total_rev").alias("revenue_values"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    g = g.where(F.col("rows") > 1)
    return g.select(
        "job_id",
        "rows",
        "versions",
        F.when(F.col("versions") == 1, "resent").otherwise("revised").alias("kind"),
        "revenue_values",
        "first_ingested_at",
        "last_ingested_at",
    )


def _event_days(raw_jobs: DataFrame, raw_calls: DataFrame, raw_forms: DataFrame) -> DataFrame:
    """Every raw row with a parseable event day: table, key, day, arrival and delay."""
    jobs = raw_jobs.select(
        F.lit("raw_jobs").alias("table_name"),
        F.col("job_id").cast("string").alias("record_key"),
        parse_job_date("completion_date").alias("event_day"),
        "ingested_at",
    )
    calls = raw_calls.select(
        F.lit("raw_calls").alias("table_name"),
        F.concat(strip("customer_phone"), F.lit(" "), F.col("call_datetime")).alias("record_key"),
        parse_call_datetime("call_datetime").cast("date").alias("event_day"),
        "ingested_at",
    )
    forms = raw_forms.select(
        F.lit("raw_forms").alias("table_name"),
        F.concat(strip("customer_phone"), F.lit(" "), F.col("form_datetime")).alias("record_key"),
        parse_form_datetime("form_datetime").cast("date").alias("event_day"),
        "ingested_at",
    )
    rows = stack([jobs, calls, forms]).where(F.col("event_day").isNotNull())
    return rows.withColumns(
        {
            "__arrival_day": utc_date("ingested_at"),
            "delay_days": F.datediff(utc_date("ingested_at"), F.col("event_day")).cast("int"),
        }
    )


def late_arrival_report(raw_jobs: DataFrame, raw_calls: DataFrame, raw_forms: DataFrame) -> DataFrame:
    """How late rows arrive after the day they describe, per table and event month."""
    rows = _event_days(raw_jobs, raw_calls, raw_forms).withColumn("event_month", month_start("event_day"))
    after_close = F.col("__arrival_day") >= F.add_months(F.col("event_month"), 2)
    return rows.groupBy("table_name", "event_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("delay_days") > LATE_AFTER_DAYS, 1)).alias("late_rows"),
        F.count(F.when(after_close, 1)).alias("after_close_rows"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
    )


def late_rows(raw_jobs: DataFrame, raw_calls: DataFrame, raw_forms: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Raw rows arriving more than ``days`` after their event day, with the delay."""
    rows = _event_days(raw_jobs, raw_calls, raw_forms).where(F.col("delay_days") > days)
    return rows.select("table_name", "record_key", "event_day", "ingested_at", "delay_days")


def mapping_coverage_report(
    raw_calls: DataFrame, raw_forms: DataFrame, call_mapping: DataFrame, form_mapping: DataFrame
) -> DataFrame:
    """Call and form keys the channel mappings miss, match once, or match more than once."""
    tn = phone_digits("tracking_phone")
    call_keys = raw_calls.groupBy(tn.alias("k_number"), F.col("tracking_source").alias("k_source")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    m = call_mapping.select(phone_digits("number_dialed").alias("m_number"), F.col("callrail_campaign").alias("m_source"))
    by_number = call_keys.join(m, call_keys.k_number == m.m_number)
    by_source = call_keys.join(
        m, (call_keys.k_source == m.m_source) & ~F.coalesce(call_keys.k_number == m.m_number, F.lit(False))
    )
    matched = (
        by_number.unionByName(by_source)
        .groupBy(F.col("k_number").alias("mk_number"), F.col("k_source").alias("mk_source"))
        .agg(F.count(F.lit(1)).alias("mapping_rows"))
    )
    calls = call_keys.join(
        matched,
        call_keys.k_number.eqNullSafe(matched.mk_number) & call_keys.k_source.eqNullSafe(matched.mk_source),
        "left",
    ).select(
        F.lit("call").alias("touch_type"),
        F.concat(call_keys.k_number, F.lit(" | "), F.coalesce(call_keys.k_source, F.lit(""))).alias("key"),
        "rows",
        F.coalesce("mapping_rows", F.lit(0)).alias("mapping_rows"),
    )
    form_keys = raw_forms.groupBy(F.lower("utm_source").alias("k_source")).agg(F.count(F.lit(1)).alias("rows"))
    fm = form_mapping.select(F.lower("source").alias("m_source")).groupBy("m_source").agg(
        F.count(F.lit(1)).alias("mapping_rows")
    )
    forms = form_keys.join(fm, form_keys.k_source == fm.m_source, "left").select(
        F.lit("form").alias("touch_type"),
        F.coalesce(form_keys.k_source, F.lit("")).alias("key"),
        "rows",
        F.coalesce("mapping_rows", F.lit(0)).alias("mapping_rows"),
    )
    both = stack([calls, forms]).groupBy("touch_type", "key").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.max("mapping_rows").cast("bigint").alias("mapping_rows")
    )
    status = F.when(F.col("mapping_rows") == 0, "unmapped").when(F.col("mapping_rows") == 1, "mapped").otherwise("ambiguous")
    return both.withColumn("status", status)


def unmapped_business_units(jobs_clean: DataFrame, business_units: DataFrame) -> DataFrame:
    """Business units on cleaned jobs that the business-unit table does not list."""
    known = business_units.select("business_unit").distinct()
    missing = jobs_clean.join(known, "business_unit", "left_anti")
    return missing.groupBy("business_unit").agg(
        F.countDistinct("job_id").alias("jobs"),
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("jobs_total_revenue"), zero_measure()).cast(MEASURE).alias("revenue"),
        F.min("completion_date").alias("first_date"),
        F.max("completion_date").alias("last_date"),
    )


def gclid_reuse_report(raw_calls: DataFrame, raw_forms: DataFrame) -> DataFrame:
    """Click ids seen on several distinct touches, a sign of shared devices or broken tagging."""
    calls = raw_calls.select(
        "gclid", F.lit("call").alias("touch_type"), phone_digits("customer_phone").alias("phone"), F.col("call_datetime").alias("dt")
    )
    forms = raw_forms.select(
        "gclid", F.lit("form").alias("touch_type"), phone_digits("customer_phone").alias("phone"), F.col("form_datetime").alias("dt")
    )
    t = stack([calls, forms]).where(F.col("gclid").isNotNull())
    g = t.groupBy("gclid").agg(
        F.countDistinct(F.struct("touch_type", "phone", "dt")).alias("touches"),
        F.countDistinct("phone").alias("phones"),
        F.max(F.col("touch_type") == "call").alias("has_call"),
        F.max(F.col("touch_type") == "form").alias("has_form"),
    )
    return g.where(F.col("touches") > 1)


def repeat_caller_report(calls_clean: DataFrame, jobs_clean: DataFrame) -> DataFrame:
    """Callers by cleaned phone: volume, span, paid share and whether they became customers."""
    g = calls_clean.groupBy("customer_phone").agg(
        F.count(F.lit(1)).alias("calls"),
        F.countDistinct("call_date").alias("distinct_days"),
        F.min("call_date").alias("first_call"),
        F.max("call_date").alias("last_call"),
        F.count(F.when(F.col("media") == "Paid Search", 1)).alias("paid_calls"),
    )
    job_phones = jobs_clean.select(phone_digits("customer_phone").alias("__p")).where(F.col("__p").isNotNull()).distinct()
    j = g.join(job_phones, g["customer_phone"] == job_phones["__p"], "left")
    return j.select(
        "customer_phone", "calls", "distinct_days", "first_call", "last_call", "paid_calls",
        F.col("__p").isNotNull().alias("has_job"),
    )


__all__ = [
    "FORM_SOURCE_COLUMNS",
    "duplicate_job_report",
    "gclid_reuse_report",
    "late_arrival_report",
    "late_rows",
    "mapping_coverage_report",
    "repeat_caller_report",
    "unmapped_business_units",
    "validate_raw_inputs",
]
