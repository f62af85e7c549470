"""Costly inputs of models and reports are worked out once, however often their rows are needed."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from touchledger.operators.filters import with_column_once
from touchledger.plans import channel_models, job_value, lead_scoring
from touchledger.sources.sinks import replace_table

DAY, SINCE = date(2024, 1, 1), "2024-02-01"


@pytest.fixture()
def counted(spark):
    """A function that marks a column's values as they are worked out, and the counter of them."""
    seen = spark.sparkContext.accumulator(0)

    def mark(value):
        seen.add(1)
        return value

    return F.udf(mark, "long"), seen


def test_lead_model_reads_its_examples_once(spark, counted):
    mark, seen = counted
    rows = spark.range(60).select(
        F.date_add(F.lit(DAY), F.col("id").cast("int")).alias("call_date"), F.lit("10:00:00").alias("call_time"), F.lit("1").alias("customer_phone"),
        F.lit("2").alias("tracking_number"), (mark("id") % 2).cast("int").alias("label"), *(F.col("id").alias(c) for c in lead_scoring.HISTORY),
        (F.col("id") % 3).cast("int").alias("weekend"),
    )
    assert lead_scoring.score_leads(rows, SINCE).count() == 29
    assert seen.value == 60


def test_job_value_model_reads_its_examples_once(spark, counted):
    mark, seen = counted
    rows = spark.range(60).select(
        F.col("id").alias("job_id"), F.date_add(F.lit(DAY), F.col("id").cast("int")).alias("completion_date"), F.lit("U").alias("business_unit"),
        mark("id").cast("double").alias("revenue"), *((F.col("id") % 3).cast("string").alias(c) for c in ("unit", "customer", "visit")),
        *(F.col("id").cast("double").alias(c) for c in ("hours", "parts", "age", "no_hours", "no_parts", "no_age", "touches")),
    )
    assert job_value.predict_values(rows, SINCE).count() == 29
    assert seen.value == 60


def test_paths_read_the_touches_once(spark, counted):
    mark, seen = counted
    touches = spark.createDataFrame([(1, 1, 2, "A"), (1, 2, 2, "B"), (2, 1, 1, None)], "job_id long, n long, touches long, touch_placement string")
    touches = touches.withColumn("position", mark("n"))
    jobs = spark.createDataFrame([("9", "j@x.example", DAY)], "customer_phone string, customer_email string, completion_date date")
    touch = "media string, customer_phone string, customer_email string, utm_term string, gclid string, placement string"
    lone = ("Paid Search", "5", None, None, None, "C", "10:00:00", DAY - timedelta(3))
    calls = spark.createDataFrame([lone], f"{touch}, call_time string, call_date date")
    forms = spark.createDataFrame([lone], f"{touch}, time string, date date")
    found = {tuple(r) for r in channel_models.path_transitions(touches, jobs, calls, forms).collect()}
    start, booked, nothing = channel_models.START, channel_models.CONVERSION, channel_models.NULL
    assert found == {(start, "A", 1), ("A", "B", 1), ("B", booked, 1), (start, "(none)", 1), ("(none)", booked, 1), (start, "C", 2), ("C", nothing, 2)}
    assert seen.value == 3


def test_sorted_tables_work_out_their_rows_once(spark, counted, tmp_path):
    mark, seen = counted
    replace_table(spark.range(60).select(mark(59 - F.col("id")).alias("n")), f"{tmp_path}/sorted", sort_by=["n"])
    assert seen.value == 60
    assert [r.n for r in spark.read.parquet(f"{tmp_path}/sorted").orderBy(F.input_file_name(), F.monotonically_increasing_id()).collect()] == list(range(60))


def test_filters_do_not_repeat_a_column(spark, counted):
    mark, seen = counted
    rows = with_column_once(spark.range(60), "n", mark(F.when(F.col("id") > 9, F.col("id"))))
    assert rows.where("n is not null").where("n < 40").select((F.col("n") + 1).alias("m")).count() == 30
    assert rows.where("n is null").count() == 10
    assert seen.value == 120
