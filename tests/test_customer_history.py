"""Customer histories merged batch by batch against a replay of all rows, on customers made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from touchledger.plans.customer_history import HISTORY_COLUMNS, details_on, exported_details, history, merge_export, with_versions
from touchledger.sources.keyed import KeyedTable
from touchledger.sources.schemas import SCHEMAS

START = datetime(2024, 1, 5, tzinfo=timezone.utc)
PHONES = [None, "(555) 010-0001", "555.010.0002", "5550100001, 5550100002", "-"]
EMAILS = [None, "A@x.test", " a@X.test\t", "b@x.test", ""]


def _rows(count, seed):
    rnd = random.Random(seed)
    rows = []
    for _ in range(count):
        row = {
            "customer_id": rnd.choice([1, 1, 1, 2, 3, 4]),
            "job_id": rnd.randint(1, 5),
            "customer_phone_string": rnd.choice(PHONES),
            "customer_email_string": rnd.choice(EMAILS),
            "customer_address": rnd.choice([None, "1 Elm ", "1 Elm"]),
            "customer_zip": rnd.choice([None, "12345-6789", " 12345", "54321"]),
            "ingested_at": START + timedelta(days=rnd.randint(0, 120)),
        }
        rows.append(tuple(row.get(f.name) for f in SCHEMAS["raw_jobs"]))
    return rows


def _expected(rows):
    names = [f.name for f in SCHEMAS["raw_jobs"]]
    clean = set()
    for r in (dict(zip(names, row, strict=True)) for row in rows):
        phone = r["customer_phone_string"] and "".join(c for c in r["customer_phone_string"] if c in "0123456789,")
        email = r["customer_email_string"] and r["customer_email_string"].strip().lower()
        address = r["customer_address"] and r["customer_address"].strip()
        code = r["customer_zip"] and r["customer_zip"].strip()[:5]
        clean.add((r["customer_id"], r["ingested_at"], r["job_id"], *(v or None for v in (phone, email, address, code))))
    out = []
    for customer in {r[0] for r in clean}:
        own = sorted((r[1:] for r in clean if r[0] == customer), key=lambda r: (r[0], r[1], *((v is not None, v or "") for v in r[2:])))
        now, versions = (None,) * 4, []
        for at in sorted({r[0] for r in own}):
            for r in own:
                if r[0] == at:
                    now = tuple(new if new is not None else old for new, old in zip(r[2:], now, strict=True))
            if not versions or versions[-1][0] != now:
                versions.append((now, at))
        ends = [at for _, at in versions[1:]] + [None]
        out += [(customer, i, *details, at, end) for i, ((details, at), end) in enumerate(zip(versions, ends, strict=True), 1)]
    return sorted(out)


def _found(table):
    seconds = [F.unix_timestamp(c).alias(c) if c.startswith("valid") else c for c in HISTORY_COLUMNS]
    utc = lambda s: s and datetime.fromtimestamp(s, timezone.utc)
    return sorted((*r[:-2], utc(r[-2]), utc(r[-1])) for r in history(table).select(*seconds).collect())


def test_each_batch_leaves_what_a_full_rebuild_gives(spark, scratch_dir):
    rows = _rows(160, 1)
    rows.sort(key=lambda r: r[-1])
    late = [rows.pop(5), rows.pop(40)]
    batches = [rows[:60], rows[50:110], rows[110:] + late, rows[:20]]  # overlapping, late and repeated rows
    table = KeyedTable(spark, f"{scratch_dir}/customers", ["customer_id"], 3)
    applied = []
    for number, batch in enumerate(batches):
        applied += batch
        for _ in range(2):  # the second time is a replay
            merge_export(table, spark.createDataFrame(batch, SCHEMAS["raw_jobs"]), number)
        assert _found(table.read()) == _expected(applied)


def test_details_valid_at_a_moment(spark):
    raw = spark.createDataFrame(_rows(80, 2), SCHEMAS["raw_jobs"])
    table = with_versions(exported_details(raw)).persist()
    facts = spark.createDataFrame([(c, START + timedelta(days=d)) for c in (1, 9) for d in range(-1, 130, 10)], "customer_id long, at timestamp")
    found = details_on(table, facts, "at").withColumn("second", F.unix_timestamp("at")).collect()
    assert len(found) == facts.count()
    versions = [r for r in _found(table) if r[0] == 1]
    for r in found:
        valid = [v for v in versions if r.customer_id == 1 and v[6].timestamp() <= r.second and (v[7] is None or r.second < v[7].timestamp())]
        assert (r.phone, r.email, r.address, r.zip) == (valid[0][2:6] if valid else (None,) * 4)


def test_a_merge_that_stopped_is_finished_when_run_again(spark, scratch_dir, monkeypatch):
    table = KeyedTable(spark, f"{scratch_dir}/totals", ["k"], 2)
    newest = lambda rows: rows.groupBy("k").agg(F.max("v").alias("v"))
    rows = lambda *pairs: spark.createDataFrame(pairs, "k long, v long")
    table.merge(rows((1, 1), (2, 2)), newest, 0)

    # Stopped before the new rows were complete: the table is as it was.
    with pytest.raises(Exception, match="stopped"):
        table.merge(rows((1, 5)), lambda r: newest(r).withColumn("v", F.raise_error(F.lit("stopped")).cast("long")), 1)
    assert sorted(map(tuple, table.read().collect())) == [(1, 1), (2, 2)]

    # Stopped while moving them in: the second run doesn't need what the table held.
    table._stage(rows((1, 5), (2, 1), (3, 3)), newest, 1)
    table.merge(rows(), lambda r: pytest.fail("merged anew"), 1)
    assert sorted(map(tuple, table.read().collect())) == [(1, 5), (2, 2), (3, 3)]


def test_a_merge_reads_the_export_once(spark, scratch_dir):
    seen = spark.sparkContext.accumulator(0)

    def mark(text):
        seen.add(1)
        return text

    day = datetime(2024, 1, 5, tzinfo=timezone.utc)
    names = ("customer_phone_string", "customer_email_string", "customer_address", "customer_zip")
    raw = spark.createDataFrame([(i, i, day) for i in range(3)], "customer_id long, job_id long, ingested_at timestamp")
    raw = raw.withColumns({n: F.udf(mark)(F.col("job_id").cast("string")) if n == names[0] else F.lit("x") for n in names})
    table = KeyedTable(spark, f"{scratch_dir}/customers", ["customer_id"], 2)
    merge_export(table, raw, 0)
    assert history(table.read()).count() == seen.value == 3
