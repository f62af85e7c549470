"""Requests found again in spite of typing slips, on households made up for the test."""

from __future__ import annotations

import random
from datetime import date

from pyspark.sql import functions as F

from touchledger.plans import jobs_history
from touchledger.plans.fuzzy_contacts import fuzzy_contact_matching, match_customers
from touchledger.sources import Sources

DONE = date(2024, 3, 20)
JOBS = "job_id long, customer_id long, completion_date date, customer_name string, customer_phone string, customer_email string, customer_address string, customer_zip string"
REQUESTS = "request_id long, touch_type string, request_date date, customer_name string, customer_phone string, customer_email string, service_address string, service_zip string"


def _slip(text, rnd):
    """One letter left out, doubled or swapped with its neighbour."""
    at = rnd.randrange(len(text) - 1)
    return rnd.choice([text[:at] + text[at + 1 :], text[:at] + text[at] + text[at:], text[:at] + text[at + 1] + text[at] + text[at + 2 :]])


def test_households_are_found_in_spite_of_slips(spark):
    rnd = random.Random(8)
    word = lambda: "".join(rnd.choice("bdklmnrst") + rnd.choice("aeiou") for _ in range(rnd.randint(3, 4)))
    lasts, streets = [word() for _ in range(150)], [word() for _ in range(40)]
    jobs, requests, strangers = [], [], []
    for i in range(500):
        first, last, street, house, code = word(), rnd.choice(lasts), rnd.choice(streets), rnd.randint(1, 9999), f"{rnd.randint(10000, 10030)}"
        jobs.append((i, i, DONE, f"{first} {last}".title(), "5550100001", None, f"{house} {street} Ave", code))
        name = rnd.choice([f"{_slip(first, rnd)} {last}", f"{_slip(last, rnd)}, {first}".upper(), f"{first} {last}"])
        address = f"{house} {_slip(street, rnd)} ave" + rnd.choice(["", ", Unit 4", " (dog in yard)", "."])
        requests.append((i, "call", DONE, name, "5550100002", None, address, rnd.choice([code, f"{code}-1234", None])))
        # Somebody else next door, and a namesake in another street.
        strangers += [(1000 + i, "form", DONE, f"{word()} {word()}", None, None, f"{house + 1} {street} Ave", code)]
        strangers += [(2000 + i, "form", DONE, f"{first} {last}", None, None, f"{rnd.randint(1, 9999)} {word()} Ave", code)]
    found = {r.request_id: r.customer_id for r in match_customers(spark.createDataFrame(requests + strangers, REQUESTS), spark.createDataFrame(jobs, JOBS)).collect()}
    right = sum(found.get(i) == i for i in range(500))
    assert right / 500 >= 0.95  # recall
    assert right / len(found) >= 0.97  # precision


def test_only_jobs_soon_after_and_without_a_common_contact_are_linked(spark):
    job = lambda i, day, phone="5550100001": (i, 1, day, "Ann Bell", phone, "ann@x.test", "1 Elm St", "12345")
    jobs = [job(1, DONE), job(2, date(2024, 5, 1)), job(3, DONE, "15550100002"), job(4, date(2024, 3, 1))]
    requests = [
        (1, "call", date(2024, 3, 10), "BELL, An", "555-010-0002", None, "1 Elm St.", "12345"),
        (2, "form", date(2024, 3, 10), "Ann Bell", None, " Ann@x.test", "1 Elm St", "12345"),
        (3, "form", date(2024, 3, 10), None, None, None, "1 Elm St", "12345"),
        (4, "form", date(2024, 3, 10), "Ann Bell", None, None, None, None),
    ]
    links = fuzzy_contact_matching(spark.createDataFrame(requests, REQUESTS), spark.createDataFrame(jobs, JOBS))
    assert [(r.request_id, r.job_id) for r in links.collect()] == [(1, 1)]


def test_requests_with_a_known_phone_lead_to_its_customer(spark, data_root):
    s = Sources(spark, f"{data_root}/sf0.01")
    jobs = jobs_history.current_jobs(s.read("raw_jobs"), s.read("business_units"))
    requests = s.read("service_requests")
    digits = lambda c: F.substring(F.regexp_replace(c, "[^0-9]", ""), -10, 10)
    owners = jobs.where(F.length("customer_phone") >= 10).groupBy(digits("customer_phone").alias("phone")).agg(F.collect_set("customer_id").alias("owners"))
    known = requests.where("service_address is not null and customer_name is not null").withColumn("phone", digits("customer_phone")).join(owners, "phone")
    checked = known.join(match_customers(requests, jobs), "request_id", "left")
    total, right = checked.agg(F.count("*"), F.count_if(F.array_contains("owners", F.col("customer_id")))).first()
    assert total > 50 and right / total >= 0.9
