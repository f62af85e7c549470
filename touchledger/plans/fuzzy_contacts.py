"""Service requests linked to jobs by nearly equal names and addresses.

Often one member of a household asks for the visit and another is on the
invoice, so phones and emails don't meet.  Names and addresses do, but for
typing slips.  Requests and customers are compared only where they agree in
one of a few keys, such as house number and zip code, or the sound of the name
and the zip code; a slip rarely breaks all of them.  Each distinct spelling is
compared once, however many requests or jobs carry it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.dates import collapse_spaces
from touchledger.functions.text import phone_digits, reorder_last_first, strip
from touchledger.operators.lookback import lookback_join
from touchledger.plans.roas import DEFAULT_DAYS

_SPELLING = ("person", "house", "street", "zip5")


def person(name: str) -> Column:
    """``Last, First`` or ``First Last`` in any case as ``first last``."""
    return collapse_spaces(F.lower(strip(reorder_last_first(name))))


def place(address: str) -> Column:
    """The address in lower case without its unit, notes in parentheses and full stops."""
    return strip(collapse_spaces(F.regexp_replace(F.lower(address), r"\([^)]*\)?|,.*|\.", " ")))


def _spelled(rows: DataFrame, name: str, address: str, code: str) -> DataFrame:
    """``rows`` with the normalised spelling of name and address; rows without either are dropped."""
    whole = place(address)
    spelled = rows.withColumns({
        "person": person(name),
        "house": F.regexp_extract(whole, "^([0-9]*)", 1),
        "street": strip(F.regexp_replace(whole, "^[0-9]+", "")),
        "zip5": F.coalesce(F.substring(strip(code), 1, 5), F.lit("")),
    })
    return spelled.where("person != '' and street != ''")


def _keyed(spellings: DataFrame) -> DataFrame:
    """Distinct spellings, each once for every key that it may be found by."""
    words = F.split("person", " ")
    sound = F.concat_ws("/", F.soundex(F.get(words, 0)), F.soundex(F.element_at(words, -1)))
    has = lambda *columns: F.concat_ws("", *columns) != ""
    keys = F.array(
        F.when(has("house") & has("zip5"), F.concat_ws("|", F.lit("place"), "house", "zip5")),
        F.when(has("zip5"), F.concat_ws("|", F.lit("name"), sound, "zip5")),
        F.when(has("house"), F.concat_ws("|", F.lit("door"), sound, "house")),
        F.when(has("house"), F.concat_ws("|", F.lit("street"), "house", F.soundex(F.regexp_extract("street", r"^(\S+)", 1)))),
    )
    return spellings.select(*_SPELLING).distinct().select(*_SPELLING, F.explode(F.array_compact(keys)).alias("key"))


def _likeness(a: Column, b: Column) -> Column:
    """1 for equal texts, 0 for texts without a letter in common."""
    return 1 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b), F.lit(1))


def similar_spellings(requests: DataFrame, customers: DataFrame, least: float = 0.7, least_mean: float = 0.8) -> DataFrame:
    """Pairs of spellings (``r_*`` and ``c_*``) whose names and addresses are both nearly equal.

    Each must be alike by ``least``, and both together by ``least_mean``.
    """
    r, c = (_keyed(side).select(*(F.col(x).alias(f"{p}_{x}") for x in _SPELLING), "key") for p, side in (("r", requests), ("c", customers)))
    pairs = r.join(c, "key").drop("key").distinct()
    whole = lambda p: F.concat_ws(" ", f"{p}_house", f"{p}_street")
    scored = pairs.withColumns({
        "name_likeness": _likeness(F.col("r_person"), F.col("c_person")),
        "address_likeness": _likeness(whole("r"), whole("c")),
    })
    both = F.col("name_likeness") + F.col("address_likeness")
    return scored.where((F.col("name_likeness") >= least) & (F.col("address_likeness") >= least) & (both >= 2 * least_mean))


def _contacts(phone: str, email: str) -> Column:
    """All phones (last ten digits) and emails of a row."""
    phones = F.transform(F.split(phone_digits(phone), ","), lambda p: F.substring(p, -10, 10))
    emails = F.transform(F.split(F.lower(email), ","), strip)
    return F.array_remove(F.concat(F.coalesce(phones, F.array()), F.coalesce(emails, F.array())), "")


def match_customers(requests: DataFrame, current_jobs: DataFrame) -> DataFrame:
    """``request_id, customer_id`` with the two likenesses: the customer most like each request, ties to the smaller id."""
    asked = _spelled(requests, "customer_name", "service_address", "service_zip")
    served = _spelled(current_jobs.where("customer_id is not null"), "customer_name", "customer_address", "customer_zip").select("customer_id", *_SPELLING).distinct()
    pairs = similar_spellings(asked, served)
    found = asked.join(pairs, [asked[x] == pairs[f"r_{x}"] for x in _SPELLING]).select(
        "request_id", *(f"c_{x}" for x in _SPELLING), "name_likeness", "address_likeness"
    )
    found = found.join(served, [found[f"c_{x}"] == served[x] for x in _SPELLING])
    rank = F.struct(F.col("name_likeness") + F.col("address_likeness"), -F.col("customer_id"))
    best = F.max_by(F.struct("customer_id", "name_likeness", "address_likeness"), rank).alias("best")
    return found.groupBy("request_id").agg(best).select("request_id", "best.*")


def fuzzy_contact_matching(requests: DataFrame, current_jobs: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Requests and the jobs done for the same household within ``days``, where no phone or email agrees.

    ``current_jobs`` has one row per job.
    """
    customers = match_customers(requests, current_jobs).withColumnRenamed("customer_id", "of_customer")
    asked = requests.select("request_id", "touch_type", "request_date", _contacts("customer_phone", "customer_email").alias("asked_by")).join(customers, "request_id")
    done = current_jobs.select("job_id", "customer_id", "completion_date", _contacts("customer_phone", "customer_email").alias("known_by"))
    links = lookback_join(done, asked, [("customer_id", "of_customer")], "completion_date", "request_date", days)
    return links.where(~F.arrays_overlap("asked_by", "known_by")).select(
        "request_id", "touch_type", "request_date", "job_id", "completion_date", "customer_id", "name_likeness", "address_likeness"
    )
