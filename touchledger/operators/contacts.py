"""Matching on lists of contact tokens (several phones or emails per row).

Two rows match when any phone entry of one equals any phone entry of the
other, or any email entry equals any email entry.  Comparing the lists pair
by pair would need every job next to every touch.  Instead each row is
exploded to its distinct ``(kind, token)`` entries, phones and emails kept
apart by ``kind``, and the sides are equi-joined on the token with the
bucketed lookback join, so only rows sharing a token ever meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.text import split_list

PHONE = "phone"
EMAIL = "email"


def merge_phones(caller, customer) -> Column:
    """Caller and customer phone joined by a comma.

    A NULL customer phone gives the caller phone alone; a NULL caller phone
    gives NULL, discarding the customer phone.
    """
    a = F.col(caller) if isinstance(caller, str) else caller
    b = F.col(customer) if isinstance(customer, str) else customer
    return F.coalesce(F.concat(a, F.lit(","), b), a)


def contact_tokens(phone_list: Column, email_list: Column, drop_email_prefix: str | None = None) -> Column:
    """Distinct ``struct(kind, token)`` entries of one row's phone and email lists.

    A NULL list counts as empty.  ``drop_email_prefix`` leaves out email
    entries starting with that text (exact case).
    """
    phones = F.array_distinct(F.coalesce(phone_list, F.array().cast("array<string>")))
    emails = F.array_distinct(F.coalesce(email_list, F.array().cast("array<string>")))
    if drop_email_prefix is not None:
        emails = F.filter(emails, lambda e: ~e.startswith(drop_email_prefix))
    as_entries = lambda arr, kind: F.transform(arr, lambda t: F.struct(F.lit(kind).alias("kind"), t.alias("token")))
    return F.concat(as_entries(phones, PHONE), as_entries(emails, EMAIL))


def explode_tokens(df: DataFrame, tokens: Column, kind_col: str, token_col: str) -> DataFrame:
    """One row per entry of ``tokens``; a row with no entries disappears."""
    e = df.select("*", F.explode(tokens).alias("__entry"))
    return e.select(
        *[c for c in df.columns], F.col("__entry.kind").alias(kind_col), F.col("__entry.token").alias(token_col)
    )
