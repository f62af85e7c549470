"""Row filters used by the cleaning and reporting jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.dates import month_cutoff

PAID_SEARCH = "Paid Search"


def exclude_keyword(df: DataFrame, columns: Sequence[str], word: str) -> DataFrame:
    """Drop rows where any column, lower-cased, contains ``word`` **or is NULL**."""
    cond = None
    for c in columns:
        keep = F.col(c).isNotNull() & ~F.lower(F.col(c)).contains(word.lower())
        cond = keep if cond is None else cond & keep
    return df.where(cond)


def filter_media(df: DataFrame, media: str = PAID_SEARCH, column: str = "media") -> DataFrame:
    """Keep one media type, exact case and spacing."""
    return df.where(F.col(column) == F.lit(media))


def filter_account_since(
    df: DataFrame, account: str, since: str, account_col: str = "account_name", day_col: str = "day"
) -> DataFrame:
    """Keep one ad account (exact text) from ``since`` on, inclusive."""
    return df.where((F.col(account_col) == F.lit(account)) & (F.col(day_col) >= F.lit(since).cast("date")))


def filter_closed_months(df: DataFrame, column: str, as_of=None) -> DataFrame:
    """Keep rows dated before the first day of ``as_of``'s month (today by default)."""
    return df.where(F.col(column) < month_cutoff(as_of))


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is worked out once per row, however many filters use it.

    A filter on a costly column is otherwise applied before the column is made,
    and repeats its whole expression each time the filter names it.  Filters
    stay behind an exploded array, here of one element.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))
