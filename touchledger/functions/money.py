"""Money and measure expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from touchledger.functions._col import as_col

# Exact measure type used for every money and count measure in outputs.
MEASURE = DecimalType(38, 9)


def parse_amount(col) -> Column:
    """Remove every ``$`` and ``,`` and read an exact decimal; sign kept.

    NULL text stays NULL.  Text that is still not a number (``TBD``,
    ``($45.00)``) also yields NULL here; :func:`amount_is_malformed` tells the
    two apart so cleaning can quarantine the malformed rows.
    """
    return F.regexp_replace(as_col(col), r"[$,]", "").try_cast(MEASURE)


def amount_is_malformed(col) -> Column:
    """True when the text is present but does not read as an amount."""
    c = as_col(col)
    return c.isNotNull() & parse_amount(c).isNull()


def measure(col) -> Column:
    """Cast to the exact measure type."""
    return as_col(col).cast(MEASURE)


def zero_measure() -> Column:
    return F.lit(0).cast(MEASURE)


def booked_flag(col) -> Column:
    """1 when revenue is above 0, else 0 (also for NULL)."""
    return F.when(as_col(col) > 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
