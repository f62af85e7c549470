"""Date and time parsing for the raw exports, independent of the session time zone.

Raw exports carry wall-clock text with no zone.  Parsing them through Spark's
zoned ``TIMESTAMP`` would let the session time zone shift clock times that fall
in a daylight-saving gap, so the datetime parsers below capture the fields with
a regular expression and build a ``TIMESTAMP_NTZ`` with ``try_make_timestamp_ntz``,
which returns NULL for impossible values (Feb 30, hour 25) instead of failing
the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchledger.functions._col import as_col
from touchledger.functions.text import strip

# Job completion dates: M/D/YYYY, one or two digit month and day.
JOB_DATE_FORMAT = "M/d/yyyy"

# Call datetimes: YYYY-MM-DD HH:MM:SS (24-hour clock).
_CALL_DATETIME = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"

# Form datetimes: M/D/YY h:MM AM|PM (12-hour clock, two-digit year).
_FORM_DATETIME = r"^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{1,2}) ([AaPp][Mm])$"

# Two-digit years from this value up to 99 belong to the 1900s, the rest to the 2000s.
TWO_DIGIT_YEAR_PIVOT = 69


def parse_job_date(col) -> Column:
    """Trimmed ``M/D/YYYY`` text as a DATE; NULL when it is not a real date."""
    return F.try_to_date(strip(col), JOB_DATE_FORMAT)


def _part(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).try_cast("int")


def parse_call_datetime(col) -> Column:
    """Trimmed ``YYYY-MM-DD HH:MM:SS`` text as a TIMESTAMP_NTZ; NULL if malformed.

    The shape is checked with a pattern (so ``2024-06-01T09:15:00`` is
    rejected) and the value by ``try_cast`` to ``timestamp_ntz``, which
    yields NULL for impossible dates and clock times.
    """
    text = strip(col)
    return F.when(text.rlike(_CALL_DATETIME), text.try_cast("timestamp_ntz"))


def collapse_spaces(col) -> Column:
    """Collapse runs of whitespace to one space and trim the ends."""
    return strip(F.regexp_replace(as_col(col), r"\s+", " "))


def parse_form_datetime(col) -> Column:
    """``M/D/YY h:MM AM|PM`` (whitespace runs collapsed) as a TIMESTAMP_NTZ.

    Years 69-99 map to 19xx and 00-68 to 20xx; hours must be 1-12.
    """
    text = collapse_spaces(col)
    ok = text.rlike(_FORM_DATETIME)
    yy = _part(text, _FORM_DATETIME, 3)
    year = F.when(yy >= TWO_DIGIT_YEAR_PIVOT, yy + 1900).otherwise(yy + 2000)
    hour12 = _part(text, _FORM_DATETIME, 4)
    pm = F.upper(F.regexp_extract(text, _FORM_DATETIME, 6)) == "PM"
    hour24 = (hour12 % 12) + F.when(pm, 12).otherwise(0)
    valid_hour = (hour12 >= 1) & (hour12 <= 12)
    ts = F.try_make_timestamp_ntz(
        year,
        _part(text, _FORM_DATETIME, 1),
        _part(text, _FORM_DATETIME, 2),
        hour24,
        _part(text, _FORM_DATETIME, 5),
        F.lit(0),
    )
    return F.when(ok & valid_hour & (_part(text, _FORM_DATETIME, 5) < 60), ts)


def clock_text(ts: Column) -> Column:
    """Clock time of a TIMESTAMP_NTZ as ``HH:MM:SS`` text, exactly as written."""
    return F.substring(ts.cast("string"), 12, 8)


def month_start(col) -> Column:
    """First day of the month of a date, as a DATE (``date_trunc`` gives a timestamp)."""
    return F.trunc(as_col(col), "month")


def month_cutoff(as_of=None) -> Column:
    """First day of the month of ``as_of`` (today when omitted): rows before it are closed."""
    day = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return F.trunc(day, "month")


def utc_date(ts) -> Column:
    """UTC calendar date of an instant, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(as_col(ts)) / F.lit(86400)).cast("int"))


def epoch_day(col) -> Column:
    """Days since 1970-01-01 of a DATE, as an int."""
    return F.unix_date(as_col(col))
