"""Native column expressions for cleaning free text.

Every helper returns a ``Column`` built from JVM-side Spark functions, so the
work stays inside whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchledger.functions._col import as_col

# Leading or trailing whitespace of any kind (tabs, newlines, Unicode spaces).
_EDGE_WHITESPACE = r"(?U)^\s+|\s+\z"

# Characters after which a new word starts when names are title-cased:
# whitespace plus  [ ] ( ) { } / | \ < > ! ? @ " ^ # $ & ~ _ , . : ; * % + -
# The apostrophe is deliberately absent, so O'NEIL becomes O'neil.
_BREAKS = r"\s\[\](){}/|\\<>!?@" + '"' + r"^#$&~_,.:;*%+\-"
# One word piece: a run of other characters ending in one break character,
# or the final run with no break after it.  Every character falls in exactly
# one piece, so joining the pieces gives the text back.
_WORD_PIECE = f"[^{_BREAKS}]*[{_BREAKS}]|[^{_BREAKS}]+"

# Everything that is not a digit or a comma, removed from phone numbers.
_NOT_PHONE_CHARS = r"[^0-9,]"


def strip(col) -> Column:
    """Remove all leading and trailing whitespace, not just ASCII spaces."""
    return F.regexp_replace(as_col(col), _EDGE_WHITESPACE, "")


def extract(col, pattern: str, group: int = 1) -> Column:
    """First match of ``pattern``'s capture group; NULL when nothing matches.

    Spark's ``regexp_extract`` returns an empty string on a miss, which would
    hide the difference between "no match" and "matched an empty capture".
    """
    c = as_col(col)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def _title_case_by_pieces(c: Column) -> Column:
    pieces = F.regexp_extract_all(c, F.lit(_WORD_PIECE), F.lit(0))
    return F.array_join(
        F.transform(
            pieces,
            lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))),
        ),
        "",
    )


# Marker put after every break character so that Spark's ``initcap``, which
# only starts words after a space, starts one there too.
_MARK = "\u0001"


def title_case(col) -> Column:
    """Capitalise each word and lower-case the rest of it.

    A word starts after whitespace or punctuation other than an apostrophe,
    so ``mary-JANE o'neil`` becomes ``Mary-Jane O'neil``.

    The common path stays in generated code: a marker and a space go after
    every break character, ``initcap`` capitalises, and the markers are
    removed.  Text that already holds the marker character takes the exact
    word-by-word path instead.
    """
    c = as_col(col)
    marked = F.regexp_replace(c, f"([{_BREAKS}])", "$1" + _MARK + " ")
    fast = F.regexp_replace(F.initcap(marked), _MARK + " ", "")
    return F.when(c.contains(_MARK), _title_case_by_pieces(c)).otherwise(fast)


def phone_digits(col) -> Column:
    """Keep only digits and commas; text with neither becomes ''."""
    return F.regexp_replace(as_col(col), _NOT_PHONE_CHARS, "")


def has_digit(col) -> Column:
    """True when the text holds at least one digit (NULL stays NULL)."""
    return as_col(col).rlike("[0-9]")


def reorder_last_first(col) -> Column:
    """Turn ``Last, First`` into ``First Last``; text after a second comma is dropped."""
    c = as_col(col)
    parts = F.split(c, ",")
    return F.when(
        c.contains(","),
        F.concat(strip(F.get(parts, 1)), F.lit(" "), strip(F.get(parts, 0))),
    ).otherwise(c)


def split_list(col) -> Column:
    """Split a comma-separated contact list into trimmed entries (NULL stays NULL).

    Empty entries are kept, so ``'555,'`` gives ``['555', '']``.
    """
    return F.transform(F.split(as_col(col), ","), strip)
