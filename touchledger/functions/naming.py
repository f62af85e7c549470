"""Decoders for the campaign and conversion naming conventions.

Campaign names look like ``[PPC] Plumbing - Brand - North``: a bracketed
channel tag, then campaign, tactic and geography separated by hyphens.
Conversion names look like ``[Web] Form - Contact``.  The decoders are plain
regular-expression column expressions, so decoding runs in the JVM on every
row without a lookup table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchledger.functions._col import as_col
from touchledger.functions.text import extract, strip

# Text between the first "]" and the next hyphen.
_CAMPAIGN = r"\](.*?)-"
# Text between the first hyphen and the next one.
_MIDDLE = r"-(.*?)-"
# Separator before the geography: space, hyphen, space.
_GEO_SEPARATOR = " - "
# Text from the first "[" to the last "]".
_CONVERSION_SOURCE = r"\[(.*)\]"
# Conversion names split at every "]" or hyphen.
_CONVERSION_PIECES = r"[\]\-]"

# Conversion action names that all count as phone calls.
CALL_CONVERSION_NAMES = (
    "First Time Call",
    "Call",
    "Repeat Call",
    "Call Extension Completed Job Conversions",
)
CALLS_LABEL = "Calls"

# Marker of conversions that are store or location visits (exact case).
LOCATION_VISITS_MARKER = "Location Visits"


def campaign_of(name) -> Column:
    """Campaign: trimmed text after the first ``]`` up to the next hyphen, else NULL."""
    return strip(extract(name, _CAMPAIGN))


def middle_segment(name) -> Column:
    """Trimmed text between the first two hyphens, else NULL.

    This is the tactic of a campaign name and the service of a business unit
    such as ``PLB - Plumbing Service - North``.
    """
    return strip(extract(name, _MIDDLE))


def tactic_of(name) -> Column:
    return middle_segment(name)


def geography_of(name) -> Column:
    """Last piece after splitting on space-hyphen-space, trimmed (the whole name if none)."""
    return strip(F.try_element_at(F.split(as_col(name), _GEO_SEPARATOR), F.lit(-1)))


def conversion_source_of(name) -> Column:
    """Untrimmed text from after the first ``[`` to the last ``]``, else NULL."""
    return extract(name, _CONVERSION_SOURCE)


def conversion_type_of(name, call_names=CALL_CONVERSION_NAMES) -> Column:
    """``Calls`` for call actions, otherwise the second ``]``/hyphen piece, trimmed."""
    n = as_col(name)
    return F.when(n.isin(list(call_names)), F.lit(CALLS_LABEL)).otherwise(
        strip(F.get(F.split(n, _CONVERSION_PIECES), 1))
    )


def is_location_visit(name, marker: str = LOCATION_VISITS_MARKER) -> Column:
    return as_col(name).contains(marker)
