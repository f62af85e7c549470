"""Left joins of facts to small reference tables.

Reference tables (business units, channel mappings, accounts, tactics) are
read straight from their files, so the planner knows their size: Catalyst
broadcasts a side only while its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` (and adaptive execution re-checks
with runtime sizes), and falls back to a sort-merge join beyond it.  Tables
derived from the facts, whose size the planner cannot know in advance, go
through :func:`sized_broadcast`, which counts them against a row bound first.
Repeated keys in a reference table multiply fact rows, as a SQL left join does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.text import phone_digits

def _prefixed(dim: DataFrame, prefix: str) -> DataFrame:
    return dim.select([F.col(c).alias(prefix + c) for c in dim.columns])


def lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[str, str]] | Sequence[str],
    columns: Sequence[str] | dict[str, str],
    how: str = "left",
) -> DataFrame:
    """Left equi-join ``facts`` to ``dim`` and append ``columns`` of ``dim``.

    ``on`` holds key names shared by both sides or ``(fact_key, dim_key)``
    pairs; ``columns`` is a list of dimension columns or a mapping from
    dimension column to output name.  Fact columns with the same name as an
    appended column are replaced.
    """
    pairs = [(k, k) if isinstance(k, str) else k for k in on]
    rename = dict(columns) if isinstance(columns, dict) else {c: c for c in columns}
    p = "__dim_"
    d = _prefixed(dim.select(*{r for _, r in pairs}, *rename.keys()), p)
    cond = [facts[f] == d[p + r] for f, r in pairs]
    joined = facts.join(d, cond, how)
    kept = [c for c in facts.columns if c not in rename.values()]
    return joined.select(*[facts[c] for c in kept], *[d[p + c].alias(o) for c, o in rename.items()])


# Channel attributes a call or form inherits from its mapping row.
CALL_CHANNEL_COLUMNS = ("geography", "media", "placement", "source_type", "platform", "channel")
FORM_SOURCE_COLUMNS = ("source", "source_type", "platform", "channel", "media", "placement")


def call_channel_lookup(
    calls: DataFrame,
    mapping: DataFrame,
    number_col: str = "tracking_number",
    source_col: str = "call_source",
) -> DataFrame:
    """Left join calls to the call mapping on dialled number **or** tracking source.

    A mapping row matches when its ``number_dialed``, reduced to digits and
    commas, equals the call's tracking number, or when its
    ``callrail_campaign`` equals the call's tracking source.  Every matching
    mapping row gives one output row; a row matching both ways counts once.

    An OR condition cannot be hashed, so the small mapping is grouped once by
    number and once by source; each call looks up both groups and gets a row
    per match.  The calls are read once, and the plan also runs on a stream.
    """
    m = mapping.select(
        phone_digits("number_dialed").alias("m_number"),
        F.col("callrail_campaign").alias("m_source"),
        *[F.col(c) for c in CALL_CHANNEL_COLUMNS],
    )
    row = F.struct("m_number", *CALL_CHANNEL_COLUMNS)
    numbers = m.where(F.col("m_number").isNotNull()).groupBy("m_number").agg(F.collect_list(row).alias("m_by_number"))
    sources = m.where(F.col("m_source").isNotNull()).groupBy("m_source").agg(F.collect_list(row).alias("m_by_source"))
    kept = [c for c in calls.columns if c not in CALL_CHANNEL_COLUMNS]
    joined = (
        calls.select(*kept)
        .join(numbers, F.col(number_col) == F.col("m_number"), "left")
        .join(sources, F.col(source_col) == F.col("m_source"), "left")
    )
    only_by_source = F.filter(
        F.coalesce("m_by_source", F.array()), lambda x: ~F.coalesce(x["m_number"] == F.col(number_col), F.lit(False))
    )
    matches = F.concat(F.coalesce("m_by_number", F.array()), only_by_source)
    found = joined.select(*kept, F.explode_outer(matches).alias("m_row"))
    return found.select(*kept, *[F.col("m_row")[c].alias(c) for c in CALL_CHANNEL_COLUMNS])


def form_source_lookup(forms: DataFrame, mapping: DataFrame, source_col: str = "utm_source") -> DataFrame:
    """Left join forms to the form mapping on lower-cased source.

    Sources differing only in case (``Yelp`` and ``yelp``) both match; the
    output keeps the mapping's own spelling of ``source``.
    """
    p = "__fm_"
    m = _prefixed(mapping.select(*FORM_SOURCE_COLUMNS), p)
    joined = forms.join(m, F.lower(forms[source_col]) == F.lower(m[p + "source"]), "left")
    kept = [c for c in forms.columns if c not in FORM_SOURCE_COLUMNS]
    return joined.select(*[forms[c] for c in kept], *[m[p + c].alias(c) for c in FORM_SOURCE_COLUMNS])


def tactic_lookup(
    facts: DataFrame,
    tactics: DataFrame,
    tactic_col: str = "tactic",
    vendor: str = "Platform PPC",
) -> DataFrame:
    """Left join facts to the tactic rows of one vendor; unmatched facts keep NULLs.

    The vendor test belongs to the join condition, not a filter on the
    result, so facts whose tactic only another vendor lists still survive.
    """
    dim = tactics.where(F.col("vendor") == F.lit(vendor))
    return lookup_join(facts, dim, [(tactic_col, "tactic_string")], {"media_ppc": "media", "ad_type": "ad_type"})


def paid_call_channels(calls: DataFrame, mapping: DataFrame, media: str, number_col: str = "tracking_number", source_col: str = "call_source") -> DataFrame:
    """Calls joined to the mapping rows of one ``media``, matched by number or source.

    The inner counterpart of :func:`call_channel_lookup` restricted to one
    media: one row per matching mapping row, a row matching both ways once.
    """
    chosen = mapping.where(F.col("media") == F.lit(media))
    return call_channel_lookup(calls, chosen, number_col, source_col).where(F.col("media") == F.lit(media))
