"""Stacking differently shaped fact tables into one padded table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def pad_schema(
    df: DataFrame,
    schema: StructType,
    measures: Iterable[str] = (),
    values: Mapping[str, object] | None = None,
) -> DataFrame:
    """Project ``df`` onto ``schema`` in its column order.

    Columns ``df`` lacks become typed NULLs, or 0 when listed in
    ``measures``; ``values`` sets constant columns.  NULLs already present in
    ``df`` stay NULL.  Present columns are cast to the schema's type, so a
    union of padded frames never widens a decimal to a double.
    """
    measures = set(measures)
    values = dict(values or {})
    cols = []
    for field in schema.fields:
        name, dtype = field.name, field.dataType
        if name in values:
            cols.append(F.lit(values[name]).cast(dtype).alias(name))
        elif name in df.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        elif name in measures:
            cols.append(F.lit(0).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def stack(frames: Sequence[DataFrame]) -> DataFrame:
    """``UNION ALL`` by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
