"""Refresh jobs write whole tables, and a second run leaves them identical."""

from __future__ import annotations

from collections import Counter
from datetime import date

from touchledger.plans import roas
from touchledger.sources import Sources

AS_OF = "2024-12-15"


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_shards_are_stacked_with_their_repeats(spark, data_root, scratch_dir):
    units = Sources(spark, f"{data_root}/odd").read("business_units")
    for month in ("01", "02"):
        units.write.parquet(f"{scratch_dir}/units_{month}")
    stacked = Sources(spark, paths={"business_units": f"{scratch_dir}/units_*"}).read("business_units")
    assert _bag(stacked) == _bag(units) + _bag(units)
