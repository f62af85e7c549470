"""Equal split of revenue over the touches credited with it.

Touches are counted per group of identical job rows (NULLs equal), and each
touch gets ``revenue / touches``.  The count is a window over the group
keys: one shuffle of the pairs, with no second pass over the join that
produced them.  Every group key includes the job id and completion date, so
a group holds one job's touches from one lookback window; the window
operator buffers a group with spilling, so even a job with an unusual
number of touches completes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.money import MEASURE


def count_touches(df: DataFrame, keys: Sequence[str], out: str = "touches") -> DataFrame:
    """Append the number of rows sharing ``keys`` (NULL keys group together)."""
    return df.withColumn(out, F.count(F.lit(1)).over(Window.partitionBy(*keys)))


def allocate_revenue(
    df: DataFrame,
    amount: str,
    keys: Sequence[str],
    out: str = "jobs_revenue",
    touches_col: str = "__touches",
    keep_touches: bool = False,
) -> DataFrame:
    """Give each row ``amount / rows sharing keys``, as ``decimal(38,9)``; NULL stays NULL."""
    counted = count_touches(df, keys, touches_col)
    res = counted.withColumn(out, (F.col(amount) / F.col(touches_col)).cast(MEASURE))
    return res if keep_touches else res.drop(touches_col)
