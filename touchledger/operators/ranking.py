"""Ranking over a whole table without funnelling it through one task.

A window with an ``ORDER BY`` and no ``PARTITION BY`` moves every row into a
single task.  :func:`global_dense_rank` instead range-partitions the distinct
values, materialises that layout with a checkpoint (so every later use sees
the same partitions), ranks inside each partition, and adds the number of
values held by the partitions before it, computed from one small row per
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchledger.sources.sinks import ensure_checkpoint_dir


def global_dense_rank(df: DataFrame, value_col: str, out: str = "rank", descending: bool = True) -> DataFrame:
    """Append the dense rank of ``value_col`` over the whole frame (1 = largest by default).

    NULL values get a NULL rank.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(value_col).desc() if descending else F.col(value_col).asc()
    values = (
        df.select(value_col)
        .where(F.col(value_col).isNotNull())
        .distinct()
        .repartitionByRange(parts, order)
        .sortWithinPartitions(order)
        .withColumn("__part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = values.withColumn("__local", F.row_number().over(Window.partitionBy("__part").orderBy(order)))
    sizes = local.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a single-task window here is bounded by the partition count.
    offsets = sizes.withColumn(
        "__offset",
        F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("__part", F.coalesce(F.col("__offset"), F.lit(0)).alias("__offset"))
    ranked = local.join(F.broadcast(offsets), "__part").select(
        value_col, (F.col("__offset") + F.col("__local")).cast("int").alias(out)
    )
    return df.join(ranked, df[value_col].eqNullSafe(ranked[value_col]), "left").select(
        *[df[c] for c in df.columns], ranked[out]
    )
