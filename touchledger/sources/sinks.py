"""Writing result tables and locating shared storage."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"
_WAREHOUSE_CONF = "spark.sql.warehouse.dir"


def shared_root(spark: SparkSession) -> str:
    """Folder on shared storage for tables and checkpoints this library writes.

    The cluster names it in ``spark.checkpoint.dir``.  When that is unset (a
    laptop session), the session's warehouse folder is used and registered as
    the checkpoint folder.  On a cluster that folder may be one machine's own,
    so an unset checkpoint folder is an error there.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(_CHECKPOINT_CONF, None) or sc.getConf().get(_CHECKPOINT_CONF, None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(f"set {_CHECKPOINT_CONF} to a folder that all executors share")
    fallback = spark.conf.get(_WAREHOUSE_CONF).rstrip("/") + "/touchledger"
    sc.setCheckpointDir(fallback + "/checkpoints")
    return fallback


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` writes to shared storage; return the folder."""
    shared_root(spark)
    return spark.sparkContext.getCheckpointDir()


def dataset_tag(location: str) -> str:
    """Short stable tag of a source location, to keep outputs of different inputs apart."""
    return hashlib.sha1(location.encode("utf-8")).hexdigest()[:12]


def replace_table(
    df: DataFrame,
    path: str,
    sort_by: Sequence[str] | None = None,
    partition_by: Sequence[str] | None = None,
) -> None:
    """Create or fully replace a Parquet table.

    Spark's overwrite commit protocol stages files and publishes them at job
    commit, so a run that stops part-way and is started again ends with the
    same table as one uninterrupted run.  ``sort_by`` sorts the whole table
    (a range shuffle, paid once at write time).  Sorting first samples the
    rows for its ranges and then reads them again, so they are shuffled
    before it: ``df`` is computed once and read twice.
    """
    out = df.hint("rebalance").orderBy(*sort_by) if sort_by else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
