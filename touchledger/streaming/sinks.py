"""Reading landed exports as streams and writing stream output exactly once.

Streams read folders of Parquet files with the declared input schemas.  Every
stream keeps its progress in a checkpoint folder; a query stopped at any point
and started again with the same checkpoint resumes from the last committed
micro-batch.  Sinks written from ``foreachBatch`` store each micro-batch under
its own ``batch_id=<n>`` folder with an overwrite, so a batch that is replayed
after a failure replaces its earlier partial output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from touchledger.sources.schemas import SCHEMAS

BATCH_COLUMN = "batch_id"


def read_landed(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing under ``path`` with the schema of ``table``.

    Files are taken oldest first; ``max_files_per_trigger`` bounds how many go
    into one micro-batch (all pending files when omitted).
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def spread(raw: DataFrame) -> DataFrame:
    """Deal the rows of each micro-batch over all cores.

    Exports often land as one file that a single task reads, and that task
    would do all the parsing too.
    """
    return raw.repartition(raw.sparkSession.sparkContext.defaultParallelism)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the output of one micro-batch; a replayed batch overwrites itself."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing ``transform(batch)`` idempotently under ``path``."""

    def _write(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch) if transform else batch, path, batch_id)

    return _write


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Everything written by :func:`batch_writer` under ``path``, with its ``batch_id``."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.option("basePath", path).parquet(f"{path}/{BATCH_COLUMN}=*")


def latest_per_key(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Final value per key of an update log: the row of the highest ``batch_id``.

    A stateful query in update mode emits a key again whenever its value
    changes, so the last emitted row is the current one.  One shuffle on the
    key; each key's rows are few (one per batch that touched it).
    """
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return updates.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank", BATCH_COLUMN)


_NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
_PARTITIONS = "spark.sql.shuffle.partitions"


def run_until_caught_up(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, keeps_state: bool = False) -> StreamingQuery:
    """Start ``writer`` on every file landed so far, wait for it, and return the query.

    ``availableNow`` processes the backlog in as many micro-batches as the
    source's per-trigger limits ask for, then stops; a scheduled run of this
    picks up where the checkpoint left off.  Batches without new rows, which
    Spark otherwise runs after each watermark move only to evict state, are
    skipped: eviction happens in the next batch with rows, and until then a
    late row may still be taken, so a watermark bounds state here and isn't
    an exact rule for which rows count.

    With ``keeps_state``, state is split over one partition per core at most:
    every micro-batch opens and saves each partition's state, however few
    rows it brings.  The checkpoint keeps the number for later runs.
    """
    settings = {_NO_DATA_BATCHES: "false"}
    if keeps_state:
        settings[_PARTITIONS] = str(min(int(spark.conf.get(_PARTITIONS)), spark.sparkContext.defaultParallelism))
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q
