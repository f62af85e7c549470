"""Tables that new exports are merged into by key.

The rows of a key always lie in the same part of the table, so a merge reads
and replaces only the parts that the new rows fall into.  The replacement is
first written in full next to the table and then moved in.  A merge that stops
before the first write is complete leaves the table as it was; one that stops
later is finished from that copy when it is run again under the same id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART, MERGE = "key_part", "merge_id"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


class KeyedTable:
    """A Parquet table under ``path`` whose rows are found by ``keys``.

    ``parts`` is fixed when the table is first written; more parts make smaller
    merges out of exports that touch few keys.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], parts: int = 64):
        self.spark, self.path, self.keys, self.parts = spark, path.rstrip("/"), tuple(keys), parts

    def read(self) -> DataFrame:
        """The table as of the last merge."""
        return self._stored().drop(PART)

    def _stored(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/table")

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame], merge_id: int) -> None:
        """Replace the rows of every key in ``rows`` by what ``combine`` makes of the stored and the new ones.

        ``combine`` must keep all keys apart and may get rows of keys that
        aren't in ``rows``.  Merges run one at a time, each with its own id.
        """
        if not self._is_staged(merge_id):
            self._stage(rows, combine, merge_id)
        staged = self.spark.read.parquet(f"{self.path}/staged").drop(MERGE)
        # A part may hold one key with very many rows; rebalancing splits it over several files.
        moved = staged.hint("rebalance", PART)
        moved.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(f"{self.path}/table")

    def _is_staged(self, merge_id: int) -> bool:
        if not exists(self.spark, f"{self.path}/staged/_SUCCESS"):
            return False
        return not self.spark.read.parquet(f"{self.path}/staged").where(F.col(MERGE) == merge_id).isEmpty()

    def _stage(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame], merge_id: int) -> None:
        part = F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int").alias(PART)
        touched = [r[0] for r in rows.select(part).distinct().collect()]  # at most ``parts`` numbers
        if exists(self.spark, f"{self.path}/table"):
            stored = self._stored().where(F.col(PART).isin(touched)).drop(PART)
            rows = stored.unionByName(rows, allowMissingColumns=True)
        combine(rows).select("*", part, F.lit(merge_id).alias(MERGE)).write.mode("overwrite").parquet(f"{self.path}/staged")
