"""Reading input tables with declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchledger.sources.schemas import SCHEMAS


def scan_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one Parquet table (a file or a folder of part files) with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def scan_shards(spark: SparkSession, prefix: str, schema: StructType) -> DataFrame:
    """Stack every table whose path starts with ``prefix``; duplicate rows are kept.

    A new export shard is picked up by adding a file that matches the prefix;
    Spark lists the files on the driver and the executors scan them in parallel.
    """
    return spark.read.schema(schema).parquet(prefix + "*")


class Sources:
    """Locations of the input tables.

    ``root`` is a folder holding ``<name>.parquet`` for every table; ``paths``
    overrides single tables (for example a shard prefix ending in ``*``).
    """

    def __init__(self, spark: SparkSession, root: str | None = None, paths: Mapping[str, str] | None = None):
        if root is None and not paths:
            raise ValueError("give a root folder or explicit table paths")
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.paths = dict(paths or {})

    def path(self, name: str) -> str:
        if name in self.paths:
            return self.paths[name]
        if self.root is None:
            raise KeyError(f"no location for table {name!r}")
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        path = self.path(name)
        if path.endswith("*"):
            return scan_shards(self.spark, path[:-1], SCHEMAS[name])
        return scan_table(self.spark, path, SCHEMAS[name])

    def with_paths(self, **paths: str) -> "Sources":
        merged = dict(self.paths)
        merged.update(paths)
        return Sources(self.spark, self.root, merged)
