"""Files that tasks write to and read from shared storage.

A task that is run again writes a new file under a new name.  Which files
count is said by the rows that the tasks return, so the leftovers of a lost
executor do no harm.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from touchledger.sources.sinks import shared_root


def new_folder(spark: SparkSession, kind: str) -> str:
    """A folder of its own for one run's files, under the session's shared folder."""
    return f"{shared_root(spark)}/{kind}/{uuid.uuid4().hex}"


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, BinaryIO]]:
    """A new file in ``folder``: its path, and a stream to write to."""
    store, place = fs.FileSystem.from_uri(folder)
    store.create_dir(place, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with store.open_output_stream(f"{place}/{name}", compression=None) as out:
        yield f"{folder}/{name}", out


def open_file(path: str) -> BinaryIO:
    """A seekable stream to read from."""
    store, place = fs.FileSystem.from_uri(path)
    return store.open_input_file(place)


def each_file(files: DataFrame, read: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """Run ``read`` over the rows of ``files``, one row per file, spread over as many tasks as there are files."""
    return files.repartition(max(1, files.count())).mapInPandas(read, schema)
