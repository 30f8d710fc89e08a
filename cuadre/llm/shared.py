"""Tables and array files in the shared folder that the session names for checkpoints.

Array files hold what tasks look up in place of a join. Tasks write one file for each shard and
map it into memory for reading; a file on a remote store is fetched once by each worker.
"""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from functools import lru_cache

import numpy as np
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.session import checkpoint_root

#: One word: a run of characters other than space and the control characters 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"


def new_folder(spark: SparkSession, purpose: str) -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def written(table: DataFrame, purpose: str) -> DataFrame:
    """The table, computed once and read back, which ends its lineage and lets Spark plan by its size."""
    path = new_folder(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def shard_count(spark: SparkSession) -> int:
    """As many shards as the session has shuffle partitions, the setting that follows the volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def once(value: Column, use) -> Column:
    """use(value), with value computed once for each row however often use refers to it."""
    return F.transform(F.array(value), use)[0]


def write_arrays(uri: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays to one file. It appears whole or not at all, so a repeated task does no harm."""
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(os.path.dirname(path), recursive=True)
    part, at, head = f"{path}.{uuid.uuid4().hex}", 0, {}
    for name, array in arrays.items():
        head[name] = (array.dtype.str, len(array), at)
        at += -(-array.nbytes // 8) * 8
    head = json.dumps(head).encode()
    with store.open_output_stream(part) as out:
        out.write(len(head).to_bytes(8, "little") + head + bytes(-len(head) % 8))
        for array in arrays.values():
            out.write(np.ascontiguousarray(array).view(np.uint8).data)
            out.write(bytes(-array.nbytes % 8))
    store.move(part, path)


@lru_cache(maxsize=None)
def read_arrays(uri: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped into memory: only the pages that lookups touch are read."""
    store, path = fs.FileSystem.from_uri(uri)
    if isinstance(store, fs.LocalFileSystem):
        raw = np.memmap(path, np.uint8, "r")
    else:
        with tempfile.TemporaryFile() as copy, store.open_input_stream(path) as source:
            while block := source.read(1 << 22):
                copy.write(block)
            copy.flush()
            raw = np.memmap(copy, np.uint8, "r")
    n = int.from_bytes(raw[:8].tobytes(), "little")
    start = 8 + -(-n // 8) * 8
    return {name: raw[start + at : start + at + size * np.dtype(kind).itemsize].view(kind)
            for name, (kind, size, at) in json.loads(raw[8 : 8 + n].tobytes()).items()}
