"""Reading ';'-separated payment exports whose column order differs between files.

A multi-file CSV read binds columns by position, which silently swaps columns of a file written in
another order. ``DelimitedExports`` is a Spark data source that reads every file once, beside its own
heading: whole files are packed into tasks by size, and a task streams through each of its files, so a
file of any size needs little memory. Values come as text and are typed by Spark.

Files may lie in a folder that all workers see, or in a store that pyarrow opens by address (HDFS, S3, GCS).
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from cuadre import schemas

FROM_FILE = ("file_name", "line_no")
BATCH_LINES = 10_000
_NAME_AT_END = re.compile(r"^.*\((\w+)\)\s*$")


@dataclass
class Files(InputPartition):
    """Whole files that one task reads."""

    paths: list[str]


class DelimitedExports(DataSource):
    """Delimited text files with a heading each; columns are bound by name.

    Options: ``path`` (a folder or file), ``sep``, and ``task_bytes``, up to which files share a task.
    """

    @classmethod
    def name(cls) -> str:
        return "delimited_exports"

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _Reader(self.options["path"], self.options.get("sep", ";"), int(self.options.get("task_bytes", 128 << 20)),
                       [f.name for f in schema.fields if f.name not in FROM_FILE])


class _Reader(DataSourceReader):
    def __init__(self, path: str, sep: str, task_bytes: int, columns: list[str]):
        self.path, self.sep, self.task_bytes, self.columns = path, sep, task_bytes, columns

    def _store(self) -> tuple[fs.FileSystem, str]:
        address = re.sub("^s3[an]:", "s3:", self.path)
        return fs.FileSystem.from_uri(re.sub("^file:/*", "file:///", address))

    def partitions(self) -> list[Files]:
        store, path = self._store()
        found = store.get_file_info([path])[0]
        files = [found] if found.type == fs.FileType.File else store.get_file_info(fs.FileSelector(path))
        tasks, room = [], 0
        for file in sorted(files, key=lambda f: f.path):
            if file.type != fs.FileType.File or file.base_name.startswith(("_", ".")):
                continue
            if not tasks or file.size > room:
                tasks.append(Files([]))
                room = self.task_bytes
            tasks[-1].paths.append(file.path)
            room -= file.size
        return tasks or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = self._store()
        for path in partition.paths:
            with store.open_input_stream(path) as raw, io.TextIOWrapper(raw, "utf-8", errors="replace") as lines:
                yield from self._rows(path.rsplit("/", 1)[-1], lines)

    def _cells(self, line: str) -> list[str]:
        """A line's values. Each line is taken by itself, so that an unclosed quote spoils no other."""
        return next(csv.reader([line.rstrip("\n")], delimiter=self.sep), [])

    def _rows(self, name: str, lines: Iterator[str]) -> Iterator[pa.RecordBatch]:
        heading = [_NAME_AT_END.sub(r"\1", cell) for cell in self._cells(next(lines, "").lstrip("\ufeff"))]
        places = [heading.index(c) if c in heading else len(heading) for c in self.columns]
        rows, numbers = [], []

        def batch() -> pa.RecordBatch:
            values = [pa.array([r[p] or None if p < min(len(r), len(heading)) else None for r in rows], pa.string()) for p in places]
            return pa.RecordBatch.from_arrays([*values, pa.array([name] * len(rows), pa.string()), pa.array(numbers, pa.int32())],
                                              names=[*self.columns, *FROM_FILE])

        for number, line in enumerate(lines, 2):
            cells = self._cells(line)
            if cells:
                rows.append(cells)
                numbers.append(number)
            if len(rows) == BATCH_LINES:
                yield batch()
                rows, numbers = [], []
        if rows:
            yield batch()


def read_delimited_exports(spark: SparkSession, path: str, schema: T.StructType = schemas.ACTIVITIES,
                           sep: str = ";") -> DataFrame:
    """Rows of every export under ``path``, typed by ``schema`` and bound by header name.

    ``schema`` lists the columns to return, ending with ``file_name`` and
    ``line_no`` (the heading is line 1), which come from the file itself. A heading is the column's
    name, alone or in parentheses at its end. Other columns are ignored, however many there are.
    Empty fields, missing ones and values that don't fit their type are null; blank lines are skipped.
    """
    spark.dataSource.register(DelimitedExports)
    wanted = [f for f in schema.fields if f.name not in FROM_FILE]
    text = ", ".join(f"`{f.name}` string" for f in wanted) + ", file_name string, line_no int"
    rows = spark.read.format("delimited_exports").schema(text).options(sep=sep).load(path)
    typed = [F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).try_cast(f.dataType).alias(f.name) for f in wanted]
    return rows.select(*typed, *FROM_FILE)
