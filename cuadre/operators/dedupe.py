"""Deduplication of overlapping exports.

Exports overlap, so the same line arrives in several files. Rows are grouped
by their business columns and the copy from the newest export wins. Grouping
uses ``groupBy`` + ``max(struct)``: the maximum is computed map-side first,
so a group with very many copies never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadre.session import written

LINEAGE = ("file_date", "file_name", "line_no")


#: A line number takes the low bits of the packed order, a file's sequence number the rest.
_LINE_BITS = 31


def file_sequence(df: DataFrame) -> DataFrame:
    """The distinct export files of ``df`` numbered in (file_date, file_name) order.

    One row per file, written so that Spark sees its size.
    """
    files = df.select("file_date", "file_name").distinct()
    files = files.withColumn("_seq", F.row_number().over(Window.orderBy("file_date", "file_name")).cast("long"))
    return written(files, "file-sequence")


def keep_latest_copy(df: DataFrame, lineage=LINEAGE) -> DataFrame:
    """One row per group of rows equal in all non-lineage columns (nulls equal).

    The survivor is the copy with the greatest ``file_date``, then
    ``file_name``, then ``line_no``; output keeps the input column order.
    The order is packed into one long (file sequence number, line number),
    so the maximum is a fixed-width hash aggregate, combined map-side before
    the shuffle; the winning file is looked up again in the small file table.
    """
    business = [c for c in df.columns if c not in lineage]
    files = file_sequence(df)
    keyed = df.join(files.select("file_name", "_seq"), "file_name")
    packed = F.shiftleft("_seq", _LINE_BITS).bitwiseOR(F.col("line_no").cast("long"))
    out = keyed.groupBy(*business).agg(F.max(packed).alias("_k"))
    out = out.select(*business, F.shiftright("_k", _LINE_BITS).alias("_seq"),
                     F.col("_k").bitwiseAND((1 << _LINE_BITS) - 1).cast("int").alias("line_no"))
    return out.join(files, "_seq").select(*df.columns)


def latest_per_key(df: DataFrame, key: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple, with ``payload``.

    Implemented as ``max(struct(order..., payload...))`` per key, a partial
    aggregate, so a hot key is reduced map-side.
    """
    fields = [F.col(c).alias(c) for c in order + payload]
    best = df.groupBy(*key).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*key, *[F.col(f"_best.{c}").alias(c) for c in order + payload])


def dedupe_activities(normalized: DataFrame) -> DataFrame:
    """Payment lines with cross-export repeats removed (latest copy kept)."""
    return keep_latest_copy(normalized)


def dedupe_settlement(settlement: DataFrame) -> DataFrame:
    """Settlement lines with repeats removed; distinct movements of one operation stay."""
    return keep_latest_copy(settlement)


def dedupe_sales_report(report: DataFrame, by: tuple = (), values: tuple = ("units", "sales_channel")) -> DataFrame:
    """One sales-report line per sale or pack number, from the newest report, with the columns ``values``."""
    out = latest_per_key(report, ["sale_number", *by], ["file_date", "file_name", "line_no"], list(values))
    return out.select("sale_number", *values, "file_date", "file_name", "line_no", *by)
