"""Output tables: batch-partitioned Parquet with a commit log.

The sales ledger, transaction ledger and cancelled log are appended one batch
at a time. Every write attempt gets its own id, and rows land in
``batch_id=<date>/attempt=<id>`` partitions. A batch becomes visible only
when the ``_commits`` table records it with the attempt that wrote it, which
happens after all three tables are written. Output of an attempt that
stopped half-way is therefore never read, and a retry writes under a new
attempt id instead of overwriting anything.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadre import schemas
from cuadre.config import LedgerParams
from cuadre.operators.reconcile import cancelled_rows
from cuadre.operators.rollup import read_lists
from cuadre.sources.feeds import empty

LEDGER_TABLES = {
    "sales_ledger": schemas.SALES_LEDGER,
    "transaction_ledger": schemas.TRANSACTION_LEDGER,
    "cancelled_sales": schemas.CANCELLED_SALES,
    "cancelled_without_reference": schemas.SETTLED_PAYMENTS,
    "operation_totals": schemas.OPERATION_TOTALS,
    "refund_adjustments": schemas.REFUND_ADJUSTMENTS,
    "daily_units": schemas.DAILY_UNITS,
    "current_sales": schemas.CURRENT_SALES,
    "current_transactions": schemas.CURRENT_TRANSACTIONS,
    "reference_versions": schemas.REFERENCE_VERSIONS,
}

#: Tables of order lines, whose long member lists are stored as ``stored_lists`` leaves them.
ORDER_LINES = ("sales_ledger", "transaction_ledger")

COMMITS = T.StructType([T.StructField("batch_id", T.DateType(), True),
                        T.StructField("attempt", T.StringType(), True),
                        T.StructField("feed", T.StringType(), True),
                        T.StructField("file_name", T.StringType(), True),
                        T.StructField("committed_at", T.TimestampType(), True)])


def with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("batch_id", T.DateType(), True),
                                               T.StructField("attempt", T.StringType(), True)])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def new_attempt() -> str:
    return uuid.uuid4().hex[:16]


class LedgerStore:
    """The three ledger tables, a staging area and the commit log under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- commits ---------------------------------------------------------
    def _commit_log(self) -> DataFrame | None:
        p = self.path("_commits")
        if not _exists(self.spark, p):
            return None
        return self.spark.read.schema(COMMITS).parquet(p)

    def committed(self) -> list[tuple]:
        """(batch_id, attempt) of committed batches; one small row per batch."""
        log = self._commit_log()
        if log is None:
            return []
        rows = log.select("batch_id", "attempt").distinct().collect()
        return sorted((r.batch_id, r.attempt) for r in rows if r.batch_id is not None)

    def committed_batches(self) -> list[dt.date]:
        return [b for b, _ in self.committed()]

    def consumed_files(self) -> DataFrame:
        """(feed, file_name) of every export file consumed by a committed batch."""
        log = self._commit_log()
        if log is None:
            return self.spark.createDataFrame([], "feed string, file_name string")
        return log.where(F.col("file_name").isNotNull()).select("feed", "file_name").distinct()

    def commit(self, attempt: str, batches: list, files: DataFrame | None = None) -> None:
        """Record batches as committed by ``attempt``, with the export files each consumed.

        ``files`` has (batch_id, feed, file_name); batches without files get
        one marker row. Written last, as a single file that appears whole or
        not at all, so that all batches of an attempt are committed together.
        """
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        marks = self.spark.createDataFrame([(b, attempt, None, None, now) for b in batches], COMMITS)
        if files is not None:
            listed = files.select(F.col("batch_id").cast("date"), F.lit(attempt).alias("attempt"), "feed",
                                  "file_name", F.lit(now).cast("timestamp").alias("committed_at"))
            marks = marks.unionByName(listed)
        marks.coalesce(1).write.mode("append").parquet(self.path("_commits"))

    # -- tables ----------------------------------------------------------
    def write_batches(self, name: str, df: DataFrame, attempt: str, order: list | None = None, batches: list | None = None,
                      finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Write the rows of every ``batch_id`` in ``df`` under this attempt's partitions, each file in ``order``.

        ``finish`` is applied to the ordered rows, for columns too long to be sorted. The rows of a single one of
        ``batches`` go straight to its partition, which spares Spark from sorting them by partition.
        """
        if batches is not None and len(batches) == 1:
            out = df.drop("batch_id")
            out = finish(out.sortWithinPartitions(*order) if order else out)
            out.write.option("compression", "zstd").parquet(f"{self.path(name)}/batch_id={batches[0].isoformat()}/attempt={attempt}")
            return
        out = df.withColumn("attempt", F.lit(attempt))
        if order:
            out = out.sortWithinPartitions("batch_id", "attempt", *order)
        (finish(out).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
         .partitionBy("batch_id", "attempt").parquet(self.path(name)))

    def write_batch(self, name: str, df: DataFrame, batch_id: dt.date, attempt: str,
                    order: list | None = None) -> None:
        """Write one batch's rows under this attempt."""
        self.write_batches(name, df.withColumn("batch_id", F.lit(batch_id).cast("date")), attempt, order)

    def _read(self, name: str, pairs: list[tuple]) -> DataFrame:
        schema = with_batch(LEDGER_TABLES[name])
        p = self.path(name)
        if not pairs or not _exists(self.spark, p):
            return empty(self.spark, schema)
        stored = T.StructType([*schema.fields, *schemas.MEMBER_LISTS.fields]) if name in ORDER_LINES else schema
        df = self.spark.read.schema(stored).option("basePath", p).parquet(p)
        batches = sorted({b for b, _ in pairs})
        attempts = sorted({a for _, a in pairs})
        df = df.where(F.col("batch_id").isin(batches) & F.col("attempt").isin(attempts))
        if len(attempts) > 1:
            keys = [f"{b.isoformat()}/{a}" for b, a in pairs]
            df = df.where(F.concat_ws("/", F.col("batch_id").cast("string"), F.col("attempt")).isin(keys))
        if name == "cancelled_sales":
            return df.unionByName(self._cancelled_without_reference(pairs))
        return read_lists(df) if name in ORDER_LINES else df

    def _cancelled_without_reference(self, pairs: list[tuple]) -> DataFrame:
        """The cancelled log's rows of sales without reference, each with every such shipping charge of its batch.

        Their number grows with the product of both, so the log holds sales and charges once and pairs them for readers.
        The few sales are dealt out first, or one task would make all pairs.
        """
        params = LedgerParams()
        rows = self._read("cancelled_without_reference", pairs).repartition(params.null_reference_salt, "operation_id", "file_name", "line_no")
        return cancelled_rows(rows, params, ("batch_id", "attempt"))

    def read(self, name: str, batches: list[dt.date] | None = None, keep_batch: bool = True) -> DataFrame:
        """Committed rows of a ledger table (partition-pruned to committed batches)."""
        pairs = self.committed()
        if batches is not None:
            pairs = [(b, a) for b, a in pairs if b in set(batches)]
        df = self._read(name, pairs).drop("attempt")
        return df if keep_batch else df.drop("batch_id")

    def read_attempt(self, name: str, batches: list[dt.date], attempt: str) -> DataFrame:
        """Rows an attempt wrote for ``batches``, before they are committed."""
        return self._read(name, [(b, attempt) for b in batches]).drop("attempt")

    def write_stage(self, name: str, df: DataFrame, attempt: str) -> DataFrame:
        """Write rows that several of an attempt's tables come from once and read them back, cutting lineage."""
        p = self.path(f"_staging/attempt={attempt}/{name}")
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(p)
        return self.spark.read.schema(df.schema).parquet(p)

    def replace(self, name: str, df: DataFrame, schema: T.StructType) -> DataFrame:
        """Replace a whole table (the inventory plan) and read it back."""
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(self.path(name))
        return self.spark.read.schema(schema).parquet(self.path(name))
