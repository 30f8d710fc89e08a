"""Loading the raw export feeds.

A feed folder holds one Parquet table per feed (``activities.parquet``,
``settlement.parquet``, ...), each row an exported line tagged with the
``file_name`` it came from and its ``line_no``. Tables are read with fixed
schemas so that types never depend on what a particular export contained.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from cuadre import schemas


@dataclass(frozen=True)
class Feeds:
    """The seller's raw exports, one DataFrame per feed."""

    activities: DataFrame
    settlement: DataFrame
    sales_report: DataFrame
    warehouse_stock: DataFrame
    home_stock: DataFrame
    product_costs: DataFrame
    drop_files: DataFrame | None = None

    def get(self, feed: str) -> DataFrame:
        return getattr(self, feed)

    def with_feed(self, feed: str, df: DataFrame) -> "Feeds":
        return replace(self, **{feed: df})


def _table_path(root: str, name: str) -> str:
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one feed table with its fixed schema."""
    return spark.read.schema(schemas.FEED_SCHEMAS[name]).parquet(_table_path(root, name))


def load_feeds(spark: SparkSession, root: str) -> Feeds:
    """Read every feed table found under ``root``."""
    tables = {name: read_feed(spark, root, name) for name in
              ("activities", "settlement", "sales_report", "warehouse_stock", "home_stock", "product_costs")}
    drop = None
    local = root.replace("file:", "", 1)
    if "://" in root and not root.startswith("file:") or os.path.exists(_table_path(local, "drop_files")):
        drop = read_feed(spark, root, "drop_files")
    return Feeds(drop_files=drop, **tables)


def empty(spark: SparkSession, schema) -> DataFrame:
    """An empty DataFrame of the given schema."""
    return spark.createDataFrame([], schema)
