"""The drop folder's raw export files: each is checked first, then the usable ones are loaded as feed tables.

A file that is misnamed, damaged, incomplete or holds a malformed purchase
date is set aside whole, with its reason, and never stops the others. Files
are decoded once, into a written cell table that the checks and all six feed
tables read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.config import ACTIVITY_HEADINGS, BANNER_FEEDS, FEED_FILES, WORKBOOK_FEEDS
from cuadre.schemas import DATED_FEEDS
from cuadre.session import written
from cuadre.sources.catalog import bad_purchase_date
from cuadre.sources.feeds import Feeds
from cuadre.sources.manifest import assigned_files, feed_of
from cuadre.sources.workbook_scan import cell_under, decoded, exported_headings, typed_columns

FEEDS = tuple(feed for feed, _, _ in FEED_FILES)


@dataclass(frozen=True)
class RawExports:
    """Checked export files, and the rows below their headings.

    ``files``: file_name, feed, file_date, reason (null when usable) and
    row_count (null when there is a reason). ``headings``: src_file, header_row,
    header and whether the file is unreadable. ``rows``: src_file, src_row,
    feed, header and cells, of all files.
    """

    files: DataFrame
    headings: DataFrame
    rows: DataFrame

    def feed(self, feed: str) -> DataFrame:
        """The rows of a feed's usable files as that feed's table."""
        usable = self.files.where((F.col("feed") == feed) & F.col("reason").isNull())
        rows = self.rows.where(F.col("feed") == feed)
        rows = rows.join(usable.select(F.col("file_name").alias("src_file")), "src_file", "left_semi")
        return rows.select(*typed_columns(feed))

    def feeds(self) -> Feeds:
        """All six feed tables, each written once."""
        return Feeds(**{feed: written(self.feed(feed), f"exported-{feed}") for feed in FEEDS})


def _by_feed(values: dict[str, Column]) -> Column:
    """The value given for the row's feed, or null."""
    return F.coalesce(*[F.when(F.col("feed") == feed, value) for feed, value in values.items()])


def _needed_headings() -> Column:
    """Headings that a feed's file must have; settlement columns may be absent."""
    return _by_feed({feed: F.array(*map(F.lit, exported_headings(feed).values()))
                     for feed in FEEDS if feed != "settlement"})


def _heading_rows(cells: DataFrame) -> DataFrame:
    """Per file with a heading row or damage: header_row, header, and whether it is unreadable.

    The heading row is the first row, or below banner rows the first that holds the feed's key heading.
    """
    key = _by_feed({feed: F.lit(WORKBOOK_FEEDS[feed][0]) for feed in BANNER_FEEDS})
    heading = F.when(F.col("feed").isin(*BANNER_FEEDS), F.array_contains("cells", key)).otherwise(
        F.col("src_row") == 1)
    damaged = F.col("cells").isNull()
    first = F.min(F.when(~damaged, F.struct("src_row", "cells")))
    heads = cells.where(heading | damaged).groupBy("src_file").agg(
        F.bool_or(damaged).alias("unreadable"), first.alias("_first"))
    return heads.select("src_file", "unreadable", F.col("_first.src_row").alias("header_row"),
                        F.col("_first.cells").alias("header"))


def open_exports(raw: DataFrame) -> RawExports:
    """Decode and check the files of a drop folder, given as ``path`` and ``content``."""
    exports = assigned_files(raw)
    cells = written(decoded(exports.select(F.col("file_name").alias("src_file"), "content")), "export-cells")
    cells = cells.withColumn("feed", feed_of(F.col("src_file")))
    heads = written(_heading_rows(cells), "export-headings")
    rows = cells.join(heads.drop("unreadable"), "src_file").where(
        (F.col("src_row") > F.col("header_row")) & F.exists("cells", lambda c: c.isNotNull())).drop("header_row")

    malformed = (F.col("feed") == "activities") & bad_purchase_date(cell_under(ACTIVITY_HEADINGS["date_created"]))
    counts = rows.groupBy("src_file").agg(F.count(F.lit(1)).alias("_rows"), F.count_if(malformed).alias("_malformed"))
    lacking = F.array_except(_needed_headings(), F.coalesce("header", F.array().cast("array<string>")))
    reason = (F.when(F.col("feed").isin(*DATED_FEEDS) & F.col("file_date").isNull(), "bad_name")
              .when(F.col("unreadable"), "unreadable")
              .when(F.size(lacking) > 0, "missing_column")
              .when(F.col("_malformed") > 0, "bad_date"))
    files = (exports.select(F.col("file_name").alias("src_file"), "feed", "file_date")
             .join(heads, "src_file", "left").join(counts, "src_file", "left").withColumn("reason", reason))
    usable_rows = F.when(F.col("reason").isNull(), F.coalesce("_rows", F.lit(0)))
    files = files.select(F.col("src_file").alias("file_name"), "feed", "file_date", "reason",
                         usable_rows.cast("bigint").alias("row_count"))
    return RawExports(written(files, "export-files"), heads, rows)
