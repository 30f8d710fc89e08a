"""Per-file catalog of the dated feeds: export dates and quarantine.

Each export file of the four dated feeds gets its export date from its name.
A file whose name gives no date, or an activities file with a malformed
purchase date on any line, is quarantined whole; every other file proceeds.
The catalog has one row per file, so it stays small however many lines the
files hold; it is materialised once per run and joined back to the lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.session import written
from cuadre.functions.dates import file_date, purchase_timestamp
from cuadre.schemas import DATED_FEEDS
from cuadre.sources.feeds import Feeds



def bad_purchase_date(raw) -> "F.Column":
    """A purchase date that is present but not a valid d/m/yyyy H:m:s datetime."""
    return raw.isNotNull() & purchase_timestamp(raw).isNull()


def file_dates(feeds: Feeds) -> DataFrame:
    """One row per distinct file name of each dated feed: feed, file_name, file_date."""
    parts = []
    for feed in DATED_FEEDS:
        names = feeds.get(feed).select("file_name").distinct()
        parts.append(names.select(F.lit(feed).alias("feed"), "file_name",
                                  file_date(feed, F.col("file_name")).alias("file_date")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def feed_files(feed: str, lines: DataFrame) -> DataFrame:
    """One row per file of a feed: feed, file_name, file_date, line_count and bad_lines (malformed purchase dates)."""
    bad = F.count_if(bad_purchase_date(F.col("date_created"))) if feed == "activities" else F.lit(0).cast("bigint")
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("line_count"), bad.alias("bad_lines"))
    return per_file.select(F.lit(feed).alias("feed"), "file_name", file_date(feed, F.col("file_name")).alias("file_date"),
                           "line_count", "bad_lines")


def with_reason(files: DataFrame) -> DataFrame:
    """feed, file_name, file_date, line_count and quarantine reason (null when usable)."""
    reason = (F.when(F.col("file_date").isNull(), F.lit("bad_name"))
              .when(F.col("bad_lines") > 0, F.lit("bad_date")))
    return files.select("feed", "file_name", "file_date", "line_count", reason.alias("reason"))


def file_catalog(feeds: Feeds) -> DataFrame:
    """Every file of the dated feeds: feed, file_name, file_date, line_count and quarantine reason."""
    out = None
    for feed in DATED_FEEDS:
        part = feed_files(feed, feeds.get(feed))
        out = part if out is None else out.unionByName(part)
    return with_reason(out)


@dataclass(frozen=True)
class CleanFeeds:
    """Feeds restricted to usable files, each dated line stamped with ``file_date``."""

    catalog: DataFrame
    activities: DataFrame
    settlement: DataFrame
    sales_report: DataFrame
    warehouse_stock: DataFrame
    home_stock: DataFrame
    product_costs: DataFrame

    def get(self, feed: str) -> DataFrame:
        return getattr(self, feed)


def usable_lines(lines: DataFrame, catalog: DataFrame, feed: str) -> DataFrame:
    """Lines of non-quarantined files of ``feed``, with the file's ``file_date``."""
    files = catalog.where((F.col("feed") == feed) & F.col("reason").isNull()).select("file_name", "file_date")
    return lines.join(files, "file_name", "inner").select(*lines.columns, "file_date")


def clean_feeds(feeds: Feeds, catalog: DataFrame | None = None) -> CleanFeeds:
    """Drop quarantined files and stamp export dates, for all dated feeds."""
    if catalog is None:
        catalog = written(file_catalog(feeds), "file-catalog")
    dated = {feed: usable_lines(feeds.get(feed), catalog, feed) for feed in DATED_FEEDS}
    return CleanFeeds(catalog=catalog, home_stock=feeds.home_stock, product_costs=feeds.product_costs, **dated)


def quarantine(catalog: DataFrame) -> DataFrame:
    """One row per quarantined file: feed, file_name, reason, line_count."""
    return catalog.where(F.col("reason").isNotNull()).select("feed", "file_name", "reason", "line_count")


def rejected_lines(feeds: Feeds, catalog: DataFrame, feed: str) -> DataFrame:
    """All lines of the quarantined files of one feed, with ``reject_reason``."""
    bad = catalog.where((F.col("feed") == feed) & F.col("reason").isNotNull()).select(
        "file_name", F.col("reason").alias("reject_reason"))
    return feeds.get(feed).join(bad, "file_name", "inner")
