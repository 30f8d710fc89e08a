"""Date parsing for purchase timestamps and export file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadre.config import SPANISH_MONTHS

# Purchase timestamps are day/month/year hour:minute:second, with one- or
# two-digit day, month, hour and minute.
PURCHASE_TIMESTAMP_FORMAT = "d/M/yyyy H:m:s"
PURCHASE_TIMESTAMP_SHAPE = "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{2}$"

# File-name date patterns of the four dated feeds.
ACTIVITIES_NAME_PATTERN = r"-([0-9]{14})-"
SETTLEMENT_NAME_PATTERN = r"-([0-9]{4})-([0-9]{2})-([0-9]{1,2})"
WAREHOUSE_NAME_PATTERN = r"_([0-9]{1,2})-([0-9]{2})-([0-9]{4})_"
SALES_REPORT_NAME_PATTERN = r"_([0-9]+)_de_(\p{Ll}+)_de_([0-9]{4})"


def purchase_timestamp(raw: Column) -> Column:
    """Parse an activities ``date_created`` text; null when it is not a valid datetime."""
    return F.when(raw.rlike(PURCHASE_TIMESTAMP_SHAPE), F.try_to_timestamp(raw, F.lit(PURCHASE_TIMESTAMP_FORMAT)))


def time_of_day(ts: Column) -> Column:
    """Zero-padded ``HH:mm:ss`` of a timestamp (sorts like the time itself)."""
    return F.date_format(ts, "HH:mm:ss")


def _spanish_month_number(name: Column) -> Column:
    pairs = []
    for number, month in enumerate(SPANISH_MONTHS, start=1):
        pairs += [F.lit(month), F.lit(f"{number:02d}")]
    return F.try_element_at(F.create_map(*pairs), name)


def activities_file_date(name: Column) -> Column:
    """Date of the 14-digit ``yyyyMMddHHmmss`` stamp in an activities file name."""
    stamp = F.regexp_extract(name, ACTIVITIES_NAME_PATTERN, 1)
    return F.to_date(F.try_to_timestamp(stamp, F.lit("yyyyMMddHHmmss")))


def settlement_file_date(name: Column) -> Column:
    """``-YYYY-MM-D`` in a settlement file name, the day one or two digits."""
    parts = [F.regexp_extract(name, SETTLEMENT_NAME_PATTERN, i) for i in (1, 2, 3)]
    return F.try_to_date(F.concat_ws("-", *parts), "yyyy-MM-d")


def warehouse_file_date(name: Column) -> Column:
    """``_D-MM-YYYY_`` in a warehouse snapshot name, read by its separators."""
    day, month, year = [F.regexp_extract(name, WAREHOUSE_NAME_PATTERN, i) for i in (1, 2, 3)]
    return F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-MM-d")


def sales_report_file_date(name: Column) -> Column:
    """``_D_de_<mes>_de_YYYY`` in a sales-report name, the month a Spanish name."""
    day, month, year = [F.regexp_extract(name, SALES_REPORT_NAME_PATTERN, i) for i in (1, 2, 3)]
    number = _spanish_month_number(month)
    return F.when(number.isNotNull(),
                  F.try_to_date(F.concat_ws("-", year, number, day), "yyyy-MM-d"))


FILE_DATE_BY_FEED = {
    "activities": activities_file_date,
    "settlement": settlement_file_date,
    "sales_report": sales_report_file_date,
    "warehouse_stock": warehouse_file_date,
}


def file_date(feed: str, name: Column) -> Column:
    """Export date of a file of the given dated feed, or null."""
    return FILE_DATE_BY_FEED[feed](name)


def month_start(day: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(day, "month")


def week_start(day: Column) -> Column:
    """Monday of the week of a date."""
    return F.date_trunc("week", day).cast("date")
