"""Reference SQL (DuckDB dialect) for the drop-folder manifest, readiness and archive."""

from __future__ import annotations

from cuadre.config import DROP_FOLDER, FEED_FILES
from cuadre.plans.ledger_sql import CATALOG_CTE, file_date_sql, with_chain

_FEED_CASE = "CASE " + " ".join(
    f"WHEN starts_with(file_name, '{prefix}') AND ends_with(file_name, '.{ext}') THEN '{feed}'"
    for feed, prefix, ext in FEED_FILES) + " END"
_DATE_CASE = "CASE feed " + " ".join(
    f"WHEN '{feed}' THEN {file_date_sql(feed)}" for feed in ("activities", "settlement", "sales_report",
                                                               "warehouse_stock")) + " END"

MANIFEST_CTE = (
    f"manifest AS (SELECT file_name, feed, {_DATE_CASE} AS file_date, size_bytes, "
    "CAST(modified_at AS TIMESTAMP) AS modified_at FROM (SELECT *, "
    f"{_FEED_CASE} AS feed FROM (SELECT substr(path, {len(DROP_FOLDER) + 1}) AS file_name, size_bytes, modified_at "
    f"FROM drop_files WHERE starts_with(path, '{DROP_FOLDER}'))) WHERE feed IS NOT NULL "
    "AND strpos(file_name, '/') = 0 AND length(file_name) > 0)")

FEED_MANIFEST_SQL = with_chain(MANIFEST_CTE) + "SELECT * FROM manifest"

FEED_READINESS_SQL = with_chain(MANIFEST_CTE, CATALOG_CTE) + (
    ", usable AS (SELECT m.*, coalesce(c.line_count, 0) AS lines FROM manifest m LEFT JOIN catalog c "
    "ON c.feed = m.feed AND c.file_name = m.file_name WHERE (m.feed NOT IN ('activities', 'settlement', "
    "'sales_report', 'warehouse_stock') OR m.file_date IS NOT NULL) AND c.reason IS NULL) "
    "SELECT (count(*) FILTER (WHERE feed = 'activities' AND lines > 0) > 0 "
    "AND count(*) FILTER (WHERE feed = 'settlement') > 0 AND count(*) FILTER (WHERE feed = 'sales_report') > 0 "
    "AND count(*) FILTER (WHERE feed = 'product_costs') > 0) AS sales_ready, "
    "(count(*) FILTER (WHERE feed = 'home_stock') > 0 AND count(*) FILTER (WHERE feed = 'warehouse_stock') > 0) "
    "AS inventory_ready, count(*) FILTER (WHERE feed = 'activities') AS activities_files, "
    "count(*) FILTER (WHERE feed = 'settlement') AS settlement_files, "
    "count(*) FILTER (WHERE feed = 'sales_report') AS sales_report_files, "
    "count(*) FILTER (WHERE feed = 'warehouse_stock') AS warehouse_files FROM usable")

RAW_ARCHIVE_SQL = with_chain(CATALOG_CTE) + (
    "SELECT feed, file_date, file_name, line_count FROM catalog WHERE reason IS NULL")
