"""Reference SQL (DuckDB dialect) for the history-aware jobs: new sales after a cut, plan backtest."""

from __future__ import annotations

from cuadre.plans.ledger_sql import (_THROUGH_LEDGER, DEDUPED_CTE, ENRICHED_CTE, ALLOCATED_CTE,
                                     LEDGER_CTE, LIVE_CTE, NORMALIZED_CTE, OVERRIDDEN_CTE, QUANTIFIED_CTE,
                                     RECONCILED_CTE, REPORT_CTE, ROLLED_CTE, SETTLEMENT_CTE, usable_ctes, with_chain)

_HISTORY_CHAIN = (usable_ctes("2024-01-01"), NORMALIZED_CTE, DEDUPED_CTE, SETTLEMENT_CTE, ENRICHED_CTE, ALLOCATED_CTE,
                  RECONCILED_CTE, REPORT_CTE, LIVE_CTE, QUANTIFIED_CTE, OVERRIDDEN_CTE, ROLLED_CTE, LEDGER_CTE)

NEW_SALES_ANTI_JOIN_SQL = with_chain(*_HISTORY_CHAIN) + (
    "SELECT a.* FROM activities a JOIN catalog c ON c.feed = 'activities' AND c.file_name = a.file_name "
    "AND c.reason IS NULL AND c.file_date >= DATE '2024-01-01' WHERE NOT EXISTS (SELECT 1 FROM ledger l "
    "WHERE l.external_reference IS NOT DISTINCT FROM a.external_reference)")

_SNAPSHOTS = (
    "snaps AS (SELECT file_date AS snapshot_date, max(file_name) AS file_name FROM catalog "
    "WHERE feed = 'warehouse_stock' AND reason IS NULL GROUP BY file_date), "
    "stock_at AS (SELECT s.snapshot_date, h.sku, h.listing_id, h.provider, h.title, h.reference, h.detail, h.state, "
    "h.home_units, coalesce(w.stock_total, 0) AS stock_total, coalesce(w.stock_total, 0) + h.home_units AS Total "
    "FROM home_stock h CROSS JOIN snaps s LEFT JOIN u_wh w ON w.file_name = s.file_name AND w.ml_code = h.sku), "
    "last_at AS (SELECT s.snapshot_date, l.SKU, max(l.date_created) AS date_last_sale FROM snaps s JOIN ledger l "
    "ON l.date_created <= s.snapshot_date GROUP BY 1, 2), "
    "demand_at AS (SELECT a.snapshot_date, a.SKU, CASE WHEN a.SKU IS NULL THEN 0.0 ELSE coalesce((SELECT "
    "CAST(sum(l.quantity) AS DOUBLE) FROM ledger l WHERE l.SKU = a.SKU AND l.date_created BETWEEN "
    "CAST(a.date_last_sale - INTERVAL 30 DAY AS DATE) AND a.date_last_sale), 0.0) END AS units_sold, "
    "a.date_last_sale, CAST(a.date_last_sale - INTERVAL 30 DAY AS DATE) AS start_date_range FROM last_at a), "
    "p0 AS (SELECT st.*, coalesce(d.units_sold, 0.0) AS units_sold, d.date_last_sale, d.start_date_range "
    "FROM stock_at st LEFT JOIN demand_at d ON d.snapshot_date = st.snapshot_date AND d.SKU IS NOT DISTINCT FROM st.sku), "
    "p1 AS (SELECT *, units_sold / 30.0 AS daily_avg FROM p0), "
    "p2 AS (SELECT *, CASE WHEN daily_avg = 0 THEN (CASE WHEN Total = 0 THEN 0.0 ELSE 365.0 END) "
    "WHEN Total IS NULL THEN 365.0 ELSE least(Total / daily_avg, 365.0) END AS days_of_inv, "
    "daily_avg * 60.0 AS \"60_days_inv\", daily_avg * 20.0 AS sales_until_arrival FROM p1), "
    "p3 AS (SELECT *, Total - sales_until_arrival AS units_avl_lt FROM p2)")

INVENTORY_PLAN_AS_OF_SNAPSHOTS_SQL = with_chain(*_THROUGH_LEDGER, _SNAPSHOTS) + (
    "SELECT snapshot_date, sku, listing_id, provider, title, reference, detail, state, home_units, stock_total, Total, "
    "units_sold, date_last_sale, start_date_range, daily_avg, days_of_inv, \"60_days_inv\", sales_until_arrival, "
    "units_avl_lt, CASE WHEN units_avl_lt IS NULL THEN 0.0 ELSE greatest(\"60_days_inv\" - greatest(units_avl_lt, 0.0), "
    "0.0) END AS suggested_order, CASE WHEN days_of_inv = 0 THEN 'agotado' WHEN days_of_inv <= 7 THEN '0 - 7 días' "
    "WHEN days_of_inv <= 15 THEN '7 - 15 días' WHEN days_of_inv <= 30 THEN '15 - 30 días' "
    "WHEN days_of_inv <= 60 THEN '1 - 2 meses' WHEN days_of_inv <= 90 THEN '2 - 3 meses' "
    "WHEN days_of_inv <= 180 THEN '3 - 6 meses' ELSE '> 6 meses' END AS inventory_time_group FROM p3")

