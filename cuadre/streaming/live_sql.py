"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs.

A stream's final result must equal a batch computation over the whole
input; these queries state that batch computation.
"""

from __future__ import annotations

from cuadre.plans.ledger_sql import NORMALIZED_CTE, SETTLEMENT_CTE, USABLE_CTES, with_chain

_BUSINESS = ("date_created, time_created, item_id, reason, external_reference, SKU, operation_id, status, "
             "status_detail, operation_type, transaction_amount, marketplace_fee, shipping_cost, coupon_fee, "
             "net_received_amount, payment_type, amount_refunded, order_id, shipment_status")

_LATEST_OP = (
    "latest_op AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY operation_id "
    "ORDER BY file_date DESC, file_name DESC, line_no DESC) AS rn FROM norm) WHERE rn = 1)")

STREAMING_ACTIVITY_DEDUPE_SQL = with_chain(USABLE_CTES, NORMALIZED_CTE) + (
    f"SELECT {_BUSINESS}, min(file_date) AS first_file_date, max(file_date) AS last_file_date, count(*) AS copies "
    f"FROM norm GROUP BY {_BUSINESS}")

STREAMING_DAILY_SALES_SQL = with_chain(USABLE_CTES, NORMALIZED_CTE, _LATEST_OP) + (
    "SELECT date_created, count(*) AS operations, count(*) FILTER (WHERE status = 'approved') AS approved, "
    "CAST(coalesce(sum(transaction_amount) FILTER (WHERE status = 'approved'), 0) AS DECIMAL(38,6)) AS approved_amount, "
    "count(*) FILTER (WHERE status = 'refunded') AS refunded, "
    "count(*) FILTER (WHERE status IS NULL OR status NOT IN ('approved', 'refunded')) AS other "
    "FROM latest_op WHERE operation_type IS DISTINCT FROM 'shipping' GROUP BY date_created")

STREAMING_SETTLEMENT_MATCH_SQL = with_chain(USABLE_CTES, NORMALIZED_CTE, _LATEST_OP, SETTLEMENT_CTE) + (
    "SELECT o.operation_id, o.status, count(s.SOURCE_ID) AS settled_lines, "
    "CAST(sum(s.TRANSACTION_AMOUNT) AS DECIMAL(38,6)) AS settled_gross, min(s.file_date) AS first_settled_file_date "
    "FROM latest_op o LEFT JOIN stl s ON s.SOURCE_ID = o.operation_id "
    "WHERE o.operation_type IS DISTINCT FROM 'shipping' AND o.status IS DISTINCT FROM 'refunded' "
    "GROUP BY o.operation_id, o.status")

STREAMING_STOCK_ALERTS_SQL = with_chain(USABLE_CTES) + (
    ", snap_stock AS (SELECT ml_code, file_date, sum(stock_total) AS stock FROM u_wh w WHERE file_name = "
    "(SELECT max(file_name) FROM u_wh x WHERE x.file_date = w.file_date) GROUP BY ml_code, file_date) "
    "SELECT ml_code, file_date, previous_date, previous_stock FROM (SELECT ml_code, file_date, stock, "
    "lag(file_date) OVER (PARTITION BY ml_code ORDER BY file_date) AS previous_date, "
    "lag(stock) OVER (PARTITION BY ml_code ORDER BY file_date) AS previous_stock FROM snap_stock) "
    "WHERE stock = 0 AND previous_stock > 0")
