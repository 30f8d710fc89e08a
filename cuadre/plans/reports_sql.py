"""Reference SQL (DuckDB dialect) for the exact reports.

Built on the chain's common table expressions in ``ledger_sql``. The
approximate reports (distinct orders, quantiles, heavy SKUs) and the audit
sample have no exact SQL; their tests check the stated error bounds instead.
"""

from __future__ import annotations

from cuadre.plans.ledger_sql import (_THROUGH_DEDUP, _THROUGH_LEDGER, DEMAND_CTE, LATEST_SNAPSHOT_CTE, NORMALIZED_CTE,
                                     PLAN_CTE, SETTLEMENT_CTE, STOCK_CTE, USABLE_CTES, with_chain)

_M = "DECIMAL(38,6)"


def _sum0(c: str) -> str:
    return f"CAST(coalesce(sum({c}), 0) AS {_M})"


MONTHLY_PNL_BY_CHANNEL_SQL = with_chain(*_THROUGH_LEDGER) + (
    "SELECT CAST(date_trunc('month', date_created) AS DATE) AS month, marketplace, count(DISTINCT order_id) AS orders, "
    "sum(quantity) AS units, "
    + ", ".join(f"{_sum0(src)} AS {name}" for name, src in (
        ("gross", "transaction_amount"), ("sale", "sale_amount"), ("fees", "marketplace_fee"),
        ("seller_shipping", "shipping_cost_by_seller"), ("buyer_shipping", "shipping_cost_by_customer"),
        ("coupons", "coupon_fee"), ("taxes", "taxes_amount"), ("net", "net_received_amount"),
        ("refunded", "amount_refunded"), ("product_cost", "product_cost")))
    + f", CAST({_sum0('net_received_amount')} - {_sum0('product_cost')} AS {_M}) AS margin "
    "FROM ledger GROUP BY 1, 2")

SKU_MARGIN_SQL = with_chain(*_THROUGH_LEDGER) + (
    f"SELECT SKU, count(*) AS rows, sum(quantity) AS units, {_sum0('net_received_amount')} AS net, "
    f"{_sum0('product_cost')} AS cost, count(*) FILTER (WHERE product_cost IS NULL) AS uncosted_rows, "
    f"CAST({_sum0('net_received_amount')} - {_sum0('product_cost')} AS {_M}) AS margin, "
    f"CASE WHEN {_sum0('net_received_amount')} <> 0 THEN CAST({_sum0('net_received_amount')} - {_sum0('product_cost')} "
    f"AS DOUBLE) / CAST({_sum0('net_received_amount')} AS DOUBLE) END AS margin_rate "
    "FROM ledger WHERE date_created >= DATE '2023-06-01' GROUP BY SKU")

REFUND_RATE_BY_SKU_SQL = with_chain(*_THROUGH_LEDGER) + (
    "SELECT SKU, count(*) AS rows, count(*) FILTER (WHERE amount_refunded IS NOT NULL AND amount_refunded <> 0) "
    "AS refunded_rows, CAST(count(*) FILTER (WHERE amount_refunded IS NOT NULL AND amount_refunded <> 0) AS DOUBLE) "
    f"/ count(*) AS refund_rate, {_sum0('amount_refunded')} AS refunded_amount, "
    "sum(quantity) FILTER (WHERE amount_refunded IS NOT NULL AND amount_refunded <> 0) AS refunded_units "
    "FROM ledger GROUP BY SKU")

UNREPORTED_ORDERS_SQL = with_chain(*_THROUGH_LEDGER) + (
    "SELECT order_id, pack_id, SKU, date_created, operation_id, status FROM ledger "
    "WHERE quantity = 0 AND operation_type IS DISTINCT FROM 'shipping'")

UNCOSTED_LISTINGS_SQL = with_chain(*_THROUGH_LEDGER) + (
    "SELECT item_id, count(*) AS rows, sum(quantity) AS units, max(date_created) AS last_sale FROM ledger l "
    "WHERE date_created >= DATE '2023-06-01' AND item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_costs c "
    "WHERE c.listing_number = l.item_id AND c.total_cost IS NOT NULL) GROUP BY item_id")

_SKU_NET = (f"sku_net AS (SELECT SKU, {_sum0('net_received_amount')} AS net, sum(quantity) AS units "
            "FROM ledger WHERE SKU IS NOT NULL GROUP BY SKU)")

TOP_SKUS_BY_NET_SQL = with_chain(*_THROUGH_LEDGER, _SKU_NET) + (
    "SELECT CAST(row_number() OVER (ORDER BY net DESC, SKU ASC) AS INTEGER) AS rank, SKU, net, units FROM sku_net "
    "ORDER BY net DESC, SKU ASC LIMIT 20")

SKU_ABC_CLASSES_SQL = with_chain(*_THROUGH_LEDGER, _SKU_NET) + (
    "SELECT SKU, net, cum_share, CASE WHEN cum_share <= 0.8 THEN 'A' WHEN cum_share <= 0.95 THEN 'B' ELSE 'C' END "
    "AS class FROM (SELECT SKU, net, CAST(sum(net) OVER (ORDER BY net DESC, SKU ASC ROWS BETWEEN UNBOUNDED PRECEDING "
    "AND CURRENT ROW) AS DOUBLE) / nullif(CAST(sum(net) OVER () AS DOUBLE), 0) AS cum_share FROM sku_net)")

WEEKLY_UNITS_BY_SKU_SQL = with_chain(*_THROUGH_LEDGER) + (
    "SELECT g.SKU, g.week, coalesce(w.units, 0.0) AS units, coalesce(w.rows, 0) AS rows FROM ("
    "SELECT SKU, CAST(unnest(generate_series(min(date_trunc('week', date_created)), "
    "(SELECT max(date_trunc('week', date_created)) FROM ledger), INTERVAL 7 DAY)) AS DATE) AS week "
    "FROM ledger WHERE SKU IS NOT NULL GROUP BY SKU) g LEFT JOIN (SELECT SKU, CAST(date_trunc('week', date_created) AS DATE) "
    "AS week, sum(quantity) AS units, count(*) AS rows FROM ledger WHERE SKU IS NOT NULL GROUP BY 1, 2) w "
    "ON w.SKU = g.SKU AND w.week = g.week")

_LATEST = (
    "latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY operation_id "
    "ORDER BY file_date DESC, file_name DESC, line_no DESC) AS rn FROM dedup) WHERE rn = 1)")

LATEST_OPERATION_STATE_SQL = with_chain(*_THROUGH_DEDUP, _LATEST) + "SELECT * FROM latest"

PAYMENT_STATUS_BY_MONTH_SQL = with_chain(*_THROUGH_DEDUP, _LATEST) + (
    "SELECT month, status, operations, amount, CAST(operations AS DOUBLE) / sum(operations) OVER (PARTITION BY month) "
    f"AS share FROM (SELECT CAST(date_trunc('month', date_created) AS DATE) AS month, status, count(*) AS operations, "
    f"{_sum0('transaction_amount')} AS amount FROM latest WHERE operation_type IS DISTINCT FROM 'shipping' GROUP BY 1, 2)")

UNSETTLED_PAYMENTS_SQL = with_chain(*_THROUGH_DEDUP, _LATEST) + (
    "SELECT operation_id, external_reference, order_id, SKU, date_created, transaction_amount, file_date FROM latest l "
    "WHERE status = 'approved' AND operation_type IS DISTINCT FROM 'shipping' "
    "AND NOT EXISTS (SELECT 1 FROM u_stl s WHERE s.SOURCE_ID = l.operation_id)")

SETTLEMENT_AMOUNT_MISMATCH_SQL = with_chain(*_THROUGH_DEDUP, _LATEST, SETTLEMENT_CTE) + (
    "SELECT * FROM (SELECT l.operation_id, s.file_name, s.line_no, CASE "
    "WHEN s.TRANSACTION_AMOUNT IS NULL OR s.TRANSACTION_AMOUNT = 0 THEN 'no_gross' "
    "WHEN s.TRANSACTION_AMOUNT < l.transaction_amount THEN 'gross_below_sale' "
    "WHEN l.marketplace_fee <> 0 AND l.marketplace_fee <> -s.MKP_FEE_AMOUNT THEN 'fee_differs' END AS reason, "
    "l.transaction_amount AS sale_amount, s.TRANSACTION_AMOUNT AS settled_gross, l.marketplace_fee AS fee, "
    "-s.MKP_FEE_AMOUNT AS settled_fee FROM latest l JOIN stl s ON s.SOURCE_ID = l.operation_id "
    "WHERE l.status = 'approved' AND l.operation_type IS DISTINCT FROM 'shipping') WHERE reason IS NOT NULL")

ORPHAN_SHIPPING_ROWS_SQL = with_chain(*_THROUGH_DEDUP) + (
    "SELECT operation_id, external_reference, date_created, shipping_cost, file_name, line_no FROM dedup s "
    "WHERE operation_type = 'shipping' AND status IS DISTINCT FROM 'refunded' AND NOT EXISTS (SELECT 1 FROM dedup x "
    "WHERE x.status IS DISTINCT FROM 'refunded' AND x.operation_type IS DISTINCT FROM 'shipping' "
    "AND x.external_reference IS NOT DISTINCT FROM s.external_reference)")

LATE_REFUNDS_SQL = with_chain(*_THROUGH_DEDUP) + (
    "SELECT operation_id, arg_min({'s': status}, (file_date, file_name, line_no)).s AS first_status, "
    "arg_min(file_date, (file_date, file_name, line_no)) AS first_file_date, "
    "min(file_date) FILTER (WHERE status = 'refunded') AS refund_file_date, "
    "arg_max({'a': amount_refunded}, (file_date, file_name, line_no)) FILTER (WHERE status = 'refunded').a "
    "AS amount_refunded "
    "FROM dedup GROUP BY operation_id HAVING min(file_date) FILTER (WHERE status IS DISTINCT FROM 'refunded') "
    "< max(file_date) FILTER (WHERE status = 'refunded')")

STATUS_CHANGES_ACROSS_EXPORTS_SQL = with_chain(*_THROUGH_DEDUP) + (
    "SELECT operation_id, string_agg(s, '>' ORDER BY file_date, file_name, line_no) FILTER (WHERE changed) AS path, "
    "count(*) AS versions, min(file_date) AS first_file_date, max(file_date) AS last_file_date FROM ("
    "SELECT *, coalesce(status, 'null') AS s, coalesce(status, 'null') IS DISTINCT FROM lag(coalesce(status, 'null')) "
    "OVER (PARTITION BY operation_id ORDER BY file_date, file_name, line_no) AS changed FROM dedup) "
    "GROUP BY operation_id HAVING count(*) FILTER (WHERE changed) >= 2")

EXPORT_LAG_PROFILE_SQL = with_chain(USABLE_CTES, NORMALIZED_CTE) + (
    "SELECT lag_days, count(*) AS operations, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share FROM ("
    "SELECT operation_id, CAST(arg_min(file_date, (file_date, file_name, line_no)) - "
    "arg_min(date_created, (file_date, file_name, line_no)) AS INTEGER) AS lag_days FROM norm GROUP BY operation_id) "
    "GROUP BY lag_days")

SKU_TEXT_MISMATCH_SQL = with_chain(USABLE_CTES, NORMALIZED_CTE) + (
    "SELECT t.SKU, min(h.sku) AS matched_sku, t.lines FROM (SELECT SKU, count(*) AS lines FROM norm "
    "WHERE SKU IS NOT NULL GROUP BY SKU) t JOIN (SELECT DISTINCT sku FROM home_stock WHERE sku IS NOT NULL) h "
    "ON upper(regexp_replace(t.SKU, '^\\s+|\\s+$', '', 'g')) = upper(regexp_replace(h.sku, '^\\s+|\\s+$', '', 'g')) "
    "WHERE t.SKU NOT IN (SELECT sku FROM home_stock WHERE sku IS NOT NULL) GROUP BY t.SKU, t.lines")

PACK_SUMMARY_SQL = with_chain(USABLE_CTES, SETTLEMENT_CTE) + (
    "SELECT PACK_ID, count(DISTINCT ORDER_ID) AS orders, count(DISTINCT SOURCE_ID) AS operations, count(*) AS lines, "
    f"{_sum0('TRANSACTION_AMOUNT')} AS gross FROM stl WHERE PACK_ID IS NOT NULL GROUP BY PACK_ID")

DUPLICATE_SETTLEMENT_MOVEMENTS_SQL = with_chain(USABLE_CTES, SETTLEMENT_CTE) + (
    f"SELECT SOURCE_ID, count(*) AS lines, {_sum0('TRANSACTION_AMOUNT')} AS gross, "
    "string_agg(DISTINCT TRANSACTION_TYPE, ',' ORDER BY TRANSACTION_TYPE) AS types FROM stl GROUP BY SOURCE_ID "
    "HAVING count(*) >= 2")

WAREHOUSE_ONLY_CODES_SQL = with_chain(USABLE_CTES, LATEST_SNAPSHOT_CTE) + (
    "SELECT ml_code, count(*) AS lines, coalesce(sum(stock_total), 0.0) AS stock FROM snap "
    "WHERE ml_code NOT IN (SELECT sku FROM home_stock WHERE sku IS NOT NULL) GROUP BY ml_code")

_SNAPSHOT_STOCK = (
    "snap_stock AS (SELECT ml_code, file_date, sum(stock_total) AS stock FROM u_wh w WHERE file_name = "
    "(SELECT max(file_name) FROM u_wh x WHERE x.file_date = w.file_date) GROUP BY ml_code, file_date)")

STOCK_SNAPSHOT_HISTORY_SQL = with_chain(USABLE_CTES, _SNAPSHOT_STOCK) + (
    "SELECT ml_code, file_date, stock, stock - lag(stock) OVER (PARTITION BY ml_code ORDER BY file_date) AS change "
    "FROM snap_stock")

STOCK_VALUATION_SQL = with_chain(USABLE_CTES, LATEST_SNAPSHOT_CTE, STOCK_CTE) + (
    "SELECT s.sku, s.listing_id, s.Total, c.total_cost AS unit_cost, "
    f"CAST(round(s.Total * CAST(c.total_cost AS DOUBLE), 6) AS {_M}) AS value "
    "FROM stock s LEFT JOIN product_costs c ON c.listing_number = trim(s.listing_id, 'MCO')")

_PLAN = (*_THROUGH_LEDGER, LATEST_SNAPSHOT_CTE, STOCK_CTE, DEMAND_CTE, PLAN_CTE)

INVENTORY_BUCKET_SUMMARY_SQL = with_chain(*_PLAN) + (
    "SELECT inventory_time_group, count(*) AS rows, coalesce(sum(Total), 0.0) AS units, sum(suggested_order) AS suggested, "
    "sum(units_sold) AS units_sold FROM plan GROUP BY inventory_time_group")

STOCKOUT_RISK_SQL = with_chain(*_PLAN) + (
    "SELECT sku, Total, units_sold, days_of_inv, suggested_order, inventory_time_group FROM plan "
    "WHERE units_sold > 0 AND days_of_inv <= 20")


# Components need a fixed point, which the reference query reaches by
# repeated relabelling in a recursive CTE over node pairs.
REFERENCE_CLUSTERS_SQL = with_chain(*_THROUGH_DEDUP, SETTLEMENT_CTE) + (
    ", nodes AS (SELECT DISTINCT operation_id AS node FROM dedup), "
    "links AS (SELECT DISTINCT operation_id AS node, 'r:' || external_reference AS key FROM dedup "
    "WHERE external_reference IS NOT NULL UNION SELECT DISTINCT operation_id, 'o:' || order_id FROM dedup "
    "WHERE order_id IS NOT NULL UNION SELECT DISTINCT SOURCE_ID, 'p:' || PACK_ID FROM stl "
    "WHERE PACK_ID IS NOT NULL AND SOURCE_ID IN (SELECT node FROM nodes)), "
    "pairs AS (SELECT DISTINCT a.node AS a, b.node AS b FROM links a JOIN links b ON a.key = b.key), "
    "reach AS (SELECT * FROM (WITH RECURSIVE r(node, comp) AS (SELECT node, node FROM nodes UNION "
    "SELECT p.b, r.comp FROM r JOIN pairs p ON p.a = r.node) SELECT node, min(comp) AS cluster_id FROM r "
    "GROUP BY node)) "
    "SELECT node AS operation_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM reach")

CHANNEL_FEE_RATES_SQL = with_chain(*_THROUGH_LEDGER) + (
    "SELECT month, marketplace, orders, gross, fees, seller_shipping, net, "
    "CASE WHEN gross <> 0 THEN CAST(fees AS DOUBLE) / CAST(gross AS DOUBLE) END AS fee_rate, "
    "CASE WHEN gross <> 0 THEN CAST(seller_shipping AS DOUBLE) / CAST(gross AS DOUBLE) END AS shipping_rate, "
    "CASE WHEN gross <> 0 THEN CAST(net AS DOUBLE) / CAST(gross AS DOUBLE) END AS net_rate FROM ("
    "SELECT CAST(date_trunc('month', date_created) AS DATE) AS month, marketplace, count(DISTINCT order_id) AS orders, "
    + ", ".join(f"{_sum0(src)} AS {name}" for name, src in (
        ("gross", "transaction_amount"), ("fees", "marketplace_fee"), ("seller_shipping", "shipping_cost_by_seller"),
        ("net", "net_received_amount")))
    + " FROM ledger WHERE amount_refunded = 0 GROUP BY 1, 2)")
