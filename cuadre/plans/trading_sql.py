"""Reference SQL (DuckDB dialect) for the shop's reports."""

from __future__ import annotations

from cuadre.plans.ledger_sql import (_THROUGH_DEDUP, _THROUGH_LEDGER, DEMAND_CTE, LATEST_SNAPSHOT_CTE, SETTLEMENT_CTE, with_chain)
from cuadre.plans.reports_sql import _LATEST

_SALES = "sales AS (SELECT * FROM latest WHERE status = 'approved' AND operation_type IS DISTINCT FROM 'shipping')"

PURCHASE_ORDERS_SQL = with_chain(*_THROUGH_LEDGER, LATEST_SNAPSHOT_CTE, DEMAND_CTE) + """
SELECT provider, SKU, order_units, unit_cost, CAST(order_units * unit_cost AS DECIMAL(38,2)) AS order_cost FROM (
  SELECT provider, sku AS SKU, unit_cost, CAST(CASE WHEN wanted - floor(wanted) < 0.000001 THEN floor(wanted) ELSE ceil(wanted) END AS BIGINT) AS order_units
  FROM (
    SELECT h.*, CASE WHEN stock IS NULL THEN 0.0 ELSE greatest(sold / 30.0 * 60.0 - greatest(stock - sold / 30.0 * 20.0, 0.0), 0.0) END AS wanted
    FROM (
      SELECT sku, min(provider) AS provider,
        sum(home_units) + coalesce((SELECT sum(stock_total) FROM snap WHERE ml_code = home_stock.sku), 0.0) AS stock,
        coalesce((SELECT max(units_sold) FROM demand WHERE demand.SKU = home_stock.sku), 0.0) AS sold,
        (SELECT max(total_cost) FROM product_costs c JOIN home_stock o ON c.listing_number = trim(o.listing_id, 'MCO') WHERE o.sku = home_stock.sku) AS unit_cost
      FROM home_stock WHERE sku IS NOT NULL GROUP BY sku) h))
WHERE order_units > 0"""

_BALANCES = """lines AS (
  SELECT SOURCE_ID, CAST(try_strptime(SETTLEMENT_DATE, '%Y-%m-%d') AS DATE) AS day, coalesce(SETTLEMENT_NET_AMOUNT, 0) AS paid
  FROM stl WHERE try_strptime(SETTLEMENT_DATE, '%Y-%m-%d') IS NOT NULL AND SOURCE_ID IN (SELECT operation_id FROM sales)),
moves AS (
  SELECT date_created AS day, coalesce(net_received_amount, 0) AS sold, 0 AS settled, 0 AS paid FROM sales
  UNION ALL SELECT min(l.day), 0, coalesce(any_value(s.net_received_amount), 0), 0 FROM sales s JOIN lines l ON l.SOURCE_ID = s.operation_id GROUP BY s.operation_id
  UNION ALL SELECT day, 0, 0, paid FROM lines),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(day)), date_trunc('month', max(day)), INTERVAL 1 MONTH)) AS DATE) AS month FROM moves),
totals AS (
  SELECT month, coalesce(sum(sold), 0) AS sold, coalesce(sum(settled), 0) AS settled, coalesce(sum(paid), 0) AS paid_out
  FROM months LEFT JOIN moves ON date_trunc('month', day) = month GROUP BY month)"""

RECEIVABLES_BY_MONTH_SQL = with_chain(*_THROUGH_DEDUP, _LATEST, SETTLEMENT_CTE, _SALES, _BALANCES) + """
SELECT month, CAST(sum(sold - settled) OVER (ORDER BY month) - sold + settled AS DECIMAL(38,2)) AS opening, CAST(sold AS DECIMAL(38,2)) AS sold,
  CAST(settled AS DECIMAL(38,2)) AS settled, CAST(sum(sold - settled) OVER (ORDER BY month) AS DECIMAL(38,2)) AS closing, CAST(paid_out AS DECIMAL(38,2)) AS paid_out
FROM totals"""

_CARTS = r"""items AS (
  SELECT DISTINCT external_reference AS cart, upper(regexp_replace(SKU, '^\s+|\s+$', '', 'g')) AS sku FROM sales
  WHERE external_reference IS NOT NULL AND regexp_replace(SKU, '^\s+|\s+$', '', 'g') <> ''),
held AS (SELECT sku, count(*) AS n FROM items GROUP BY sku), total AS (SELECT count(DISTINCT cart) AS n FROM items)"""

SOLD_TOGETHER_SQL = with_chain(*_THROUGH_DEDUP, _LATEST, _SALES, _CARTS) + """
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS carts, any_value(na.n) AS carts_a, any_value(nb.n) AS carts_b,
  CAST(count(*) AS DOUBLE) * any_value(total.n) / (CAST(any_value(na.n) AS DOUBLE) * any_value(nb.n)) AS lift
FROM items a JOIN items b ON a.cart = b.cart AND a.sku < b.sku JOIN held na ON na.sku = a.sku JOIN held nb ON nb.sku = b.sku, total GROUP BY 1, 2"""
