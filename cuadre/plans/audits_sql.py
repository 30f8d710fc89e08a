"""Reference SQL (DuckDB dialect) for the checks of the books against each other."""

from __future__ import annotations

from cuadre.plans.ledger_sql import ORDER_ROLLUP_SQL, SALES_LEDGER_SQL, SALES_REPORT_DEDUPE_SQL
from cuadre.plans.reports_sql import STOCK_SNAPSHOT_HISTORY_SQL

WAREHOUSE_MOVEMENT_AUDIT_SQL = f"""
WITH led AS MATERIALIZED ({SALES_LEDGER_SQL}), hist AS MATERIALIZED ({STOCK_SNAPSHOT_HISTORY_SQL}),
spans AS (SELECT ml_code, file_date, lag(file_date) OVER w AS previous_date, lag(stock) OVER w AS opening, stock AS closing
          FROM hist WINDOW w AS (PARTITION BY ml_code ORDER BY file_date)),
sold AS (SELECT s.*, coalesce((SELECT sum(quantity) FROM led WHERE SKU = s.ml_code AND date_created > s.previous_date
                               AND date_created <= s.file_date), 0) AS units_sold FROM spans s WHERE previous_date IS NOT NULL)
SELECT ml_code, file_date, previous_date, opening, closing, units_sold, closing - opening + units_sold AS unexplained FROM sold"""

SALES_REPORT_RECONCILIATION_SQL = f"""
WITH led AS MATERIALIZED ({ORDER_ROLLUP_SQL}), 
rep AS MATERIALIZED (SELECT DISTINCT kept.sale_number, total FROM ({SALES_REPORT_DEDUPE_SQL}) AS kept JOIN sales_report USING (file_name, line_no)),
numbered AS (SELECT CASE WHEN order_id IN (SELECT sale_number FROM rep) THEN order_id
                         WHEN pack_id IN (SELECT sale_number FROM rep) THEN pack_id ELSE order_id END AS number, net_received_amount AS net FROM led),
booked AS (SELECT number, count(*) AS n, coalesce(sum(net), 0) AS net FROM numbered GROUP BY number),
sides AS (SELECT coalesce(sale_number, number) AS sale_number, sale_number IS NOT NULL AS reported, total AS report_total,
                 coalesce(n, 0) AS ledger_rows, CAST(coalesce(net, 0) AS DECIMAL(38,6)) AS ledger_net,
                 CAST(coalesce(total, 0) - coalesce(net, 0) AS DECIMAL(38,6)) AS difference
          FROM booked FULL JOIN rep ON number = sale_number)
SELECT sale_number, CASE WHEN ledger_rows = 0 THEN 'only_report' WHEN NOT reported THEN 'only_ledger'
                         WHEN difference = 0 THEN 'equal' ELSE 'differs' END AS status, report_total, ledger_rows, ledger_net, difference FROM sides"""
