"""Small feed folders built row by row for tests.

All values are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from cuadre import schemas

ACTIVITY_FIELDS = schemas.ACTIVITIES.fieldNames()


def money(v):
    return None if v is None else Decimal(str(v)).quantize(Decimal("0.01"))


def activity(date, item, sku, ref, op, status, kind, amount, fee, ship, coupon, net, pay, refunded, order,
             file_name="activities-collection-20230710083000-a.csv", line_no=None, reason="Producto",
             status_detail="accredited", shipment_status="delivered"):
    return dict(date_created=date, item_id=item, reason=reason, external_reference=ref,
                seller_custom_field=sku, operation_id=op, status=status, status_detail=status_detail,
                operation_type=kind, transaction_amount=money(amount), marketplace_fee=money(fee),
                shipping_cost=money(ship), coupon_fee=money(coupon), net_received_amount=money(net),
                payment_type=pay, amount_refunded=money(refunded), order_id=order,
                shipment_status=shipment_status, file_name=file_name, line_no=line_no)


def settlement(source, gross, taxes, pack, fee, file_name="settlement-report-2023-07-10-a.xlsx", line_no=None,
               ref=None, order=None, kind="SETTLEMENT"):
    return dict(SOURCE_ID=source, EXTERNAL_REFERENCE=ref, ORDER_ID=order, PACK_ID=pack,
                ORIGIN_DATE="2023-07-01T10:00:00.000-05:00", SETTLEMENT_DATE="2023-07-15",
                TRANSACTION_TYPE=kind, PAYMENT_METHOD="visa", TRANSACTION_AMOUNT=money(gross),
                TAXES_AMOUNT=money(taxes), MKP_FEE_AMOUNT=money(fee), SETTLEMENT_NET_AMOUNT=None,
                SETTLEMENT_CURRENCY="COP", file_name=file_name, line_no=line_no)


def report(sale, units, channel, file_name="Ventas_CO_10_de_julio_de_2023_a.xlsx", line_no=None):
    empty = {f: None for f in schemas.SALES_REPORT.fieldNames()}
    empty.update(sale_number=sale, units=None if units is None else float(units), sales_channel=channel,
                 file_name=file_name, line_no=line_no, sale_date="10 de julio de 2023 10:00 hs.")
    return empty


def warehouse(code, stock, file_name="Stock_general_Full_10-07-2023_a.xlsx", line_no=None):
    return dict(ml_code=code, listing_id=None, stock_total=None if stock is None else float(stock),
                sellable=None, not_sellable=None, file_name=file_name, line_no=line_no)


def home(sku, units, listing=None):
    return dict(sku=sku, listing_id=listing, provider="P", title="T", reference="R", detail=None,
                state="Activo", home_units=None if units is None else float(units))


def cost(listing, value):
    return dict(listing_number=listing, total_cost=money(value))


def _number_lines(rows):
    counters = {}
    out = []
    for r in rows:
        r = dict(r)
        if "line_no" in r and r["line_no"] is None:
            counters[r["file_name"]] = counters.get(r["file_name"], 1) + 1
            r["line_no"] = counters[r["file_name"]]
        out.append(r)
    return out


def write_feeds(spark, activities=(), settlement_rows=(), report_rows=(), warehouse_rows=(), home_rows=(),
                cost_rows=(), drop_rows=None, folder=None) -> str:
    """Write a feed folder of Parquet tables and return its path."""
    folder = folder or tempfile.mkdtemp(prefix="cuadre-feeds-")
    tables = {
        "activities": (activities, schemas.ACTIVITIES),
        "settlement": (settlement_rows, schemas.SETTLEMENT),
        "sales_report": (report_rows, schemas.SALES_REPORT),
        "warehouse_stock": (warehouse_rows, schemas.WAREHOUSE_STOCK),
        "home_stock": (home_rows, schemas.HOME_STOCK),
        "product_costs": (cost_rows, schemas.PRODUCT_COSTS),
    }
    if drop_rows is not None:
        tables["drop_files"] = (drop_rows, schemas.DROP_FILES)
    for name, (rows, schema) in tables.items():
        rows = _number_lines(rows)
        data = [tuple(r.get(f) for f in schema.fieldNames()) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def d(s):
    return dt.date.fromisoformat(s)
