"""Fixed schemas of the raw feeds and of the tables the jobs produce.

Raw feeds are the seller's exports one row per exported line, tagged with the
export ``file_name`` and the ``line_no`` inside it. Money is decimal(18,2) as
exported; once shipping costs are divided it is carried as decimal(24,6).
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
AMOUNT = T.DecimalType(24, 6)
TOTAL = T.DecimalType(38, 6)



_SIMPLE_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
    "date": T.DateType(), "boolean": T.BooleanType(), "timestamp_ntz": T.TimestampNTZType(),
    "timestamp": T.TimestampType(),
}
_FIELD = re.compile(r"\s*`?([^`,]+?)`?\s+(decimal\((\d+),(\d+)\)|[a-z_]+)\s*(?:,|$)")


def ddl(spec: str) -> T.StructType:
    """Build a StructType from a ``name type, ...`` column list (no JVM needed)."""
    fields = []
    for match in _FIELD.finditer(spec):
        name, kind, precision, scale = match.groups()
        dtype = T.DecimalType(int(precision), int(scale)) if precision else _SIMPLE_TYPES[kind]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


ACTIVITIES = ddl(
    "date_created string, item_id string, reason string, external_reference string, "
    "seller_custom_field string, operation_id string, status string, status_detail string, "
    "operation_type string, transaction_amount decimal(18,2), marketplace_fee decimal(18,2), "
    "shipping_cost decimal(18,2), coupon_fee decimal(18,2), net_received_amount decimal(18,2), "
    "payment_type string, amount_refunded decimal(18,2), order_id string, shipment_status string, "
    "file_name string, line_no int")

SETTLEMENT = ddl(
    "SOURCE_ID string, EXTERNAL_REFERENCE string, ORDER_ID string, PACK_ID string, ORIGIN_DATE string, "
    "SETTLEMENT_DATE string, TRANSACTION_TYPE string, PAYMENT_METHOD string, "
    "TRANSACTION_AMOUNT decimal(18,2), TAXES_AMOUNT decimal(18,2), MKP_FEE_AMOUNT decimal(18,2), "
    "SETTLEMENT_NET_AMOUNT decimal(18,2), SETTLEMENT_CURRENCY string, file_name string, line_no int")

SALES_REPORT = ddl(
    "sale_number string, sale_date string, state string, units double, revenue_products decimal(18,2), "
    "revenue_shipping decimal(18,2), sale_fee_and_taxes decimal(18,2), shipping_costs decimal(18,2), "
    "cancellations_refunds decimal(18,2), total decimal(18,2), sku string, listing_number string, "
    "listing_title string, variant string, unit_price decimal(18,2), listing_type string, "
    "sales_channel string, file_name string, line_no int")

WAREHOUSE_STOCK = ddl(
    "ml_code string, listing_id string, stock_total double, sellable double, not_sellable double, "
    "file_name string, line_no int")

HOME_STOCK = ddl(
    "sku string, listing_id string, provider string, title string, reference string, detail string, "
    "state string, home_units double")

PRODUCT_COSTS = ddl("listing_number string, total_cost decimal(18,2)")

DROP_FILES = ddl("path string, size_bytes bigint, modified_at timestamp_ntz")

FEED_SCHEMAS = {
    "activities": ACTIVITIES,
    "settlement": SETTLEMENT,
    "sales_report": SALES_REPORT,
    "warehouse_stock": WAREHOUSE_STOCK,
    "home_stock": HOME_STOCK,
    "product_costs": PRODUCT_COSTS,
    "drop_files": DROP_FILES,
}

# Feeds whose files carry an export date in their name, and are accumulated.
DATED_FEEDS = ("activities", "settlement", "sales_report", "warehouse_stock")

# Normalized payment lines (one row per kept activities line).
NORMALIZED_ACTIVITIES = ddl(
    "date_created date, time_created string, item_id string, reason string, external_reference string, "
    "SKU string, operation_id string, status string, status_detail string, operation_type string, "
    "transaction_amount decimal(18,2), marketplace_fee decimal(18,2), shipping_cost decimal(18,2), "
    "coupon_fee decimal(18,2), net_received_amount decimal(18,2), payment_type string, "
    "amount_refunded decimal(18,2), order_id string, shipment_status string, file_date date, "
    "file_name string, line_no int")

# Measures of a payment row once it has been reconciled, in ledger order.
RECONCILED_AMOUNTS = ("transaction_amount", "sale_amount", "marketplace_fee", "shipping_cost_by_seller",
                      "shipping_cost_by_customer", "coupon_fee", "taxes_amount", "net_received_amount",
                      "amount_refunded")

# Columns of a reconciled payment row (after net/gross reconciliation).
RECONCILED_COLUMNS = ("date_created", "time_created", "item_id", "reason", "external_reference", "SKU",
                      "operation_id", "status", "status_detail", "operation_type", "transaction_amount",
                      "sale_amount", "marketplace_fee", "shipping_cost_by_seller", "shipping_cost_by_customer",
                      "coupon_fee", "taxes_amount", "net_received_amount", "payment_type", "amount_refunded",
                      "order_id", "shipment_status", "pack_id", "file_date", "file_name", "line_no")

SALES_LEDGER = ddl(
    "date_created date, item_id string, reason string, external_reference string, SKU string, "
    "operation_id string, status string, status_detail string, operation_type string, "
    "transaction_amount decimal(24,6), sale_amount decimal(24,6), marketplace_fee decimal(24,6), "
    "shipping_cost_by_seller decimal(24,6), shipping_cost_by_customer decimal(24,6), "
    "coupon_fee decimal(24,6), taxes_amount decimal(24,6), net_received_amount decimal(24,6), "
    "payment_type string, amount_refunded decimal(24,6), order_id string, shipment_status string, "
    "time_created string, file_date date, quantity double, marketplace string, pack_id string, "
    "product_cost decimal(24,6)")

# The ten measures the transaction ledger unpivots, in its order.
LEDGER_MEASURES = ("transaction_amount", "sale_amount", "marketplace_fee", "shipping_cost_by_seller",
                   "shipping_cost_by_customer", "coupon_fee", "net_received_amount", "amount_refunded",
                   "taxes_amount", "product_cost")

TRANSACTION_LEDGER = ddl(
    "date_created date, item_id string, reason string, external_reference string, SKU string, "
    "operation_id string, status string, status_detail string, operation_type string, amount decimal(24,6), "
    "payment_type string, order_id string, shipment_status string, time_created string, file_date date, "
    "quantity double, transaction_type string, marketplace string, pack_id string")

# Columns that list an order line's members, and where a table stores such a list if a member counts more than once.
STORED_LISTS = {"payment_type": "payment_type_list", "operation_id": "operation_id_list"}
MEMBER_LISTS = T.StructType([T.StructField(c, T.ArrayType(ddl("v string, n int"))) for c in STORED_LISTS.values()])

CANCELLED_SALES = ddl(
    "date_created date, item_id string, reason string, external_reference string, SKU string, "
    "operation_id string, status string, status_detail string, operation_type string, "
    "sale_amount decimal(24,6), marketplace_fee decimal(24,6), shipping_cost_by_seller decimal(24,6), "
    "coupon_fee decimal(24,6), net_received_amount decimal(24,6), payment_type string, "
    "amount_refunded decimal(24,6), order_id string, shipment_status string, time_created string, "
    "file_date date, SOURCE_ID string, transaction_amount decimal(24,6), taxes_amount decimal(24,6), "
    "pack_id string, shipping_cost_by_customer decimal(24,6)")

# Payment rows with settlement attached, before shipping is shared out.
SETTLED_PAYMENTS = ddl(
    "date_created date, time_created string, item_id string, reason string, external_reference string, "
    "SKU string, operation_id string, status string, status_detail string, operation_type string, "
    "transaction_amount decimal(24,6), sale_amount decimal(24,6), marketplace_fee decimal(24,6), "
    "coupon_fee decimal(24,6), taxes_amount decimal(24,6), net_received_amount decimal(24,6), "
    "payment_type string, amount_refunded decimal(24,6), order_id string, shipment_status string, "
    "pack_id string, file_date date, file_name string, line_no int, shipping_cost decimal(24,6)")

INVENTORY_PLAN = ddl(
    "sku string, listing_id string, provider string, title string, reference string, detail string, "
    "state string, home_units double, stock_total double, Total double, units_sold double, "
    "date_last_sale date, start_date_range date, daily_avg double, days_of_inv double, "
    "`60_days_inv` double, sales_until_arrival double, units_avl_lt double, suggested_order double, "
    "inventory_time_group string")

# Grouping keys of the order roll-up; a null is a key value of its own.
ROLLUP_KEYS = ("order_id", "SKU", "reason", "item_id", "external_reference", "marketplace", "status",
               "status_detail", "operation_type", "shipment_status", "pack_id")

OPERATION_AMOUNTS = ("transaction_amount", "sale_amount", "marketplace_fee", "shipping_cost_by_seller",
                     "shipping_cost_by_customer", "coupon_fee", "taxes_amount", "net_received_amount", "amount_refunded")

OPERATION_TOTALS = ddl("operation_id string, refunded boolean, " + ", ".join(f"{c} decimal(24,6)" for c in OPERATION_AMOUNTS))

REFUND_ADJUSTMENTS = ddl("loaded_batch_id date, operation_id string, order_id string, SKU string, "
                         + ", ".join(f"{c} decimal(24,6)" for c in OPERATION_AMOUNTS))

DAILY_UNITS = ddl("SKU string, date_created date, quantity double")

# The ledger kept up to date: rows carry the version of their reference that they belong to.
CURRENT_SALES = T.StructType([*SALES_LEDGER.fields, T.StructField("version", T.LongType())])
CURRENT_TRANSACTIONS = T.StructType([*TRANSACTION_LEDGER.fields, T.StructField("version", T.LongType())])
REFERENCE_VERSIONS = ddl("reference string, row_count bigint, digest decimal(38,0), changed_on date, version bigint")
