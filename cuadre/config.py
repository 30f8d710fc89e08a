"""Business parameters of the reconciliation and planning jobs.

The values are those the seller's workflow uses; each is a parameter so that
a team can change it without touching the transformations.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Statuses whose operations leave the ledger for the cancelled-sales log.
CANCELLED_STATUSES = ("cancelled", "rejected", "pending")

# Status of a refunded payment and the operation type of a shipping charge.
REFUNDED_STATUS = "refunded"
SHIPPING_TYPE = "shipping"

# Channel given to a sale the sales report does not place.
DEFAULT_CHANNEL = "Mercado Libre"

# Characters stripped from both ends of a listing number (the site prefix).
LISTING_STRIP_CHARS = "MCO"

# Drop-folder file names per feed: (name prefix, extension), both case-sensitive.
FEED_FILES = (
    ("activities", "activities-collection", "csv"),
    ("settlement", "settlement-report", "xlsx"),
    ("warehouse_stock", "Stock_general_Full", "xlsx"),
    ("sales_report", "Ventas_CO", "xlsx"),
    ("home_stock", "Inventario MELI (CASA)", "xlsx"),
    ("product_costs", "Product_Costs_New", "xlsx"),
)

# Spreadsheet exports: the heading that marks each feed's header row, and the
# exported heading of each column, as the marketplace and the seller's sheets
# write them. Columns without a known exported heading keep their own name.
WORKBOOK_FEEDS = {
    "settlement": ("SOURCE_ID", {}),
    "sales_report": ("# de venta", {
        "sale_number": "# de venta", "sale_date": "Fecha de venta", "state": "Estado", "units": "Unidades",
        "revenue_products": "Ingresos por productos (COP)", "revenue_shipping": "Ingresos por envío (COP)",
        "sale_fee_and_taxes": "Cargo por venta e impuestos", "shipping_costs": "Costos de envío",
        "cancellations_refunds": "Anulaciones y reembolsos (COP)", "total": "Total (COP)", "sku": "SKU",
        "listing_number": "# de publicación", "listing_title": "Título de la publicación", "variant": "Variante",
        "unit_price": "Precio unitario de venta de la publicación (COP)", "listing_type": "Tipo de publicación",
        "sales_channel": "Canal de venta"}),
    "warehouse_stock": ("Código ML", {
        "ml_code": "Código ML", "listing_id": "ID de publicación", "stock_total": "Stock total almacenado",
        "sellable": "Aptas para la venta", "not_sellable": "No aptas para la venta"}),
    "home_stock": ("CÓD ML / SKU", {
        "sku": "CÓD ML / SKU", "listing_id": "# Publicacion", "provider": "Provider", "title": "Title",
        "reference": "Referencia", "detail": "Detalle", "state": "Estado", "home_units": "Inventario CASA"}),
    "product_costs": ("# Publicacion", {"listing_number": "# Publicacion", "total_cost": "Total costo COP"}),
}

# Headings of the payment exports.
ACTIVITY_HEADINGS = {
    "date_created": "Fecha de compra (date_created)",
    "item_id": "Identificador de producto (item_id)",
    "reason": "Descripción de la operación (reason)",
    "external_reference": "Código de referencia (external_reference)",
    "seller_custom_field": "SKU Producto (seller_custom_field)",
    "operation_id": "Número de operación de Mercado Pago (operation_id)",
    "status": "Estado de la operación (status)",
    "status_detail": "Detalle del estado de la operación (status_detail)",
    "operation_type": "Tipo de operación (operation_type)",
    "transaction_amount": "Valor del producto (transaction_amount)",
    "marketplace_fee": "Comisión por uso de plataforma de terceros (marketplace_fee)",
    "shipping_cost": "Costo de envío (shipping_cost)",
    "coupon_fee": "Descuento a tu contraparte (coupon_fee)",
    "net_received_amount": "Monto recibido (net_received_amount)",
    "payment_type": "Medio de pago (payment_type)",
    "amount_refunded": "Monto devuelto (amount_refunded)",
    "order_id": "Número de venta en Mercado Libre (order_id)",
    "shipment_status": "Estado del envío (shipment_status)",
}

# Feeds whose exports carry banner rows above the heading row.
BANNER_FEEDS = ("sales_report", "warehouse_stock")

# Folder of the drop area in listed paths; only its top-level files are read.
DROP_FOLDER = "BI/"

# Spanish month names used in sales-report file names, January to December.
SPANISH_MONTHS = ("enero", "febrero", "marzo", "abril", "mayo", "junio", "julio",
                  "agosto", "septiembre", "octubre", "noviembre", "diciembre")

# Days-of-cover buckets: (inclusive upper edge, label), checked in order after
# the exact-zero bucket; anything above the last edge is OUT_OF_RANGE_BUCKET.
ZERO_COVER_BUCKET = "agotado"
COVER_BUCKETS = ((7, "0 - 7 días"), (15, "7 - 15 días"), (30, "15 - 30 días"),
                 (60, "1 - 2 meses"), (90, "2 - 3 meses"), (180, "3 - 6 meses"))
OUT_OF_RANGE_BUCKET = "> 6 meses"


@dataclass(frozen=True)
class PlanParams:
    """Demand and cover parameters of the inventory plan."""

    window_days: int = 30        # demand spans the last sale date and the 30 days before it
    rate_divisor: float = 30.0   # units sold are divided by this to get a daily rate
    cover_days: float = 60.0     # target stock, in days of sales
    lead_time_days: float = 20.0  # days until a new order arrives
    cap_days: float = 365.0      # days of cover never exceed this


@dataclass(frozen=True)
class LedgerParams:
    """Parameters of the reconciliation chain."""

    cost_cutoff: dt.date = dt.date(2023, 6, 1)   # product cost applies from this date on
    cancelled_statuses: tuple = field(default=CANCELLED_STATUSES)
    default_channel: str = DEFAULT_CHANNEL
    strip_chars: str = LISTING_STRIP_CHARS
    # buckets used to spread the null-reference shipping share-out over tasks
    null_reference_salt: int = 64
