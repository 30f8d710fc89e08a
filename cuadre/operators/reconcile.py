"""Reconciliation of payment rows with settlement, shipping and the sales report.

Order matters and follows the seller's books: settlement enrichment, shipping
share-out, buyer shipping and net/gross, the cancelled split, refunded rows
back in, units and channel, then the refund override.

Lookup keys need not be unique: two settlement movements for one operation,
or two shipping rows for one reference, duplicate the payment row, and the
roll-up then counts it twice. That is the ledger's rule and is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.config import REFUNDED_STATUS, SHIPPING_TYPE, LedgerParams
from cuadre.functions.money import amount, in_set, is_exactly, is_not, zero_if_null
from cuadre.schemas import AMOUNT, CANCELLED_SALES, ROLLUP_KEYS

_ENRICHED_ORDER = ("date_created", "time_created", "item_id", "reason", "external_reference", "SKU",
                   "operation_id", "status", "status_detail", "operation_type", "transaction_amount",
                   "sale_amount", "marketplace_fee", "coupon_fee", "taxes_amount", "net_received_amount",
                   "payment_type", "amount_refunded", "order_id", "shipment_status", "pack_id", "file_date",
                   "file_name", "line_no", "shipping_cost")

ALLOCATED_ORDER = ("date_created", "time_created", "item_id", "reason", "external_reference", "SKU",
                   "operation_id", "status", "status_detail", "operation_type", "transaction_amount",
                   "sale_amount", "marketplace_fee", "shipping_cost_by_seller", "coupon_fee", "taxes_amount",
                   "net_received_amount", "payment_type", "amount_refunded", "order_id", "shipment_status",
                   "pack_id", "file_date", "file_name", "line_no")

RECONCILED_ORDER = ("date_created", "time_created", "item_id", "reason", "external_reference", "SKU",
                    "operation_id", "status", "status_detail", "operation_type", "transaction_amount",
                    "sale_amount", "marketplace_fee", "shipping_cost_by_seller", "shipping_cost_by_customer",
                    "coupon_fee", "taxes_amount", "net_received_amount", "payment_type", "amount_refunded",
                    "order_id", "shipment_status", "pack_id", "file_date", "file_name", "line_no")

QUANTIFIED_ORDER = RECONCILED_ORDER + ("quantity", "marketplace")


#: Begins keys that stand for a null; no exported text holds this character.
NO_KEY = "\0"


def is_refunded(df: DataFrame):
    return is_exactly(df["status"], REFUNDED_STATUS)


def is_shipping(col):
    return is_exactly(col, SHIPPING_TYPE)


def _same(left: DataFrame, right: DataFrame, by: tuple, prefix: str):
    """Equality of the batch keys ``by`` between two sides (right side renamed with ``prefix``)."""
    cond = None
    for k in by:
        c = left[k] == right[prefix + k]
        cond = c if cond is None else cond & c
    return cond


def _and(a, b):
    return b if a is None else (a if b is None else a & b)


#: Columns that name a row's cart: its order and pack number, neither of them null.
CART = ("_order", "_pack")


def cart_keys() -> dict:
    """The columns ``CART``. They depend on roll-up keys alone, so rows brought together by cart can be rolled up in place.

    Rows without an order number are told apart by their other keys, or a join would send them all to one task.
    """
    own = F.xxhash64(*[c for c in ROLLUP_KEYS if c != "marketplace"]).cast("string")
    return {"_order": F.coalesce("order_id", F.concat(F.lit(NO_KEY), own)), "_pack": F.coalesce("pack_id", F.lit(NO_KEY))}


def enrich_with_settlement(activities: DataFrame, settlement: DataFrame, by: tuple = ()) -> DataFrame:
    """Pair each non-refunded payment row with its settlement movements.

    ``activities`` are deduplicated payment rows (refunded ones are removed
    here); ``settlement`` are deduplicated settlement lines. A row with no
    movement appears once with null settled values, one with k movements k
    times. The activity's amount becomes ``sale_amount``; the settled gross
    becomes ``transaction_amount``; a fee of exactly 0 is replaced by the
    settled marketplace fee.
    """
    live = activities.where(~is_refunded(activities))
    moves = settlement.select(
        *[F.col(k).alias("_b_" + k) for k in by],
        F.col("SOURCE_ID").alias("_source_id"),
        F.col("TRANSACTION_AMOUNT").alias("_gross"),
        F.col("TAXES_AMOUNT").alias("_taxes"),
        F.col("PACK_ID").alias("_pack"),
        F.col("MKP_FEE_AMOUNT").alias("_fee"),
    )
    j = live.join(moves, _and(live["operation_id"] == moves["_source_id"], _same(live, moves, by, "_b_")), "left")
    fee = F.when(F.col("marketplace_fee") == 0, -F.col("_fee")).otherwise(F.col("marketplace_fee"))
    cols = {
        "transaction_amount": amount(F.col("_gross")),
        "sale_amount": amount(F.col("transaction_amount")),
        "marketplace_fee": amount(fee),
        "coupon_fee": amount(F.col("coupon_fee")),
        "taxes_amount": amount(-F.col("_taxes")),
        "net_received_amount": amount(F.col("net_received_amount")),
        "amount_refunded": amount(F.col("amount_refunded")),
        "pack_id": F.col("_pack"),
        "shipping_cost": amount(F.col("shipping_cost")),
    }
    select = [cols[c].alias(c) if c in cols else live[c] for c in _ENRICHED_ORDER]
    return j.select(*select, *[live[k] for k in by])


def allocate_shipping(enriched: DataFrame, params: LedgerParams = LedgerParams(), by: tuple = (),
                      summed: bool = False, sales: DataFrame | None = None) -> DataFrame:
    """Share each shipping row's cost equally among the sales rows of its reference.

    Shipping rows leave the output. A sales row whose reference has shipping
    rows appears once per shipping row, with that row's cost divided by the
    number of sales rows of the reference (1 for a null reference), rounded
    half up to 6 decimals; otherwise it keeps its own shipping cost. Shipping
    rows with no sale vanish.

    Null references all match each other. Each sales row with one takes a
    bucket from a hash of its content, and shipping rows with one are repeated
    in every bucket, which spreads that many-to-many pairing over
    ``params.null_reference_salt`` tasks.

    With ``summed``, rows that count ``copies`` times stand for that pairing, so that it never grows with the
    product of both sides: see ``_added_up``. ``sales`` may give the sales rows of ``enriched`` with more columns.
    """
    ref, ship_flag = F.col("external_reference"), is_shipping(F.col("operation_type"))
    bk = [F.col(k).alias("_b_" + k) for k in by]
    bnames = ["_b_" + k for k in by]
    buckets = max(1, int(params.null_reference_salt))
    bucket = F.pmod(F.xxhash64("operation_id", "file_name", "line_no", "transaction_amount", "pack_id"), F.lit(buckets))
    every = F.array(*[F.lit(f"{NO_KEY}{i}") for i in range(buckets)])

    own = enriched.where(~ship_flag)
    sales = (own if sales is None else sales).withColumn("_key", F.coalesce(ref, F.concat(F.lit(NO_KEY), bucket.cast("string"))))
    counts = own.where(ref.isNotNull()).groupBy(*bk, ref.alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
    ships = enriched.where(ship_flag).select(*bk, ref.alias("_ref"), F.col("shipping_cost").alias("_cost"), F.lit(1).cast("long").alias("_copies"))
    if summed:
        ships = ships.where(F.col("_ref").isNotNull()).unionByName(_added_up(ships.where(F.col("_ref").isNull()), bnames))
    ships = ships.withColumn("_ref", F.explode(F.when(F.col("_ref").isNull(), every).otherwise(F.array("_ref"))))
    shares = ships.join(counts, bnames + ["_ref"], "left").select(
        *bnames, "_ref", _share(F.col("_cost"), F.coalesce("_n", F.lit(1))).alias("_share"), "_copies")
    paired = sales.join(shares, _and(sales["_key"] == shares["_ref"], _same(sales, shares, by, "_b_")), "left")
    cost = F.when(F.col("_copies").isNotNull(), F.col("_share")).otherwise(F.col("shipping_cost"))
    copies = [F.coalesce("_copies", F.lit(1)).alias("copies")] if summed else []
    return paired.withColumn("shipping_cost_by_seller", amount(cost)).select(
        *ALLOCATED_ORDER, *_beyond(sales, (*_ENRICHED_ORDER, "_key")), *copies)


def _added_up(ships: DataFrame, keys: list) -> DataFrame:
    """n shipping rows as one with all their cost and n - 1 without any: both give a sale the same sums.

    This holds because the cost enters every amount of a sale as it is, added or taken off.
    """
    added = ships.groupBy(*keys).agg(amount(F.sum("_cost")).alias("_all"), F.sum("_copies").alias("_n")).where(F.col("_n") > 0)
    rows = F.array(F.struct(F.col("_all").alias("_cost"), F.lit(1).cast("long").alias("_copies")),
                   F.struct(amount(F.lit(0)).alias("_cost"), (F.col("_n") - 1).alias("_copies")))
    added = added.select(*keys, F.lit(None).cast("string").alias("_ref"), F.explode(rows).alias("_row"))
    return added.select(*keys, "_ref", "_row.*").where(F.col("_copies") > 0)


def _beyond(rows: DataFrame, known: tuple) -> list:
    """The columns that ``rows`` carry along besides the ``known`` ones."""
    return [c for c in rows.columns if c not in known]


def _share(cost, n):
    """cost / n rounded half up to 6 decimals, computed exactly in decimals."""
    return F.round(cost.cast(AMOUNT) / n.cast("decimal(10,0)"), 6).cast(AMOUNT)


def reconcile_net_gross(allocated: DataFrame, by: tuple = ()) -> DataFrame:
    """Buyer shipping, zero defaults, then net from gross or gross from net.

    1. buyer shipping = settled gross - sale amount where the gross is present;
    2. seller and buyer shipping, fee and taxes default to 0 (coupon does not);
    3. where the gross is present and non-zero, net = gross minus the five
       deductions (null when the coupon is null), else the exported net stands;
    4. where the gross is missing, gross = net plus the same five.
    """
    gross = F.col("transaction_amount")
    customer = F.when(gross.isNotNull(), gross - F.col("sale_amount"))
    df = allocated.withColumns({
        "shipping_cost_by_customer": amount(zero_if_null(customer)),
        "shipping_cost_by_seller": amount(zero_if_null(F.col("shipping_cost_by_seller"))),
        "marketplace_fee": amount(zero_if_null(F.col("marketplace_fee"))),
        "taxes_amount": amount(zero_if_null(F.col("taxes_amount"))),
    })
    deductions = (F.col("marketplace_fee") + F.col("shipping_cost_by_seller") + F.col("shipping_cost_by_customer")
                  + F.col("coupon_fee") + F.col("taxes_amount"))
    net_from_gross = (gross - F.col("marketplace_fee") - F.col("shipping_cost_by_seller")
                      - F.col("shipping_cost_by_customer") - F.col("coupon_fee") - F.col("taxes_amount"))
    df = df.withColumn("net_received_amount", amount(
        F.when(gross.isNotNull() & (gross != 0), net_from_gross).otherwise(F.col("net_received_amount"))))
    df = df.withColumn("transaction_amount", amount(
        F.when(gross.isNull(), F.col("net_received_amount") + deductions).otherwise(gross)))
    return df.select(*RECONCILED_ORDER, *_beyond(allocated, ALLOCATED_ORDER))


def cancelled_flag(params: LedgerParams = LedgerParams()):
    """Status exactly one of the cancelled statuses; a null status is not cancelled."""
    return in_set(F.col("status"), params.cancelled_statuses)


def cancelled_log(reconciled: DataFrame, by: tuple = ()) -> DataFrame:
    """Reconciled rows of cancelled, rejected or pending operations in the log's columns."""
    cols = {"SOURCE_ID": F.lit(None).cast("string")}
    return reconciled.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in CANCELLED_SALES.fieldNames()], *by)


def cancelled_rows(enriched: DataFrame, params: LedgerParams = LedgerParams(), by: tuple = ()) -> DataFrame:
    """The cancelled log's rows, from payments with their settlement. Other sales count only for the shares of shipping."""
    cancelled = enriched.where(~is_shipping(F.col("operation_type")) & cancelled_flag(params))
    return cancelled_log(reconcile_net_gross(allocate_shipping(enriched, params, by, sales=cancelled), by), by)


def cancelled_without_reference(enriched: DataFrame, params: LedgerParams = LedgerParams()) -> DataFrame:
    """Cancelled sales and shipping charges that lack a reference: ``cancelled_rows`` gives the log's rows for their pairs."""
    return enriched.where(F.col("external_reference").isNull() & (is_shipping(F.col("operation_type")) | cancelled_flag(params)))


def refunded_rows(activities: DataFrame, by: tuple = ()) -> DataFrame:
    """Refunded payment rows as they join the live sales.

    They skip settlement and shipping: the gross is the activity's own
    amount, the seller shipping its own cost, the fee, coupon and net as
    exported; sale amount, taxes and buyer shipping are 0 and there is no pack.
    """
    zero = amount(F.lit(0))
    cols = {
        "transaction_amount": amount(F.col("transaction_amount")),
        "sale_amount": zero,
        "marketplace_fee": amount(F.col("marketplace_fee")),
        "shipping_cost_by_seller": amount(F.col("shipping_cost")),
        "shipping_cost_by_customer": zero,
        "coupon_fee": amount(F.col("coupon_fee")),
        "taxes_amount": zero,
        "net_received_amount": amount(F.col("net_received_amount")),
        "amount_refunded": amount(F.col("amount_refunded")),
        "pack_id": F.lit(None).cast("string"),
    }
    refunded = activities.where(is_refunded(activities))
    return refunded.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in RECONCILED_ORDER], *by)


def add_quantity_channel(rows: DataFrame, report: DataFrame, params: LedgerParams = LedgerParams(),
                         by: tuple = (), carts: DataFrame | None = None, keep_cart: bool = False) -> DataFrame:
    """Units and sales channel from the deduplicated sales report.

    First by order number; where that gives no units (0 or missing), by pack
    number among report lines with non-zero units - and then the channel is
    taken from the pack line even when none matches. Finally missing units
    become 0 and a missing channel the default channel.

    Both are looked up once for each cart, so that whole rows are shuffled only
    to meet their cart. ``carts`` may give rows with the roll-up keys of all
    ``rows`` that are cheaper to read; ``keep_cart`` keeps the columns ``CART``.
    """
    cart = (rows if carts is None else carts).select(*[key.alias(c) for c, key in cart_keys().items()], *by).distinct()
    numbers = report.select(*[F.col(k).alias("_b_" + k) for k in by], F.col("sale_number").alias("_number"),
                            F.coalesce("units", F.lit(0.0)).alias("_units"), F.col("sales_channel").alias("_channel"))
    ordered = cart.join(numbers, _and(cart["_order"] == numbers["_number"], _same(cart, numbers, by, "_b_")), "left").select(
        *CART, *by, F.coalesce("_units", F.lit(0.0)).alias("quantity"), F.col("_channel").alias("marketplace"))
    missing = F.col("quantity") == 0
    ordered = ordered.withColumn("_key", F.when(missing & (F.col("_pack") != NO_KEY), F.col("_pack")).otherwise(
        F.concat(F.lit(NO_KEY), F.col("_order"))))
    packs = numbers.where(F.col("_units") != 0)
    packed = ordered.join(packs, _and(ordered["_key"] == packs["_number"], _same(ordered, packs, by, "_b_")), "left")
    channel = F.when(missing, F.col("_channel")).otherwise(F.col("marketplace"))
    found = packed.select(*CART, *by, F.when(missing, F.coalesce("_units", F.lit(0.0))).otherwise(F.col("quantity")).alias("quantity"),
                          F.coalesce(channel, F.lit(params.default_channel)).alias("marketplace"))
    keyed = rows if set(CART) <= set(rows.columns) else rows.withColumns(cart_keys())
    return keyed.join(found, [*CART, *by], "left").select(
        *_beyond(rows, (*CART, *by)), "quantity", "marketplace", *by, *(CART if keep_cart else ()))


REFUND_ZEROED = ("sale_amount", "marketplace_fee", "shipping_cost_by_seller", "shipping_cost_by_customer",
                 "coupon_fee", "net_received_amount", "taxes_amount")


def override_refunds(rows: DataFrame) -> DataFrame:
    """Zero the amounts of any payment with a refund and show the refund as its gross.

    A refund that is not exactly 0 - a null included - zeroes the whole
    payment, partial refunds too. Quantity is kept, so refunds still count as
    units sold and carry product cost.
    """
    refunded = is_not(F.col("amount_refunded"), 0)
    cols = {c: F.when(refunded, amount(F.lit(0))).otherwise(F.col(c)) for c in REFUND_ZEROED}
    cols["transaction_amount"] = F.when(refunded, F.col("amount_refunded")).otherwise(F.col("transaction_amount"))
    return rows.withColumns(cols)
