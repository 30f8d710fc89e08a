"""Reports for running the shop: what to order from whom, what the marketplace still owes, and what sells together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadre.config import SHIPPING_TYPE, LedgerParams, PlanParams
from cuadre.functions.dates import month_start
from cuadre.functions.money import is_exactly, is_not
from cuadre.functions.text import strip_chars
from cuadre.operators.inventory import add_plan_measures
from cuadre.session import written

BALANCE = "decimal(38,2)"


def purchase_orders(home: DataFrame, snapshot: DataFrame, demand: DataFrame, costs: DataFrame,
                    params: PlanParams = PlanParams(), ledger: LedgerParams = LedgerParams()) -> DataFrame:
    """Units to order per SKU, with its provider and cost.

    A SKU's rows in both stocks add up before the reorder rules apply, so that
    a SKU listed twice is ordered once. Null home units are skipped; if all
    are null, the stock is unknown and nothing is ordered. Of several
    providers the first by name gets the order, and the highest cost counts.
    """
    home = home.where(F.col("sku").isNotNull())
    stored = snapshot.groupBy(F.col("ml_code").alias("sku")).agg(F.sum(F.coalesce("stock_total", F.lit(0.0))).alias("_stored"))
    sheet = costs.select(F.col("listing_number").alias("_listing"), F.col("total_cost"))
    cost = (home.withColumn("_own", strip_chars(F.col("listing_id"), ledger.strip_chars)).join(sheet, F.col("_own") == F.col("_listing"))
            .groupBy("sku").agg(F.max("total_cost").alias("unit_cost")))
    sold = demand.where(F.col("SKU").isNotNull()).select(F.col("SKU").alias("sku"), "units_sold")
    rows = (home.groupBy("sku").agg(F.sum("home_units").alias("_home"), F.min("provider").alias("provider"))
            .join(stored, "sku", "left").join(sold, "sku", "left").join(cost, "sku", "left")
            .withColumn("Total", F.col("_home") + F.coalesce("_stored", F.lit(0.0)))
            .withColumn("units_sold", F.coalesce("units_sold", F.lit(0.0))))
    wanted = F.col("suggested_order")
    whole = F.when(wanted - F.floor(wanted) < 1e-6, F.floor(wanted)).otherwise(F.ceil(wanted)).cast("bigint")
    rows = add_plan_measures(rows, params).withColumn("order_units", whole).where(F.col("order_units") > 0)
    unit_cost = F.col("unit_cost").cast("decimal(18,2)")
    return rows.select("provider", F.col("sku").alias("SKU"), "order_units", unit_cost.alias("unit_cost"),
                       (F.col("order_units").cast("decimal(19,0)") * unit_cost).cast(BALANCE).alias("order_cost"))


def _sales(latest: DataFrame) -> DataFrame:
    return latest.where(is_exactly(F.col("status"), "approved") & is_not(F.col("operation_type"), SHIPPING_TYPE))


def receivables_by_month(latest: DataFrame, settlement: DataFrame) -> DataFrame:
    """What the marketplace owes for approved sales: opening, sold, settled and closing balance, and money paid out.

    A sale is owed from its month until the month of its first settlement
    line. Months without movements are listed too.
    """
    sales = _sales(latest).select("operation_id", "date_created", F.coalesce("net_received_amount", F.lit(0)).alias("net"))
    valid = F.when(F.col("SETTLEMENT_DATE").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.expr("try_to_date(SETTLEMENT_DATE, 'yyyy-MM-dd')"))
    lines = (settlement.select(F.col("SOURCE_ID").alias("operation_id"), valid.alias("day"), "SETTLEMENT_NET_AMOUNT")
             .where(F.col("day").isNotNull()).join(sales.select("operation_id"), "operation_id", "left_semi"))
    first = lines.groupBy("operation_id").agg(F.min("day").alias("day"))
    zero = F.lit(0)
    moves = (sales.select(F.col("date_created").alias("day"), F.col("net").alias("sold"), zero.alias("settled"), zero.alias("paid_out"))
             .unionByName(sales.join(first, "operation_id").select("day", zero.alias("sold"), F.col("net").alias("settled"), zero.alias("paid_out")))
             .unionByName(lines.select("day", zero.alias("sold"), zero.alias("settled"), F.coalesce("SETTLEMENT_NET_AMOUNT", zero).alias("paid_out"))))
    amounts = ("sold", "settled", "paid_out")
    months = moves.groupBy(month_start(F.col("day")).alias("month")).agg(*[F.sum(c).cast(BALANCE).alias(c) for c in amounts])
    span = months.agg(F.min("month").alias("a"), F.max("month").alias("b")).where(F.col("a").isNotNull())
    months = span.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("month")).join(months, "month", "left")
    months = months.select("month", *[F.coalesce(c, zero).cast(BALANCE).alias(c) for c in amounts])
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per month
    closing = F.sum(F.col("sold") - F.col("settled")).over(upto).cast(BALANCE)
    months = months.withColumn("closing", closing)
    return months.select("month", (F.col("closing") - F.col("sold") + F.col("settled")).cast(BALANCE).alias("opening"), "sold", "settled", "closing", "paid_out")


def sold_together(latest: DataFrame) -> DataFrame:
    """Pairs of SKUs that share carts, and their lift: how much more often than if they were bought independently.

    A cart is all approved sales with one reference. SKUs are compared without
    case and surrounding white space, and count once per cart.
    """
    sku = F.upper(F.regexp_replace("SKU", r"^\s+|\s+$", ""))
    items = _sales(latest).select(F.col("external_reference").alias("cart"), sku.alias("sku")).where(
        F.col("cart").isNotNull() & (F.length("sku") > 0)).distinct()
    items = written(items, "carts")
    several = items.groupBy("cart").agg(F.count(F.lit(1)).alias("n"))
    held = items.groupBy("sku").agg(F.count(F.lit(1)).alias("carts"))
    mixed = items.join(several.where(F.col("n") > 1), "cart", "left_semi")  # most carts hold one SKU and make no pair
    a, b = (mixed.select("cart", F.col("sku").alias(name)) for name in ("sku_a", "sku_b"))
    pairs = a.join(b, "cart").where(F.col("sku_a") < F.col("sku_b")).groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("carts"))
    for name in ("a", "b"):
        pairs = pairs.join(held.select(F.col("sku").alias(f"sku_{name}"), F.col("carts").alias(f"carts_{name}")), f"sku_{name}")
    lift = F.col("carts").cast("double") * several.count() / (F.col("carts_a").cast("double") * F.col("carts_b"))
    return pairs.select("sku_a", "sku_b", "carts", "carts_a", "carts_b", lift.alias("lift"))
