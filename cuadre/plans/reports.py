"""Reports over the reconciled ledger, the payment history, settlement and stock.

Each function takes DataFrames produced by the chain and returns a small
summary. All are built from partial aggregates (``groupBy`` with sums, counts,
maxima) so that a best-selling SKU or a hot key is combined map-side; global
orderings (ranks, running shares) run over the per-SKU summary, never over
the ledger itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadre.config import REFUNDED_STATUS, SHIPPING_TYPE, LedgerParams
from cuadre.functions.dates import month_start, week_start
from cuadre.functions.money import is_exactly, is_not, sum_or_zero, total
from cuadre.functions.text import strip_chars
from cuadre.operators.dedupe import latest_per_key
from cuadre.session import written

# -- ledger reports ------------------------------------------------------------

PNL_MEASURES = (("gross", "transaction_amount"), ("sale", "sale_amount"), ("fees", "marketplace_fee"),
                ("seller_shipping", "shipping_cost_by_seller"), ("buyer_shipping", "shipping_cost_by_customer"),
                ("coupons", "coupon_fee"), ("taxes", "taxes_amount"), ("net", "net_received_amount"),
                ("refunded", "amount_refunded"), ("product_cost", "product_cost"))


def monthly_pnl_by_channel(ledger: DataFrame) -> DataFrame:
    """Profit and loss per month of purchase and sales channel."""
    aggs = [F.countDistinct("order_id").alias("orders"), F.sum("quantity").alias("units")]
    aggs += [total(sum_or_zero(F.col(src))).alias(name) for name, src in PNL_MEASURES]
    out = ledger.groupBy(month_start(F.col("date_created")).alias("month"), "marketplace").agg(*aggs)
    return out.withColumn("margin", total(F.col("net") - F.col("product_cost")))


def sku_margin(ledger: DataFrame, params: LedgerParams = LedgerParams()) -> DataFrame:
    """Margin after product cost per SKU, over sales from the cost cutoff on."""
    rows = ledger.where(F.col("date_created") >= F.lit(params.cost_cutoff))
    out = rows.groupBy("SKU").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("quantity").alias("units"),
        total(sum_or_zero(F.col("net_received_amount"))).alias("net"),
        total(sum_or_zero(F.col("product_cost"))).alias("cost"),
        F.count_if(F.col("product_cost").isNull()).alias("uncosted_rows"))
    out = out.withColumn("margin", total(F.col("net") - F.col("cost")))
    rate = F.when(F.col("net") != 0, F.col("margin").cast("double") / F.col("net").cast("double"))
    return out.withColumn("margin_rate", rate)


def refund_rate_by_sku(ledger: DataFrame) -> DataFrame:
    """Share of each SKU's ledger rows that carry a refund, and the refunded amount."""
    refunded = F.col("amount_refunded").isNotNull() & (F.col("amount_refunded") != 0)
    out = ledger.groupBy("SKU").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(refunded).alias("refunded_rows"),
        total(sum_or_zero(F.col("amount_refunded"))).alias("refunded_amount"),
        F.sum(F.when(refunded, F.col("quantity"))).alias("refunded_units"))
    return out.select("SKU", "rows", "refunded_rows",
                      (F.col("refunded_rows") / F.col("rows")).cast("double").alias("refund_rate"),
                      "refunded_amount", "refunded_units")


def unreported_orders(ledger: DataFrame) -> DataFrame:
    """Ledger rows without units from the sales report (quantity 0), shipping excluded."""
    rows = ledger.where((F.col("quantity") == 0) & is_not(F.col("operation_type"), SHIPPING_TYPE))
    return rows.select("order_id", "pack_id", "SKU", "date_created", "operation_id", "status")


def uncosted_listings(ledger: DataFrame, costs: DataFrame, params: LedgerParams = LedgerParams()) -> DataFrame:
    """Sold listings (from the cost cutoff on) that no cost line with a cost covers."""
    rows = ledger.where((F.col("date_created") >= F.lit(params.cost_cutoff)) & F.col("item_id").isNotNull())
    costed = costs.where(F.col("total_cost").isNotNull()).select(F.col("listing_number").alias("_listing")).distinct()
    rows = rows.join(costed, rows["item_id"] == costed["_listing"], "left_anti")
    return rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("rows"), F.sum("quantity").alias("units"),
                                       F.max("date_created").alias("last_sale"))


def sku_net(ledger: DataFrame) -> DataFrame:
    """Net revenue and units per non-null SKU (one row per SKU)."""
    rows = ledger.where(F.col("SKU").isNotNull())
    return rows.groupBy("SKU").agg(total(sum_or_zero(F.col("net_received_amount"))).alias("net"),
                                   F.sum("quantity").alias("units"))


def top_skus_by_net(ledger: DataFrame, k: int = 20) -> DataFrame:
    """The k SKUs with the most net revenue, ranked (ties by SKU)."""
    top = sku_net(ledger).orderBy(F.col("net").desc(), F.col("SKU").asc()).limit(k)
    w = Window.orderBy(F.col("net").desc(), F.col("SKU").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "SKU", "net", "units")


def running_share(df: DataFrame, order: list, value: str, buckets: int = 16) -> DataFrame:
    """Add ``cum`` (running sum of ``value`` in ``order``) and ``grand`` (the total).

    The rows are range-partitioned on the order, each range summed locally,
    and the per-range totals (one small row each) turned into offsets, so no
    single task sees every row. The ranges are written before they are summed,
    so that sums and offsets come from the same bounds.
    """
    ranged = written(df.repartitionByRange(buckets, *order).withColumn("_part", F.spark_partition_id()), "ranges")
    local = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = ranged.withColumn("_local", F.sum(value).over(local))
    parts = ranged.groupBy("_part").agg(F.sum(value).alias("_part_sum"))
    prior = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_offset", F.coalesce(F.sum("_part_sum").over(prior), F.lit(0)))
    parts = parts.withColumn("grand", F.sum("_part_sum").over(Window.partitionBy()))
    out = ranged.join(F.broadcast(parts.select("_part", "_offset", "grand")), "_part")
    return out.withColumn("cum", F.col("_offset") + F.col("_local")).drop("_part", "_local", "_offset")


def sku_abc_classes(ledger: DataFrame, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """A/B/C class of each SKU by cumulative share of net revenue."""
    nets = sku_net(ledger).select("SKU", "net")
    ranked = running_share(nets, [F.col("net").desc(), F.col("SKU").asc()], "net")
    share = F.try_divide(F.col("cum").cast("double"), F.col("grand").cast("double"))
    out = ranked.withColumn("cum_share", share)
    cls = F.when(F.col("cum_share") <= a_share, "A").when(F.col("cum_share") <= b_share, "B").otherwise("C")
    return out.select("SKU", "net", "cum_share", cls.alias("class"))


def weekly_units_by_sku(ledger: DataFrame) -> DataFrame:
    """Dense weekly units per SKU from its first week to the ledger's last week, zero-filled."""
    rows = ledger.where(F.col("SKU").isNotNull()).withColumn("week", week_start(F.col("date_created")))
    weekly = rows.groupBy("SKU", "week").agg(F.sum("quantity").alias("_units"), F.count(F.lit(1)).alias("_rows"))
    first = weekly.groupBy("SKU").agg(F.min("week").alias("_first"))
    last_week = ledger.agg(F.max(week_start(F.col("date_created")))).first()[0]
    if last_week is None:
        return weekly.select("SKU", "week", F.col("_units").alias("units"), F.col("_rows").alias("rows"))
    span = F.sequence(F.col("_first"), F.lit(last_week), F.expr("INTERVAL 7 DAYS"))
    grid = first.select("SKU", F.explode(span).alias("week"))
    out = grid.join(weekly, ["SKU", "week"], "left")
    return out.select("SKU", "week", F.coalesce(F.col("_units"), F.lit(0.0)).alias("units"),
                      F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("rows"))


def approx_distinct_orders_by_sku_month(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct orders per SKU and month, estimated with HyperLogLog++."""
    rows = ledger.where(F.col("SKU").isNotNull())
    return rows.groupBy("SKU", month_start(F.col("date_created")).alias("month")).agg(
        F.approx_count_distinct("order_id", rsd).cast("bigint").alias("est_orders"))


def approx_amount_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile transaction amount per channel (approximate)."""
    rows = ledger.where(F.col("transaction_amount").isNotNull())
    q = F.percentile_approx(F.col("transaction_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("marketplace").agg(q.alias("_q"))
    return out.select("marketplace", *[F.col("_q")[i].cast("double").alias(n) for i, n in
                                       enumerate(("p50", "p90", "p99"))])


def approx_heavy_skus(ledger: DataFrame, threshold: float = 0.01) -> DataFrame:
    """SKUs holding at least ``threshold`` of units sold, with their share.

    Units per SKU are a partial aggregate (one row per SKU), so the shares are
    exact at the cost of a single small shuffle.
    """
    rows = ledger.where(F.col("SKU").isNotNull())
    per_sku = rows.groupBy("SKU").agg(F.sum("quantity").alias("_units"))
    grand = per_sku.agg(F.sum("_units")).first()[0]
    if not grand:
        return per_sku.where(F.lit(False)).select("SKU", F.lit(None).cast("double").alias("est_share"))
    out = per_sku.withColumn("est_share", (F.col("_units") / F.lit(float(grand))).cast("double"))
    return out.where(F.col("est_share") >= threshold).select("SKU", "est_share")


def audit_sample(ledger: DataFrame, costs: DataFrame, seed: int = 17, fraction: float = 0.01) -> DataFrame:
    """Keep each ledger row independently with probability ``fraction``.

    The draw comes from a hash of the seed, the row's content and its copy number among identical
    rows, so it is reproducible whatever the partitioning or row order. The roll-up leaves no two rows
    alike; only a listing that the cost sheet ``costs`` holds more than once repeats them. So only rows
    of such listings are brought together to be numbered, and all others are drawn where they are read.
    """
    cols = ledger.columns
    several = costs.groupBy(F.col("listing_number").alias("item_id")).count().where(F.col("count") > 1).select("item_id")
    several = written(several, "listings-costed-more-than-once")
    alone = ledger.join(several, "item_id", "left_anti").select(*cols, F.lit(1).cast("bigint").alias("_copy"))
    copies = ledger.join(several, "item_id", "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    repeated = copies.select(*cols, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies"))).alias("_copy"))
    h = F.xxhash64(F.lit(seed), F.struct(*[F.col(c) for c in cols]), F.col("_copy"))
    u = F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)
    return alone.unionByName(repeated).where(u < fraction).select(*cols)


# -- payment-history reports -------------------------------------------------

LINEAGE = ["file_date", "file_name", "line_no"]


def latest_operation_state(deduped: DataFrame) -> DataFrame:
    """Each operation's row from the newest export that lists it."""
    payload = [c for c in deduped.columns if c not in LINEAGE and c != "operation_id"]
    out = latest_per_key(deduped, ["operation_id"], LINEAGE, payload)
    return out.select(*deduped.columns)


def payment_status_by_month(latest: DataFrame) -> DataFrame:
    """Operations per month and latest status (shipping excluded), with each status' share."""
    rows = latest.where(is_not(F.col("operation_type"), SHIPPING_TYPE))
    out = rows.groupBy(month_start(F.col("date_created")).alias("month"), "status").agg(
        F.count(F.lit(1)).alias("operations"), total(sum_or_zero(F.col("transaction_amount"))).alias("amount"))
    month_total = F.sum("operations").over(Window.partitionBy("month"))
    return out.withColumn("share", (F.col("operations") / month_total).cast("double"))


def unsettled_payments(latest: DataFrame, settlement_lines: DataFrame) -> DataFrame:
    """Approved sales that no settlement line covers yet."""
    rows = latest.where(is_exactly(F.col("status"), "approved") & is_not(F.col("operation_type"), SHIPPING_TYPE))
    ids = settlement_lines.select(F.col("SOURCE_ID").alias("_sid")).distinct()
    rows = rows.join(ids, rows["operation_id"] == ids["_sid"], "left_anti")
    return rows.select("operation_id", "external_reference", "order_id", "SKU", "date_created",
                       "transaction_amount", "file_date")


def settlement_amount_mismatch(latest: DataFrame, settlement: DataFrame) -> DataFrame:
    """Settled approved sales whose settled gross or fee disagrees with the payment export."""
    rows = latest.where(is_exactly(F.col("status"), "approved") & is_not(F.col("operation_type"), SHIPPING_TYPE))
    s = settlement.select(F.col("SOURCE_ID").alias("_sid"), F.col("file_name").alias("_file"),
                          F.col("line_no").alias("_line"), F.col("TRANSACTION_AMOUNT").alias("settled_gross"),
                          (-F.col("MKP_FEE_AMOUNT")).alias("settled_fee"))
    j = rows.join(s, rows["operation_id"] == s["_sid"], "inner")
    gross, sale, fee = F.col("settled_gross"), F.col("transaction_amount"), F.col("marketplace_fee")
    reason = (F.when(gross.isNull() | (gross == 0), F.lit("no_gross"))
              .when(gross < sale, F.lit("gross_below_sale"))
              .when((fee != 0) & (fee != F.col("settled_fee")), F.lit("fee_differs")))
    out = j.select("operation_id", F.col("_file").alias("file_name"), F.col("_line").alias("line_no"),
                   reason.alias("reason"), F.col("transaction_amount").alias("sale_amount"), "settled_gross",
                   F.col("marketplace_fee").alias("fee"), "settled_fee")
    return out.where(F.col("reason").isNotNull())


def orphan_shipping_rows(deduped: DataFrame) -> DataFrame:
    """Shipping charges whose reference has no non-refunded sale to carry them."""
    not_refunded = is_not(F.col("status"), REFUNDED_STATUS)
    ships = deduped.where(is_exactly(F.col("operation_type"), SHIPPING_TYPE) & not_refunded)
    sales = deduped.where(is_not(F.col("operation_type"), SHIPPING_TYPE) & not_refunded)
    refs = sales.select(F.col("external_reference").alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    keyed = ships.where(F.col("external_reference").isNotNull())
    keyed = keyed.join(refs, keyed["external_reference"] == refs["_ref"], "left_anti")
    cols = ["operation_id", "external_reference", "date_created", "shipping_cost", "file_name", "line_no"]
    null_sale = sales.where(F.col("external_reference").isNull()).limit(1).count() > 0
    if null_sale:
        return keyed.select(*cols)
    return keyed.select(*cols).unionByName(ships.where(F.col("external_reference").isNull()).select(*cols))


def late_refunds(deduped: DataFrame) -> DataFrame:
    """Refunds exported after the sale was first exported with another status."""
    refunded = is_exactly(F.col("status"), REFUNDED_STATUS)
    order = F.struct("file_date", "file_name", "line_no")
    g = deduped.groupBy("operation_id").agg(
        F.min(F.struct(order.alias("k"), F.col("status").alias("s"), F.col("file_date").alias("d"))).alias("_first"),
        F.min(F.when(refunded, F.col("file_date"))).alias("refund_file_date"),
        F.max(F.when(refunded, F.col("file_date"))).alias("_last_refund_date"),
        F.min(F.when(~refunded, F.col("file_date"))).alias("_first_other_date"),
        F.max(F.when(refunded, F.struct(order.alias("k"), F.col("amount_refunded").alias("a")))).alias("_last_refund"))
    g = g.where(F.col("_first_other_date") < F.col("_last_refund_date"))
    return g.select("operation_id", F.col("_first.s").alias("first_status"), F.col("_first.d").alias("first_file_date"),
                    "refund_file_date", F.col("_last_refund.a").alias("amount_refunded"))


def status_changes_across_exports(deduped: DataFrame) -> DataFrame:
    """Operations whose status changed from one export to the next, with the path."""
    versions = F.array_sort(F.collect_list(F.struct("file_date", "file_name", "line_no",
                                                     F.coalesce(F.col("status"), F.lit("null")).alias("s"))))
    g = deduped.groupBy("operation_id").agg(versions.alias("_v"), F.count(F.lit(1)).alias("versions"),
                                            F.min("file_date").alias("first_file_date"),
                                            F.max("file_date").alias("last_file_date"))
    changed = F.filter(F.col("_v"), lambda x, i: (i == 0) | (x["s"] != F.col("_v")[i - 1]["s"]))
    g = g.withColumn("_path", F.transform(changed, lambda x: x["s"]))
    return g.where(F.size("_path") >= 2).select("operation_id", F.array_join("_path", ">").alias("path"),
                                                "versions", "first_file_date", "last_file_date")


def export_lag_profile(normalized: DataFrame) -> DataFrame:
    """Days from purchase to the first export listing each operation, as a distribution."""
    first = normalized.groupBy("operation_id").agg(
        F.min(F.struct("file_date", "file_name", "line_no", "date_created")).alias("_f"))
    lag = first.select(F.datediff(F.col("_f.file_date"), F.col("_f.date_created")).cast("int").alias("lag_days"))
    out = lag.groupBy("lag_days").agg(F.count(F.lit(1)).alias("operations"))
    return out.withColumn("share", (F.col("operations") / F.sum("operations").over(Window.partitionBy())).cast("double"))


def sku_text_mismatch(normalized: DataFrame, home: DataFrame) -> DataFrame:
    """Payment SKUs that match a home SKU only after trimming and upper-casing."""
    def canon(c):
        return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))

    texts = normalized.where(F.col("SKU").isNotNull()).groupBy("SKU").agg(F.count(F.lit(1)).alias("lines"))
    skus = home.where(F.col("sku").isNotNull()).select(F.col("sku").alias("_home")).distinct()
    texts = texts.join(skus, texts["SKU"] == skus["_home"], "left_anti")
    by_key = skus.groupBy(canon(F.col("_home")).alias("_key")).agg(F.min("_home").alias("matched_sku"))
    out = texts.join(by_key, canon(texts["SKU"]) == by_key["_key"], "inner")
    return out.select("SKU", "matched_sku", "lines")


# -- settlement reports --------------------------------------------------------

def pack_summary(settlement: DataFrame) -> DataFrame:
    """Orders, operations, lines and settled gross per pack."""
    rows = settlement.where(F.col("PACK_ID").isNotNull())
    return rows.groupBy("PACK_ID").agg(F.countDistinct("ORDER_ID").alias("orders"),
                                       F.countDistinct("SOURCE_ID").alias("operations"),
                                       F.count(F.lit(1)).alias("lines"),
                                       total(sum_or_zero(F.col("TRANSACTION_AMOUNT"))).alias("gross"))


def duplicate_settlement_movements(settlement: DataFrame) -> DataFrame:
    """Operations with several distinct settlement lines."""
    g = settlement.groupBy("SOURCE_ID").agg(
        F.count(F.lit(1)).alias("lines"), total(sum_or_zero(F.col("TRANSACTION_AMOUNT"))).alias("gross"),
        F.array_sort(F.collect_set("TRANSACTION_TYPE")).alias("_types"))
    types = F.when(F.size("_types") > 0, F.array_join("_types", ","))
    return g.where(F.col("lines") >= 2).select("SOURCE_ID", "lines", "gross", types.alias("types"))


# -- stock reports ---------------------------------------------------------------

def warehouse_only_codes(snapshot: DataFrame, home: DataFrame) -> DataFrame:
    """Warehouse codes of the latest snapshot that the home-stock sheet does not list."""
    skus = home.where(F.col("sku").isNotNull()).select(F.col("sku").alias("_sku")).distinct()
    rows = snapshot.join(skus, snapshot["ml_code"] == skus["_sku"], "left_anti")
    return rows.groupBy("ml_code").agg(F.count(F.lit(1)).alias("lines"),
                                       F.coalesce(F.sum("stock_total"), F.lit(0.0)).alias("stock"))


def snapshot_stock(warehouse_lines: DataFrame) -> DataFrame:
    """Stock per code and snapshot date; of two files sharing a date the greatest name stands."""
    files = warehouse_lines.groupBy("file_date").agg(F.max("file_name").alias("_file"))
    rows = warehouse_lines.join(files, (warehouse_lines["file_date"] == files["file_date"])
                                & (warehouse_lines["file_name"] == files["_file"]), "left_semi")
    return rows.groupBy("ml_code", "file_date").agg(F.sum("stock_total").alias("stock"))


def stock_snapshot_history(warehouse_lines: DataFrame) -> DataFrame:
    """Stock per code and snapshot, with the change since the code's previous snapshot."""
    stock = snapshot_stock(warehouse_lines)
    prev = F.lag("stock").over(Window.partitionBy("ml_code").orderBy("file_date"))
    return stock.withColumn("change", F.col("stock") - prev)


def stock_valuation(stock: DataFrame, costs: DataFrame, params: LedgerParams = LedgerParams()) -> DataFrame:
    """Units on hand per home-stock row valued at its listing's unit cost."""
    listing = strip_chars(F.col("listing_id"), params.strip_chars)
    sheet = costs.select(F.col("listing_number").alias("_listing"), F.col("total_cost").alias("unit_cost"))
    j = stock.withColumn("_stripped", listing).join(sheet, F.col("_stripped") == sheet["_listing"], "left")
    value = F.round(F.col("Total") * F.col("unit_cost").cast("double"), 6).cast("decimal(38,6)")
    return j.select("sku", "listing_id", "Total", "unit_cost", value.alias("value"))


def inventory_bucket_summary(plan: DataFrame) -> DataFrame:
    """Rows, units on hand, units to reorder and units sold per cover bucket."""
    return plan.groupBy("inventory_time_group").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("Total"), F.lit(0.0)).alias("units"),
        F.sum("suggested_order").alias("suggested"), F.sum("units_sold").alias("units_sold"))


def stockout_risk(plan: DataFrame, lead_time_days: float = 20.0) -> DataFrame:
    """Selling SKUs whose cover does not reach the arrival of a new order."""
    rows = plan.where((F.col("units_sold") > 0) & (F.col("days_of_inv") <= lead_time_days))
    return rows.select("sku", "Total", "units_sold", "days_of_inv", "suggested_order", "inventory_time_group")


# -- purchase clusters -----------------------------------------------------------

def reference_clusters(deduped: DataFrame, settlement: DataFrame) -> DataFrame:
    """Payment operations grouped into purchase clusters linked by reference, order or pack."""
    from cuadre.operators.graph import connected_components

    nodes = deduped.select(F.col("operation_id").alias("node")).distinct()
    by_ref = deduped.where(F.col("external_reference").isNotNull()).select(
        F.col("operation_id").alias("node"), F.concat(F.lit("r:"), F.col("external_reference")).alias("key"))
    by_order = deduped.where(F.col("order_id").isNotNull()).select(
        F.col("operation_id").alias("node"), F.concat(F.lit("o:"), F.col("order_id")).alias("key"))
    packs = settlement.where(F.col("PACK_ID").isNotNull()).select(
        F.col("SOURCE_ID").alias("node"), F.concat(F.lit("p:"), F.col("PACK_ID")).alias("key"))
    packs = packs.join(nodes, "node", "left_semi")
    comps = connected_components(nodes, by_ref.unionByName(by_order).unionByName(packs))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(F.col("node").alias("operation_id"),
                                                 F.col("component").alias("cluster_id"), "cluster_size")


def channel_fee_rates(ledger: DataFrame) -> DataFrame:
    """Fee, seller shipping and net as shares of gross per month and channel.

    Only rows without a refund count: a refund shows the refunded amount as
    gross with every deduction zeroed, which would dilute the rates.
    """
    rows = ledger.where(F.col("amount_refunded") == 0)
    out = rows.groupBy(month_start(F.col("date_created")).alias("month"), "marketplace").agg(
        F.countDistinct("order_id").alias("orders"),
        total(sum_or_zero(F.col("transaction_amount"))).alias("gross"),
        total(sum_or_zero(F.col("marketplace_fee"))).alias("fees"),
        total(sum_or_zero(F.col("shipping_cost_by_seller"))).alias("seller_shipping"),
        total(sum_or_zero(F.col("net_received_amount"))).alias("net"))

    def share(c):
        return F.when(F.col("gross") != 0, F.col(c).cast("double") / F.col("gross").cast("double"))

    return out.select("month", "marketplace", "orders", "gross", "fees", "seller_shipping", "net",
                      share("fees").alias("fee_rate"), share("seller_shipping").alias("shipping_rate"),
                      share("net").alias("net_rate"))
