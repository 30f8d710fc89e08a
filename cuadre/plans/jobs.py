"""Runnable jobs over a feed folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the feed tables (see ``cuadre.sources.feeds``).
Jobs that the books define as writes (ledgers, cancelled log, plan,
rejects) write to a new folder under the session's checkpoint root and
return what they read back from it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.config import BANNER_FEEDS, WORKBOOK_FEEDS, LedgerParams, PlanParams
from cuadre.operators import dedupe, inventory, reconcile, rollup
from cuadre.plans import audits, backtest, forecast, reports, trading
from cuadre.sources import archive, manifest
from cuadre.plans.ledger import Chain, cold_start_batch_id, run_batch
from cuadre.schemas import INVENTORY_PLAN
from cuadre.session import work_dir, written
from cuadre.sources.catalog import (CleanFeeds, clean_feeds, file_catalog, file_dates,
                                    quarantine, rejected_lines)
from cuadre.sources.feeds import load_feeds
from cuadre.sources.raw_files import RawExports, open_exports
from cuadre.sources.tables import LedgerStore


def clean(spark: SparkSession, root: str) -> CleanFeeds:
    return clean_feeds(load_feeds(spark, root))


def chain(spark: SparkSession, root: str, params: LedgerParams = LedgerParams()) -> Chain:
    return Chain(clean(spark, root), params)


# -- ingestion -------------------------------------------------------------

def file_date_extract(spark: SparkSession, root: str) -> DataFrame:
    """Export date of every file of the four dated feeds, from its name."""
    return file_dates(load_feeds(spark, root))


def bad_file_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined files with reason and line count; their lines go to a rejects table."""
    feeds = load_feeds(spark, root)
    catalog = written(file_catalog(feeds), "file-catalog")
    out = work_dir(spark, "rejects")
    for feed in ("activities", "settlement", "sales_report", "warehouse_stock"):
        rejected_lines(feeds, catalog, feed).write.mode("overwrite").parquet(f"{out}/{feed}")
    return quarantine(catalog)


def raw_exports(spark: SparkSession, root: str) -> RawExports:
    return open_exports(spark.read.parquet(f"{root.rstrip('/')}/raw_exports.parquet"))


def raw_file_check(spark: SparkSession, root: str) -> DataFrame:
    """Every raw export file with its row count, or the reason to set it aside."""
    return raw_exports(spark, root).files


def workbook_feed_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the workbook exports: its feed, and its typed columns under that feed's name."""
    exports = raw_exports(spark, root)
    tables = [exports.feed(feed).select(F.lit(feed).alias("feed"), F.struct("*").alias(feed))
              for feed in WORKBOOK_FEEDS]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def header_row_detect(spark: SparkSession, root: str) -> DataFrame:
    """The heading row found under the banner rows of each sales report and warehouse export; null when there is none."""
    exports = raw_exports(spark, root)
    files = exports.files.where(F.col("feed").isin(*BANNER_FEEDS))
    return files.join(exports.headings.withColumnRenamed("src_file", "file_name"), "file_name", "left").select(
        "feed", "file_name", "header_row", (F.col("header_row") - 1).alias("banner_rows"))


def drop_folder_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole job on a folder of raw export files; returns the sales ledger.

    Writes the three ledger tables, the inventory plan, the archive of the
    dated exports and, under ``files_set_aside``, the files left out with
    their reasons.
    """
    exports = raw_exports(spark, root)
    feeds = clean_feeds(exports.feeds())
    store = LedgerStore(spark, work_dir(spark, "drop-folder"))
    run_batch(store, feeds, cold_start_batch_id(feeds))
    ledger = store.read("sales_ledger", keep_batch=False)
    store.replace("inventory_plan", plan_from(feeds, ledger), INVENTORY_PLAN)
    archive.archive_feeds(feeds, store.path("archive"))
    exports.files.where(F.col("reason").isNotNull()).write.parquet(store.path("files_set_aside"))
    return ledger


def activity_normalize(spark: SparkSession, root: str) -> DataFrame:
    return chain(spark, root).normalized()


def dedupe_overlapping_exports(spark: SparkSession, root: str) -> DataFrame:
    return chain(spark, root).activities()


def settlement_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return chain(spark, root).settlement()


def sales_report_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return chain(spark, root).report()


# -- reconciliation steps --------------------------------------------------

def settlement_enrich(spark: SparkSession, root: str) -> DataFrame:
    return chain(spark, root).enriched()


def shipping_allocation(spark: SparkSession, root: str) -> DataFrame:
    return chain(spark, root).allocated()


def net_gross_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return chain(spark, root).reconciled()


def refund_union(spark: SparkSession, root: str) -> DataFrame:
    return chain(spark, root).live()


def quantity_channel(spark: SparkSession, root: str) -> DataFrame:
    return chain(spark, root).quantified()


def refund_override(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.override_refunds(quantity_channel(spark, root))


def order_rollup(spark: SparkSession, root: str) -> DataFrame:
    return rollup.spell_lists(chain(spark, root).orders())


def product_cost(spark: SparkSession, root: str) -> DataFrame:
    return chain(spark, root).ledger()


# -- the three ledger tables (written, then read back) ----------------------

def cold_start(spark: SparkSession, root: str, params: LedgerParams = LedgerParams()) -> LedgerStore:
    """Run the whole input as one batch into a fresh store and return the store."""
    feeds = clean(spark, root)
    store = LedgerStore(spark, work_dir(spark, "ledger"))
    run_batch(store, feeds, cold_start_batch_id(feeds), params)
    return store


def sales_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Reconciled order lines of all exports, as a cold start with no history."""
    return cold_start(spark, root).read("sales_ledger", keep_batch=False)


def transaction_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One row per non-zero money measure of each new ledger row."""
    return cold_start(spark, root).read("transaction_ledger", keep_batch=False)


def cancelled_sales(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled, rejected and pending operations with their reconciled amounts."""
    return cold_start(spark, root).read("cancelled_sales", keep_batch=False)


# -- inventory ---------------------------------------------------------------

def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    feeds = clean(spark, root)
    return inventory.latest_snapshot(feeds.warehouse_stock, feeds.catalog)


def stock_combine(spark: SparkSession, root: str) -> DataFrame:
    feeds = clean(spark, root)
    return inventory.combine_stock(feeds.home_stock, inventory.latest_snapshot(feeds.warehouse_stock, feeds.catalog))


def sku_demand(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per SKU over the 31 days ending at its last sale."""
    return inventory.sku_demand(chain(spark, root).ledger())


def plan_from(feeds: CleanFeeds, ledger: DataFrame, params: PlanParams = PlanParams()) -> DataFrame:
    stock = inventory.combine_stock(feeds.home_stock, inventory.latest_snapshot(feeds.warehouse_stock, feeds.catalog))
    return inventory.plan_inventory(stock, inventory.sku_demand(ledger, params), params)


def inventory_plan(spark: SparkSession, root: str) -> DataFrame:
    """Cover, reorder quantity and bucket per home-stock row, from the whole written ledger."""
    feeds = clean(spark, root)
    store = LedgerStore(spark, work_dir(spark, "ledger"))
    run_batch(store, feeds, cold_start_batch_id(feeds))
    plan = plan_from(feeds, store.read("sales_ledger", keep_batch=False))
    return store.replace("inventory_plan", plan, INVENTORY_PLAN)


# -- reports -------------------------------------------------------------------

def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return chain(spark, root).ledger()


def monthly_pnl_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_pnl_by_channel(_ledger(spark, root))


def sku_margin(spark: SparkSession, root: str) -> DataFrame:
    return reports.sku_margin(_ledger(spark, root))


def refund_rate_by_sku(spark: SparkSession, root: str) -> DataFrame:
    return reports.refund_rate_by_sku(_ledger(spark, root))


def unreported_orders(spark: SparkSession, root: str) -> DataFrame:
    return reports.unreported_orders(_ledger(spark, root))


def uncosted_listings(spark: SparkSession, root: str) -> DataFrame:
    c = chain(spark, root)
    return reports.uncosted_listings(c.ledger(), c.feeds.product_costs)


def top_skus_by_net(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_skus_by_net(_ledger(spark, root))


def sku_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    return reports.sku_abc_classes(_ledger(spark, root))


def weekly_units_by_sku(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekly_units_by_sku(_ledger(spark, root))


def approx_distinct_orders_by_sku_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_orders_by_sku_month(_ledger(spark, root))


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_amount_quantiles(_ledger(spark, root))


def approx_heavy_skus(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_heavy_skus(_ledger(spark, root))


def audit_sample(spark: SparkSession, root: str) -> DataFrame:
    """The ledger is written once before, with its member lists short: rows that a listing repeats are read apart."""
    ledger = rollup.spell_lists(written(chain(spark, root).costed(), "order-lines"))
    return reports.audit_sample(ledger, load_feeds(spark, root).product_costs)


def latest_operation_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_operation_state(chain(spark, root).activities())


def payment_status_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_status_by_month(latest_operation_state(spark, root))


def unsettled_payments(spark: SparkSession, root: str) -> DataFrame:
    c = chain(spark, root)
    return reports.unsettled_payments(reports.latest_operation_state(c.activities()), c.feeds.settlement)


def settlement_amount_mismatch(spark: SparkSession, root: str) -> DataFrame:
    c = chain(spark, root)
    return reports.settlement_amount_mismatch(reports.latest_operation_state(c.activities()), c.settlement())


def orphan_shipping_rows(spark: SparkSession, root: str) -> DataFrame:
    return reports.orphan_shipping_rows(chain(spark, root).activities())


def late_refunds(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_refunds(chain(spark, root).activities())


def status_changes_across_exports(spark: SparkSession, root: str) -> DataFrame:
    return reports.status_changes_across_exports(chain(spark, root).activities())


def export_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.export_lag_profile(chain(spark, root).normalized())


def sku_text_mismatch(spark: SparkSession, root: str) -> DataFrame:
    c = chain(spark, root)
    return reports.sku_text_mismatch(c.normalized(), c.feeds.home_stock)


def pack_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.pack_summary(chain(spark, root).settlement())


def duplicate_settlement_movements(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_settlement_movements(chain(spark, root).settlement())


def warehouse_only_codes(spark: SparkSession, root: str) -> DataFrame:
    feeds = clean(spark, root)
    return reports.warehouse_only_codes(inventory.latest_snapshot(feeds.warehouse_stock, feeds.catalog),
                                        feeds.home_stock)


def stock_snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.stock_snapshot_history(clean(spark, root).warehouse_stock)


def stock_valuation(spark: SparkSession, root: str) -> DataFrame:
    feeds = clean(spark, root)
    stock = inventory.combine_stock(feeds.home_stock, inventory.latest_snapshot(feeds.warehouse_stock, feeds.catalog))
    return reports.stock_valuation(stock, feeds.product_costs)


def _plan(spark: SparkSession, root: str) -> DataFrame:
    c = chain(spark, root)
    return plan_from(c.feeds, c.ledger())


def inventory_bucket_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.inventory_bucket_summary(_plan(spark, root))


def stockout_risk(spark: SparkSession, root: str) -> DataFrame:
    return reports.stockout_risk(_plan(spark, root))


# -- drop folder, archive and history ---------------------------------------

def feed_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Drop-folder files assigned to the six feeds."""
    return manifest.feed_manifest(load_feeds(spark, root).drop_files)


def feed_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Whether the sales and inventory stages may run on the files present."""
    feeds = clean(spark, root)
    listing = load_feeds(spark, root).drop_files
    return manifest.feed_readiness(manifest.usable_files(manifest.feed_manifest(listing), feeds.catalog))


def raw_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every usable dated export under feed / export date / file; list what was archived."""
    feeds = clean(spark, root)
    out = work_dir(spark, "archive")
    archive.archive_feeds(feeds, out)
    return archive.archive_summary(spark, out)


def history_before(feeds: CleanFeeds, cut) -> CleanFeeds:
    """The same feeds restricted to dated files exported before ``cut``."""
    from dataclasses import replace
    before = {f: feeds.get(f).where(F.col("file_date") < F.lit(cut)) for f in ("activities", "settlement", "sales_report")}
    return replace(feeds, **before)


NEW_SALES_CUT = __import__("datetime").date(2024, 1, 1)


def new_sales_anti_join(spark: SparkSession, root: str, cut=NEW_SALES_CUT) -> DataFrame:
    """Activities lines exported on or after ``cut`` whose reference the earlier ledger lacks."""
    from cuadre.plans.ledger import drop_loaded_references
    feeds = clean(spark, root)
    history = Chain(history_before(feeds, cut)).ledger()
    lines = feeds.activities.where(F.col("file_date") >= F.lit(cut))
    return drop_loaded_references(lines, history).drop("file_date")


def inventory_plan_as_of_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The plan at every warehouse snapshot date, with only sales known by then."""
    c = chain(spark, root)
    return backtest.plan_as_of_snapshots(c.feeds, c.ledger())


def reference_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Operations grouped into purchase clusters through shared references, orders and packs."""
    c = chain(spark, root)
    return reports.reference_clusters(c.activities(), c.settlement())


def _forecast(ledger: DataFrame) -> DataFrame:
    return forecast.demand_forecast(written(ledger.select("SKU", "date_created", "quantity"), "sold-units"))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily units per SKU for the 28 days after the last sale, learned from the ledger."""
    return _forecast(_ledger(spark, root))


def reorder_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The date by which each SKU must be reordered, given its forecast, stock and the lead time."""
    c = chain(spark, root)
    snapshot = inventory.latest_snapshot(c.feeds.warehouse_stock, c.feeds.catalog)
    return audits.reorder_calendar(_forecast(c.ledger()), c.feeds.home_stock, snapshot)


def warehouse_movement_audit(spark: SparkSession, root: str) -> DataFrame:
    """Changes in warehouse stock that sales do not explain."""
    c = chain(spark, root)
    return audits.warehouse_movement_audit(reports.stock_snapshot_history(c.feeds.warehouse_stock), c.ledger())


def sales_report_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Sales missing from the ledger or the marketplace's report, and payouts that differ."""
    c = chain(spark, root)
    payouts = dedupe.dedupe_sales_report(c.feeds.sales_report, values=("total",))
    return audits.sales_report_reconciliation(c.orders(), payouts)


def refund_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Per approved operation: the modelled chance of a later refund."""
    from cuadre.plans.risk import refund_risk
    c = chain(spark, root)
    return refund_risk(c.activities(), c.report())


def channel_fee_rates(spark: SparkSession, root: str) -> DataFrame:
    """Fee, shipping and net rates of gross per month and channel, over sales without refunds."""
    return reports.channel_fee_rates(_ledger(spark, root))


# -- running the shop ------------------------------------------------------------

def purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    """What to order: one folder of lines per provider, and lines without a provider apart."""
    c = chain(spark, root)
    snapshot = inventory.latest_snapshot(c.feeds.warehouse_stock, c.feeds.catalog)
    lines = written(trading.purchase_orders(c.feeds.home_stock, snapshot, inventory.sku_demand(c.ledger()), c.feeds.product_costs), "order-lines")
    folder = work_dir(spark, "purchase-orders")
    named, unnamed = lines.where(F.col("provider").isNotNull()), lines.where(F.col("provider").isNull())
    named.withColumn("order_for", F.col("provider")).write.mode("overwrite").partitionBy("order_for").parquet(f"{folder}/orders")
    unnamed.write.mode("overwrite").parquet(f"{folder}/without_provider")
    read = spark.read.schema(lines.schema)
    return read.parquet(f"{folder}/orders").drop("order_for").unionByName(read.parquet(f"{folder}/without_provider"))


def receivables_by_month(spark: SparkSession, root: str) -> DataFrame:
    c = chain(spark, root)
    latest = written(reports.latest_operation_state(c.activities()), "latest-operations")
    return trading.receivables_by_month(latest, c.settlement())


def sold_together(spark: SparkSession, root: str) -> DataFrame:
    return trading.sold_together(latest_operation_state(spark, root))
