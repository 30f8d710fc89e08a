"""Stock, demand and the inventory plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadre.config import PlanParams
from cuadre.functions import inventory as inv
from cuadre.schemas import INVENTORY_PLAN

HOME_COLUMNS = ("sku", "listing_id", "provider", "title", "reference", "detail", "state", "home_units")


def latest_snapshot_file(catalog: DataFrame) -> DataFrame:
    """The usable warehouse snapshot file with the greatest export date, then name (one row)."""
    files = catalog.where((F.col("feed") == "warehouse_stock") & F.col("reason").isNull())
    best = files.agg(F.max(F.struct("file_date", "file_name")).alias("_f"))
    return best.select(F.col("_f.file_name").alias("file_name"), F.col("_f.file_date").alias("snapshot_date")) \
        .where(F.col("file_name").isNotNull())


def latest_snapshot(warehouse: DataFrame, catalog: DataFrame) -> DataFrame:
    """All lines of the newest usable warehouse file, repeated codes included."""
    chosen = F.broadcast(latest_snapshot_file(catalog).select("file_name"))
    return warehouse.join(chosen, "file_name", "left_semi").select(
        "ml_code", "listing_id", "stock_total", "file_date", "file_name", "line_no")


def combine_stock(home: DataFrame, snapshot: DataFrame, by: tuple = ()) -> DataFrame:
    """Home-stock rows with the warehouse stock of their SKU and the total on hand.

    Each home row pairs with every snapshot line of its exact code (k lines
    give k rows); with none it gets 0. Codes held only in the warehouse do
    not appear. Total is null when the home units are null. Rows meet only
    within the same keys ``by``, for several plans at once.
    """
    wh = snapshot.select(F.col("ml_code").alias("_code"), F.col("stock_total").alias("_stock"), *_renamed(by))
    j = home.join(wh, _matching(home["sku"] == wh["_code"], home, wh, by), "left")
    stock = F.coalesce(F.col("_stock"), F.lit(0.0))
    return j.select(*HOME_COLUMNS, stock.alias("stock_total"),
                    (stock + F.col("home_units")).alias("Total"), *by)


def _renamed(by: tuple) -> list:
    return [F.col(k).alias("_b_" + k) for k in by]


def _matching(condition, left: DataFrame, right: DataFrame, by: tuple):
    for key in by:
        condition = condition & (left[key] == right["_b_" + key])
    return condition


def daily_units(ledger: DataFrame, by: tuple = ()) -> DataFrame:
    """Units sold per SKU and day. Parts of a ledger give parts that add up, so ``sku_demand`` takes them in its place."""
    return ledger.groupBy("SKU", "date_created", *by).agg(F.sum("quantity").alias("quantity"))


def sku_demand(ledger: DataFrame, params: PlanParams = PlanParams(), by: tuple = ()) -> DataFrame:
    """Units sold per SKU over the window ending at the SKU's own last sale.

    One row per SKU value, null included. The ledger is read once and reduced
    to units per SKU and day, so that a best-selling SKU is a series of days
    by the time it is shuffled. A null SKU sells 0 units but keeps its dates.
    With keys ``by`` there is one row per SKU and keys.
    """
    daily = daily_units(ledger, by)
    last = F.max("date_created").over(Window.partitionBy("SKU", *by))
    daily = daily.withColumn("date_last_sale", last).withColumn(
        "start_date_range", F.date_sub("date_last_sale", params.window_days))
    out = (daily.where(F.col("date_created") >= F.col("start_date_range"))
           .groupBy("SKU", "date_last_sale", "start_date_range", *by).agg(F.sum("quantity").alias("_units")))
    units = F.when(F.col("SKU").isNull(), F.lit(0.0)).otherwise(F.coalesce(F.col("_units"), F.lit(0.0)))
    return out.select("SKU", units.alias("units_sold"), "date_last_sale", "start_date_range", *by)


def add_plan_measures(rows: DataFrame, params: PlanParams = PlanParams()) -> DataFrame:
    """Daily rate, days of cover, cover target, stock at arrival, reorder and bucket.

    ``rows`` carry ``Total`` and ``units_sold``.
    """
    j = rows.withColumn("daily_avg", inv.daily_rate(F.col("units_sold"), params))
    j = j.withColumn("days_of_inv", inv.days_of_cover(F.col("Total"), F.col("daily_avg"), params))
    j = j.withColumn("60_days_inv", inv.cover_stock(F.col("daily_avg"), params))
    j = j.withColumn("sales_until_arrival", inv.sales_until_arrival(F.col("daily_avg"), params))
    j = j.withColumn("units_avl_lt", F.col("Total") - F.col("sales_until_arrival"))
    j = j.withColumn("suggested_order", inv.suggested_order(F.col("60_days_inv"), F.col("units_avl_lt")))
    return j.withColumn("inventory_time_group", inv.cover_bucket(F.col("days_of_inv")))


PLAN_COLUMNS = tuple(INVENTORY_PLAN.fieldNames())


def select_plan(df: DataFrame, leading: tuple = ()) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in leading + PLAN_COLUMNS])


def plan_inventory(stock: DataFrame, demand: DataFrame, params: PlanParams = PlanParams(), by: tuple = ()) -> DataFrame:
    """Days of cover, reorder quantity and cover bucket per home-stock row.

    Demand attaches by SKU, null-safe; a row without demand sold 0 units and
    has no sale dates.
    """
    d = demand.select(F.col("SKU").alias("_sku"), F.col("units_sold").alias("_units"),
                      "date_last_sale", "start_date_range", *_renamed(by))
    j = stock.join(d, _matching(stock["sku"].eqNullSafe(d["_sku"]), stock, d, by), "left")
    j = j.withColumn("units_sold", F.coalesce(F.col("_units"), F.lit(0.0)))
    return select_plan(add_plan_measures(j, params), by)
