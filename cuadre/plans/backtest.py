"""The inventory plan as of every warehouse snapshot date.

For each snapshot date D the plan uses that snapshot's stock and only the
sales dated on or before D. Demand per SKU as of D is an as-of lookup: the
ledger is first reduced to units per SKU and day (bounded by the number of
days, whatever the volume), a 31-day range window gives the units of the
window ending at each sale day, and each (SKU, D) marker takes the latest
sale day on or before D through a last-value window over that short series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadre.config import PlanParams
from cuadre.operators.inventory import HOME_COLUMNS, add_plan_measures, select_plan
from cuadre.schemas import INVENTORY_PLAN
from cuadre.sources.catalog import CleanFeeds


AS_OF_PLAN = T.StructType([T.StructField("snapshot_date", T.DateType(), True)] + list(INVENTORY_PLAN.fields))


def snapshot_files(catalog: DataFrame) -> DataFrame:
    """Usable warehouse files, one per date (the greatest name): file_name, snapshot_date."""
    files = catalog.where((F.col("feed") == "warehouse_stock") & F.col("reason").isNull())
    best = files.groupBy("file_date").agg(F.max("file_name").alias("file_name"))
    return best.select("file_name", F.col("file_date").alias("snapshot_date"))


def demand_as_of(ledger: DataFrame, dates: list, params: PlanParams = PlanParams()) -> DataFrame:
    """sku_demand as of each date in ``dates``: snapshot_date, SKU, units_sold, date_last_sale, start_date_range."""
    daily = ledger.groupBy("SKU", "date_created").agg(F.sum("quantity").alias("_units"))
    day = F.unix_date(F.col("date_created"))
    window = Window.partitionBy("SKU").orderBy(day).rangeBetween(-params.window_days, 0)
    series = daily.select("SKU", F.col("date_created").alias("_day"),
                          F.sum("_units").over(window).alias("_w"), F.lit(0).alias("_kind"))
    skus = daily.select("SKU").distinct()
    markers = skus.select("SKU", F.explode(F.array(*[F.lit(d) for d in dates])).alias("_day")) \
        .select("SKU", "_day", F.lit(None).cast("double").alias("_w"), F.lit(1).alias("_kind"))
    both = series.unionByName(markers)
    upto = Window.partitionBy("SKU").orderBy("_day", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    last_day = F.last(F.when(F.col("_kind") == 0, F.col("_day")), ignorenulls=True).over(upto)
    last_w = F.last(F.when(F.col("_kind") == 0, F.col("_w")), ignorenulls=True).over(upto)
    both = both.select("SKU", "_day", "_kind", last_day.alias("date_last_sale"), last_w.alias("_units"))
    out = both.where((F.col("_kind") == 1) & F.col("date_last_sale").isNotNull())
    units = F.when(F.col("SKU").isNull(), F.lit(0.0)).otherwise(F.coalesce(F.col("_units"), F.lit(0.0)))
    return out.select(F.col("_day").alias("snapshot_date"), "SKU", units.alias("units_sold"), "date_last_sale",
                      F.date_sub(F.col("date_last_sale"), params.window_days).alias("start_date_range"))


def plan_as_of_snapshots(feeds: CleanFeeds, ledger: DataFrame, params: PlanParams = PlanParams()) -> DataFrame:
    """Inventory plan rows for every snapshot date, tagged ``snapshot_date``.

    The snapshot dates are file metadata (one per warehouse export), so they
    are listed on the driver and attached to the home-stock rows with an
    explode rather than a join.
    """
    spark = ledger.sparkSession
    snaps = snapshot_files(feeds.catalog)
    dates = [r.snapshot_date for r in snaps.select("snapshot_date").collect()]
    if not dates:
        return spark.createDataFrame([], AS_OF_PLAN)
    lines = feeds.warehouse_stock.join(snaps, "file_name", "inner").select(
        F.col("snapshot_date").alias("_d"), F.col("ml_code").alias("_code"), F.col("stock_total").alias("_stock"))
    home = feeds.home_stock.select(*HOME_COLUMNS, F.explode(F.array(*[F.lit(d) for d in dates])).alias("snapshot_date"))
    stock = home.join(lines, (home["snapshot_date"] == lines["_d"]) & (home["sku"] == lines["_code"]), "left")
    stock = stock.withColumn("stock_total", F.coalesce(F.col("_stock"), F.lit(0.0)))
    stock = stock.withColumn("Total", F.col("stock_total") + F.col("home_units"))
    demand = demand_as_of(ledger, dates, params).select(
        F.col("snapshot_date").alias("_dd"), F.col("SKU").alias("_sku"), F.col("units_sold").alias("_units"),
        "date_last_sale", "start_date_range")
    j = stock.join(demand, (stock["snapshot_date"] == demand["_dd"]) & stock["sku"].eqNullSafe(demand["_sku"]), "left")
    j = j.withColumn("units_sold", F.coalesce(F.col("_units"), F.lit(0.0)))
    return select_plan(add_plan_measures(j, params), ("snapshot_date",))
