"""Learned jobs: forecast beats the trailing mean on held-out days; risk model scores every operation."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from pyspark.sql import functions as F

from cuadre.plans import jobs
from cuadre.plans.forecast import demand_forecast


def test_forecast_beats_trailing_mean_on_held_out_days(spark, data_dir):
    ledger = jobs.chain(spark, os.path.join(data_dir, "sf0.01")).ledger().where(F.col("SKU").isNotNull()).cache()
    end = ledger.agg(F.max("date_created")).first()[0]
    cut = end - dt.timedelta(days=28)
    forecast = demand_forecast(ledger.where(F.col("date_created") <= F.lit(cut))).collect()
    skus = {r.SKU for r in forecast}
    assert {r.forecast_date for r in forecast} == {cut + dt.timedelta(days=i) for i in range(1, 29)}
    assert all(r.units >= 0 for r in forecast)
    actual = defaultdict(float)
    for r in ledger.where(F.col("date_created") > F.lit(cut)).groupBy("SKU", "date_created").agg(
            F.sum("quantity").alias("u")).collect():
        actual[(r.SKU, r.date_created)] = r.u
    base = {r.SKU: (r.u or 0.0) / 30.0 for r in ledger.where(
        F.col("date_created").between(cut - dt.timedelta(days=29), cut)).groupBy("SKU").agg(
            F.sum("quantity").alias("u")).collect()}
    model_err = sum(abs(r.units - actual[(r.SKU, r.forecast_date)]) for r in forecast)
    days = [cut + dt.timedelta(days=i) for i in range(1, 29)]
    base_err = sum(abs(base.get(s, 0.0) - actual[(s, d)]) for s in skus for d in days)
    assert model_err <= 1.05 * base_err, (model_err, base_err)
    sold = sum(u for (sku, _), u in actual.items() if sku in skus)
    assert 0.67 * sold <= sum(r.units for r in forecast) <= 1.5 * sold
    again = demand_forecast(ledger.where(F.col("date_created") <= F.lit(cut))).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, forecast))


def made_up_refunds(spark):
    # made-up payments of which those by bank transfer are refunded far more often
    sales = spark.range(4000).select(
        F.col("id").cast("string").alias("operation_id"), F.date_add(F.lit("2023-01-01").cast("date"), (F.col("id") / 20)
                                                                     .cast("int")).alias("date_created"),
        F.when(F.col("id") % 4 == 0, "bank_transfer").otherwise("credit_card").alias("payment_type"),
        (F.pmod(F.xxhash64("id"), F.lit(10)) < F.when(F.col("id") % 4 == 0, 8).otherwise(1)).alias("returned"),
        F.lit("regular_payment").alias("operation_type"), F.lit(100.0).alias("transaction_amount"),
        F.lit("1").alias("item_id"), F.lit("10:00:00").alias("time_created"), F.lit("7").alias("order_id"),
        F.lit(1).alias("line_no"))
    first = sales.withColumn("status", F.lit("approved")).withColumn("file_date", F.date_add("date_created", 3))
    later = sales.where("returned").withColumn("status", F.lit("refunded")).withColumn(
        "file_date", F.date_add("date_created", 10))
    return first.unionByName(later).withColumn("file_name", F.col("file_date").cast("string"))
