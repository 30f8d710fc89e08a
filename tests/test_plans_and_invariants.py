"""Physical-plan checks and accounting invariants of the ledger."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cuadre.plans import jobs
from cuadre.schemas import LEDGER_MEASURES
from tests.builders import activity, write_feeds
from tests.oracle import rows_of

PLAN_JOBS = ["product_cost", "order_rollup", "sku_demand", "monthly_pnl_by_channel", "shipping_allocation",
             "stock_combine", "weekly_units_by_sku", "sku_abc_classes", "inventory_plan_as_of_snapshots",
             "new_sales_anti_join", "approx_heavy_skus", "orphan_shipping_rows"]
FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_nested_loops_or_python_in_plans(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def test_gross_equals_net_plus_deductions(spark, data_dir):
    rec = jobs.chain(spark, os.path.join(data_dir, "sf0.01")).reconciled()
    settled = rec.where(F.col("transaction_amount").isNotNull() & (F.col("transaction_amount") != 0)
                        & (F.col("amount_refunded") == 0) & F.col("coupon_fee").isNotNull()
                        & F.col("net_received_amount").isNotNull())
    parts = (F.col("net_received_amount") + F.col("marketplace_fee") + F.col("shipping_cost_by_seller")
             + F.col("shipping_cost_by_customer") + F.col("coupon_fee") + F.col("taxes_amount"))
    assert settled.count() > 0
    assert settled.where(F.col("transaction_amount") != parts).count() == 0


def test_transaction_totals_equal_ledger_columns(spark, data_dir):
    ledger = jobs.chain(spark, os.path.join(data_dir, "sf0.01")).ledger().cache()
    from cuadre.operators.rollup import unpivot_measures
    long = unpivot_measures(ledger)
    by_type = {r.transaction_type: r.s for r in long.groupBy("transaction_type").agg(F.sum("amount").alias("s")).collect()}
    sums = ledger.agg(*[F.sum(c).alias(c) for c in LEDGER_MEASURES]).first().asDict()
    for m in LEDGER_MEASURES:
        assert (by_type.get(m) or 0) == (sums[m] or 0), m


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_of(jobs.product_cost(spark, root))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = rows_of(jobs.product_cost(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def large_tables_plan(spark, job) -> str:
    """The plan of a job over tables that are too large to be broadcast."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        root = write_feeds(spark, [activity("01/07/2023 10:00:00", "MCO1", "A", "r", "p", "approved", "regular_payment", 9, 0, 0, 0, 9, "card", 0, "o")])
        return job(spark, root)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_orders_are_rolled_up_where_their_units_were_found(spark):
    plan = large_tables_plan(spark, jobs.order_rollup)
    assert "Exchange hashpartitioning(_order" in plan and "Exchange hashpartitioning(order_id" not in plan


def test_audit_sample_builds_the_ledger_once(spark):
    assert "sale_number" not in large_tables_plan(spark, jobs.audit_sample)
