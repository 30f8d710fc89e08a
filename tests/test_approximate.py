"""Approximate reports and the audit sample, checked against exact brute force."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cuadre.plans import jobs, reports


def _ledger(spark, data_dir):
    return jobs.chain(spark, os.path.join(data_dir, "sf0.01")).ledger().cache()


def test_distinct_orders_within_bounds(spark, data_dir):
    ledger = _ledger(spark, data_dir)
    est = {(r.SKU, r.month): r.est_orders for r in reports.approx_distinct_orders_by_sku_month(ledger).collect()}
    exact = ledger.where(F.col("SKU").isNotNull()).groupBy(
        "SKU", F.trunc("date_created", "month").alias("month")).agg(F.countDistinct("order_id").alias("n")).collect()
    assert set(est) == {(r.SKU, r.month) for r in exact}
    for r in exact:
        e = est[(r.SKU, r.month)]
        assert e >= 0
        assert abs(e - r.n) <= (2 if r.n < 40 else 0.05 * r.n), (r, e)


def test_quantiles_within_rank_bounds(spark, data_dir):
    ledger = _ledger(spark, data_dir)
    values = defaultdict(list)
    for r in ledger.where(F.col("transaction_amount").isNotNull()).select("marketplace", "transaction_amount").collect():
        values[r.marketplace].append(float(r.transaction_amount))
    for r in reports.approx_amount_quantiles(ledger).collect():
        xs = sorted(values[r.marketplace])
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1, (r.marketplace, q, v)


def test_heavy_skus_cover_every_heavy_one(spark, data_dir):
    ledger = _ledger(spark, data_dir)
    units = Counter()
    for r in ledger.where(F.col("SKU").isNotNull()).select("SKU", "quantity").collect():
        units[r.SKU] += r.quantity
    grand = sum(units.values())
    got = {r.SKU: r.est_share for r in reports.approx_heavy_skus(ledger).collect()}
    for sku, u in units.items():
        if u >= 0.01 * grand:
            assert sku in got and abs(got[sku] - u / grand) <= 0.001
        if u < 0.005 * grand:
            assert sku not in got


def test_audit_sample_is_reproducible_and_binomial(spark, data_dir):
    ledger, costs = _ledger(spark, data_dir), jobs.clean(spark, os.path.join(data_dir, "sf0.01")).product_costs
    a = sorted(map(repr, reports.audit_sample(ledger, costs, seed=3).collect()))
    b = sorted(map(repr, reports.audit_sample(ledger.repartition(7), costs, seed=3).collect()))
    c = sorted(map(repr, reports.audit_sample(ledger, costs, seed=4).collect()))
    assert a == b and a != c
    full = Counter(map(repr, ledger.collect()))
    assert not Counter(a) - full
    per_month = Counter(r.m for r in ledger.select(F.trunc("date_created", "month").alias("m")).collect())
    kept = Counter(r.m for r in reports.audit_sample(ledger, costs, seed=3).select(
        F.trunc("date_created", "month").alias("m")).collect())
    for month, n in per_month.items():
        mean, sd = n * 0.01, math.sqrt(n * 0.01 * 0.99)
        assert kept[month] <= mean + 3.3 * sd + 2


def test_audit_sample_numbers_repeated_rows_only(spark):
    """Rows repeat only where a listing is costed twice; each copy has a draw of its own."""
    ledger = spark.range(4000).selectExpr("cast(id % 2000 as string) AS order_id", "'1' AS item_id").unionByName(
        spark.range(3000).selectExpr("cast(id as string) AS order_id", "IF(id % 2 = 0, '2', null) AS item_id"))
    costs = spark.createDataFrame([("1",), ("1",), ("2",)], "listing_number string")
    kept = Counter(reports.audit_sample(ledger, costs, fraction=0.5).collect())
    twice = [n for row, n in kept.items() if row.item_id == "1"]
    assert 400 < twice.count(2) < 600 and 900 < twice.count(1) < 1100
    assert 1350 < sum(n for row, n in kept.items() if row.item_id != "1") < 1650
