"""Sales and shipping charges without reference, which all match each other."""

from __future__ import annotations

from pyspark.sql import functions as F

from cuadre.plans import jobs
from tests.builders import activity, settlement, write_feeds


def loose_feeds(spark, sales: int, charges: int) -> str:
    day = "01/07/2023 10:00:00"
    statuses = ("approved", "cancelled", "refunded", None)
    rows = [activity(day, "MCO1", "A", None, f"s{i}", statuses[i % 4], "regular_payment", 100 + i, 0 if i % 3 else -5, -i, 0 if i % 5 else None,
                     80, "credit_card", 100 if i % 4 == 2 else 0, None if i % 2 else f"o{i % 6}") for i in range(sales)]
    rows += [activity(day, None, None, None, f"c{i}", "approved", "shipping", 0, 0, None if i % 7 == 0 else -i, 0, 0, None, 0, None)
             for i in range(charges)]
    return write_feeds(spark, rows, [settlement(f"s{i}", None if i % 3 else 120, -1, None, -7) for i in range(0, sales, 2)])


def test_stored_ledgers_do_not_name_a_sale_once_for_every_charge(spark):
    charges = 300
    store = jobs.cold_start(spark, loose_feeds(spark, 4, charges))
    longest = F.max(F.length("operation_id"))
    for table in ("sales_ledger", "transaction_ledger"):
        assert (spark.read.parquet(store.path(table)).agg(longest).first()[0] or 0) < charges
        assert store.read(table).agg(longest).first()[0] >= charges * len("s0,") - 1


def test_the_cancelled_log_does_not_store_a_sale_once_for_every_charge(spark):
    sales, charges = 12, 100
    store = jobs.cold_start(spark, loose_feeds(spark, sales, charges))
    stored = [spark.read.parquet(store.path(table)).count() for table in ("cancelled_sales", "cancelled_without_reference")]
    assert sum(stored) <= sales + charges
    assert store.read("cancelled_sales").count() == sales // 4 * charges
