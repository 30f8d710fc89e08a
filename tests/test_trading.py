"""The shop's reports against their reference SQL, and the check of totals before a commit."""

import datetime as dt

import pytest
from cuadre.plans import reports


def test_running_share_without_reused_exchanges(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        table = spark.range(500).selectExpr("id % 97 as value", "id")
        got = reports.running_share(table, ["value", "id"], "value").orderBy("value", "id").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    total = 0
    for row in got:
        total += row.value
        assert row.cum == total
    assert {row.grand for row in got} == {total}
