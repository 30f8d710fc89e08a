"""Reading ';'-separated exports with differing column orders, bound by header name."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from cuadre import schemas
from cuadre.sources.csv_scan import DelimitedExports, read_delimited_exports

COLS = [c for c in schemas.ACTIVITIES.fieldNames() if c not in ("file_name", "line_no")]


def _row(i, reason="Producto", amount="100.50", ref=None):
    # invented values for the test
    values = {c: "" for c in COLS}
    values.update(date_created=f"0{i}/07/2023 10:00:00", item_id=f"MCO{i}", reason=reason,
                  operation_id=f"5000000000{i}", status="approved", transaction_amount=amount,
                  order_id=f"20000010000000{i}", external_reference=ref or "")
    return values


def _write(folder, name, cols, rows):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(";".join(cols) + "\n")
        for r in rows:
            fh.write(";".join(r[c] for c in cols) + "\n")


def test_binds_columns_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-exports-")
    _write(folder, "activities-collection-20230710083000-a.csv", COLS,
           [_row(1), _row(2, reason='"Bolso; grande ""XL"""', ref="6001")])
    _write(folder, "activities-collection-20230717083000-a.csv", COLS[::-1], [_row(3, amount=""), _row(4)])
    out = read_delimited_exports(spark, folder)
    assert out.columns == schemas.ACTIVITIES.fieldNames()
    rows = {r.operation_id: r for r in out.collect()}
    assert set(rows) == {f"5000000000{i}" for i in range(1, 5)}
    assert rows["50000000002"].reason == 'Bolso; grande "XL"' and rows["50000000002"].external_reference == "6001"
    assert rows["50000000003"].transaction_amount is None and rows["50000000003"].item_id == "MCO3"
    assert rows["50000000004"].transaction_amount == Decimal("100.50")
    assert rows["50000000001"].external_reference is None
    first, second = "activities-collection-20230710083000-a.csv", "activities-collection-20230717083000-a.csv"
    assert {(r.file_name, r.line_no) for r in out.collect()} == {(first, 2), (first, 3), (second, 2), (second, 3)}


def test_binds_needed_columns_behind_many_others(spark):
    folder = tempfile.mkdtemp(prefix="csv-exports-")
    others = [f"Otra columna {i}" for i in range(30)]
    row = {f"Encabezado ({c})": v for c, v in _row(5).items()} | dict.fromkeys(others, "x")
    _write(folder, "activities-collection-20230724083000-a.csv", [*others, *(c for c in row if c not in others)], [row])
    found = read_delimited_exports(spark, folder).first()
    assert (found.operation_id, found.transaction_amount, found.order_id) == ("50000000005", Decimal("100.50"), "200000100000005")


def test_damaged_lines_stay_rows_of_their_own(spark):
    folder = tempfile.mkdtemp(prefix="csv-exports-")
    name = "activities-collection-20230731083000-a.csv"
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:  # deliberately damaged for the test
        fh.write('\ufeffoperation_id;reason;transaction_amount\n1;"never closed;5\n\n2;short\n3;long;7.25;surplus\n4;é;seven\n')
    rows = [(r.line_no, r.operation_id, r.reason, r.transaction_amount) for r in read_delimited_exports(spark, folder).orderBy("line_no").collect()]
    assert rows == [(2, "1", "never closed;5", None), (4, "2", "short", None), (5, "3", "long", Decimal("7.25")), (6, "4", "é", None)]


def test_each_file_is_read_once_by_one_task(spark):
    folder = tempfile.mkdtemp(prefix="csv-exports-")
    for week in range(6):
        _write(folder, f"week-{week}.csv", ["operation_id", "status"], [{"operation_id": f"{week}-{i}", "status": "approved"} for i in range(11_000)])
    spark.dataSource.register(DelimitedExports)
    size = os.path.getsize(os.path.join(folder, "week-0.csv"))
    rows = (spark.read.format("delimited_exports").schema("operation_id string, file_name string, line_no int")
            .option("task_bytes", 2 * size + 10).load(folder).withColumn("task", F.spark_partition_id()))
    found = rows.groupBy("file_name").agg(F.countDistinct("task").alias("tasks"), F.countDistinct("operation_id").alias("ids"), F.max("line_no").alias("last"))
    assert sorted(tuple(r) for r in found.collect()) == [(f"week-{w}.csv", 1, 11_000, 11_001) for w in range(6)]
    assert rows.select("task").distinct().count() == 3
    assert read_delimited_exports(spark, tempfile.mkdtemp(prefix="csv-exports-")).count() == 0
