"""Raw export files: damaged or incomplete ones are set aside, the others load. All file contents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from cuadre.config import ACTIVITY_HEADINGS, WORKBOOK_FEEDS
from cuadre.sources.raw_files import open_exports

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/{}/2006/relationships"


def workbook(*rows) -> bytes:
    """A workbook of (row number, values): text, numbers, and dates as styled numbers."""
    def cell(value):
        if value is None:
            return "<c/>"
        if isinstance(value, dt.date):
            return f'<c s="1"><v>{(value - dt.date(1899, 12, 30)).days}</v></c>'
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{value}</t></is></c>'
        return f"<c><v>{value}</v></c>"

    sheet = "".join(f'<row r="{n}">{"".join(map(cell, values))}</row>' for n, values in rows)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{REL.format("officeDocument")}"><sheets>'
                                      '<sheet name="S" sheetId="1" r:id="a"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{REL.format("package")}">'
                                                 '<Relationship Id="a" Target="worksheets/s.xml"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode="yyyy\\-mm"/>'
                                    '</numFmts><cellXfs><xf/><xf numFmtId="170"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/s.xml", f"<worksheet {MAIN}><sheetData>{sheet}</sheetData></worksheet>")
    return out.getvalue()


def payments(*rows, headings=tuple(ACTIVITY_HEADINGS.values())) -> bytes:
    """A payment export whose rows give the first columns only."""
    lines = [";".join(headings)] + [";".join(row) + ";" * (len(headings) - len(row)) for row in rows]
    return "\n".join(lines).encode()


STOCK = tuple(WORKBOOK_FEEDS["warehouse_stock"][1].values())
COSTS = tuple(WORKBOOK_FEEDS["product_costs"][1].values())


@pytest.fixture(scope="module")
def exports(spark):
    stock = workbook((1, ["Stock"]), (4, STOCK), (5, ["A1", 20000010000000151, 3.0, None, 1]), (6, []), (7, ["B2"]))
    files = {
        "activities-collection-20240101083000-a.csv": payments(
            ["1/6/2023 9:05:03", "MCO1", '"Mesa; ""roja"""'], ["", "MCO2"], [""]),
        "activities-collection-20240108083000-a.csv": payments(["31/02/2023 10:00:00"]),
        "activities-collection-20240115083000-a.csv": payments(headings=tuple(ACTIVITY_HEADINGS.values())[1:]),
        "activities-collection-20240122083000-a.csv": b"",
        "activities-collection-20240129083000-a.csv": payments(),
        "activities-collection-20240129-a.csv": b"",
        "settlement-report-2024-01-8-a.xlsx": workbook(
            (1, ["SETTLEMENT_DATE", "further", "SOURCE_ID"]), (2, [dt.date(2024, 1, 5), "x", 2.00001e14])),
        "settlement-report-2024-01-15-a.xlsx": workbook(),
        "settlement-report-2024-01-22-a.xlsx": b"",
        "Stock_general_Full_1-02-2024_a.xlsx": stock,
        "Stock_general_Full_1-03-2024_a.xlsx": stock[:len(stock) // 2],
        "Stock_general_Full_1-04-2024_a.xlsx": workbook((4, STOCK[1:])),
        "Product_Costs_New.xlsx": workbook((1, COSTS), (2, ["77", 12.5])),
        "~$Product_Costs_New.xlsx": b"lock",
        "archive/Product_Costs_New.xlsx": b"",
    }
    return open_exports(spark.createDataFrame(
        [(f"BI/{name}", bytearray(content)) for name, content in files.items()], "path string, content binary"))


def test_each_file_has_its_row_count_or_its_first_reason(exports):
    found = {r.file_name: (r.reason, r.row_count) for r in exports.files.collect()}
    assert found == {
        "activities-collection-20240101083000-a.csv": (None, 2),
        "activities-collection-20240108083000-a.csv": ("bad_date", None),
        "activities-collection-20240115083000-a.csv": ("missing_column", None),
        "activities-collection-20240122083000-a.csv": ("missing_column", None),
        "activities-collection-20240129083000-a.csv": (None, 0),
        "activities-collection-20240129-a.csv": ("bad_name", None),
        "settlement-report-2024-01-8-a.xlsx": (None, 1),
        "settlement-report-2024-01-15-a.xlsx": (None, 0),
        "settlement-report-2024-01-22-a.xlsx": ("unreadable", None),
        "Stock_general_Full_1-02-2024_a.xlsx": (None, 2),
        "Stock_general_Full_1-03-2024_a.xlsx": ("unreadable", None),
        "Stock_general_Full_1-04-2024_a.xlsx": ("missing_column", None),
        "Product_Costs_New.xlsx": (None, 1),
    }


def test_usable_rows_are_typed_and_keep_their_place(exports):
    first, undated = exports.feed("activities").orderBy("line_no").collect()
    assert (first.date_created, first.reason, first.status, first.line_no) == (
        "1/6/2023 9:05:03", 'Mesa; "roja"', None, 2)
    assert (undated.date_created, undated.item_id, undated.line_no) == (None, "MCO2", 3)
    [settled] = exports.feed("settlement").collect()
    assert (settled.SOURCE_ID, settled.SETTLEMENT_DATE, settled.ORDER_ID) == ("200001000000000", "2024-01-05", None)
    a, b = exports.feed("warehouse_stock").orderBy("line_no").collect()
    assert (a.ml_code, a.listing_id, a.stock_total, a.not_sellable, a.line_no) == ("A1", "20000010000000151", 3.0, 1.0, 5)
    assert (b.ml_code, b.stock_total, b.line_no) == ("B2", None, 7)
    assert [tuple(r) for r in exports.feed("product_costs").collect()] == [("77", Decimal("12.50"))]
