"""Reading spreadsheet exports: banner rows, shared and inline strings, sparse cells, reordered headings."""

from __future__ import annotations

import os
import tempfile
import zipfile
from decimal import Decimal

from cuadre.sources.workbook_scan import header_rows, read_workbook_feed, workbook_cells

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _xlsx(path, rows, shared):
    """A minimal workbook; rows are (row number, [(column letter, kind, value)])."""
    sheet = "".join(
        f'<row r="{n}">' + "".join(
            f'<c r="{c}{n}" t="s"><v>{v}</v></c>' if k == "s" else
            f'<c r="{c}{n}" t="inlineStr"><is><t>{v}</t></is></c>' if k == "i" else
            f'<c r="{c}{n}"><v>{v}</v></c>' for c, k, v in cells) + "</row>" for n, cells in rows)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} xmlns:r="{REL_NS}"><sheets>'
                                      '<sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId7" Target="worksheets/data.xml" Type="x"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>" + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/data.xml", f"<worksheet {NS}><sheetData>{sheet}</sheetData></worksheet>")


def test_reads_sales_report_below_banners(spark):
    # invented report rows for the test
    folder = tempfile.mkdtemp(prefix="workbooks-")
    shared = ["Reporte de ventas", "# de venta", "Unidades", "Canal de venta", "Mercado Shops"]
    _xlsx(os.path.join(folder, "Ventas_CO_1_de_julio_de_2023_a.xlsx"), [
        (1, [("A", "s", 0)]),
        (3, [("A", "s", 1), ("B", "s", 2), ("C", "s", 3)]),
        (4, [("A", "i", "2000001000000008"), ("B", "n", "2"), ("C", "s", 4)]),
        (6, [("A", "i", "2000001000000014"), ("C", "i", "Mercado Libre")]),
    ], shared)
    _xlsx(os.path.join(folder, "Ventas_CO_1_de_agosto_de_2023_a.xlsx"), [
        (1, [("A", "s", 0)]), (2, [("A", "s", 0)]),
        (4, [("A", "s", 3), ("B", "s", 1), ("C", "s", 2)]),
        (5, [("A", "s", 4), ("B", "n", "20000010000000150"), ("C", "n", "1.0")]),
    ], shared)
    heads = {r.src_file: r.header_row for r in header_rows(workbook_cells(spark, folder), "# de venta").collect()}
    assert heads == {"Ventas_CO_1_de_julio_de_2023_a.xlsx": 3, "Ventas_CO_1_de_agosto_de_2023_a.xlsx": 4}
    rows = {r.sale_number: r for r in read_workbook_feed(spark, folder, "sales_report").collect()}
    assert set(rows) == {"2000001000000008", "2000001000000014", "20000010000000150"}
    assert rows["2000001000000008"].units == 2.0 and rows["2000001000000008"].sales_channel == "Mercado Shops"
    assert rows["2000001000000014"].units is None and rows["2000001000000014"].line_no == 6
    assert rows["20000010000000150"].units == 1.0 and rows["20000010000000150"].sales_channel == "Mercado Shops"
    assert rows["20000010000000150"].total is None and rows["2000001000000008"].revenue_products is None
    assert Decimal(1) == Decimal(str(rows["20000010000000150"].units).rstrip("0").rstrip("."))
