"""Reading export files (the first sheet of each workbook, or a ';'-separated text) as feed tables.

Files are decoded on executors by ``mapInPandas`` into a generic cell
table: ``(src_file, src_row, cells)`` with ``cells`` the row's values as
text, sparse and empty cells as nulls, date cells as ISO dates. A workbook
that cannot be read to its end adds one row whose ``cells`` is null, so that
the other files proceed. Everything after that is Spark:
the header row of each file is the first row holding the feed's key heading
(so banner rows above it, of any height, are skipped), and each data row
is bound to its own file's header by name, typed by the feed schema.
Identifier columns stay text.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import sys
import zipfile
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadre import schemas
from cuadre.config import ACTIVITY_HEADINGS, WORKBOOK_FEEDS
from cuadre.session import written

CELLS = T.StructType([T.StructField("src_file", T.StringType()), T.StructField("src_row", T.IntegerType()),
                      T.StructField("cells", T.ArrayType(T.StringType()))])
_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_INT_FLOAT = re.compile(r"^-?\d+\.0+$")
_NOT_A_DATE_LETTER = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')
# Built-in number formats that show a date.
_DATE_FORMATS = {14, 15, 16, 17, 22}


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _number_text(v: str) -> str:
    if _INT_FLOAT.match(v):
        return v.split(".")[0]
    if "E" in v or "e" in v:
        from decimal import Decimal
        return format(Decimal(v), "f")
    return v


def _first_sheet(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rid = sheet.get(f"{_REL}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels if r.get("Id") == rid)
    return target.lstrip("/") if target.startswith("/") else "xl/" + target


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Cell styles that show a number as a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    styles = ET.fromstring(z.read("xl/styles.xml"))
    dates = set(_DATE_FORMATS)
    for custom in styles.iter(f"{_MAIN}numFmt"):
        shown = _NOT_A_DATE_LETTER.sub("", custom.get("formatCode", "")).lower()
        if "y" in shown or "d" in shown:
            dates.add(int(custom.get("numFmtId")))
    formats = styles.findall(f"{_MAIN}cellXfs/{_MAIN}xf")
    return {i for i, xf in enumerate(formats) if int(xf.get("numFmtId", 0)) in dates}


def _date_text(serial: str) -> str:
    """A date cell's number of days as ``yyyy-mm-dd``, with the time of day when it has one."""
    moment = dt.datetime(1899, 12, 30) + dt.timedelta(seconds=round(float(serial) * 86400))
    return moment.date().isoformat() if moment.time() == dt.time() else moment.isoformat(" ")


def _sheet_rows(content: bytes):
    """(row number, cell texts) of the first sheet, in sheet order."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_MAIN}si"):
            shared.append("".join(t.text or "" for t in si.iter(f"{_MAIN}t")))
    dates = _date_styles(z)
    last = 0
    for _, row in ET.iterparse(z.open(_first_sheet(z))):
        if row.tag != f"{_MAIN}row":
            continue
        values: dict = {}
        for pos, c in enumerate(row.findall(f"{_MAIN}c")):
            kind = c.get("t")
            ref = c.get("r")
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{_MAIN}t"))
            else:
                text = c.findtext(f"{_MAIN}v")
                if text and kind == "s":
                    text = shared[int(text)]
                elif text and kind in (None, "n"):
                    text = _date_text(text) if int(c.get("s", 0)) in dates else _number_text(text)
            if text:
                values[_column_index(ref) if ref else pos] = text
        last = int(row.get("r") or last + 1)
        yield last, [values.get(i) for i in range(max(values, default=-1) + 1)]
        row.clear()


def _delimited_rows(content: bytes):
    """(row number, cell texts) of a ';'-separated UTF-8 text."""
    csv.field_size_limit(sys.maxsize)
    text = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", errors="replace", newline="")
    for number, cells in enumerate(csv.reader(text, delimiter=";"), start=1):
        yield number, [c or None for c in cells]


def _file_rows(name: str, content: bytes):
    """Rows of one file; a workbook that fails to decode ends with a row without cells."""
    if name.endswith(".csv"):
        yield from _delimited_rows(content)
        return
    try:
        yield from _sheet_rows(content)
    except MemoryError:
        raise
    except Exception:  # damage can show as any error of the archive, its XML or its references
        yield 0, None


def _decode(batches, chunk: int = 20000):
    columns = CELLS.fieldNames()
    for pdf in batches:
        for name, content in zip(pdf["src_file"], pdf["content"]):
            out = []
            for number, cells in _file_rows(name, bytes(content)):
                out.append((name, number, cells))
                if len(out) >= chunk:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
            if out:
                yield pd.DataFrame(out, columns=columns)


def decoded(files: DataFrame) -> DataFrame:
    """The cell table of ``files`` (src_file, content)."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return files.select("src_file", "content").mapInPandas(_decode, CELLS)


def workbook_cells(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """The cell table of every workbook under ``path``: src_file, src_row, cells."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    name = F.replace(F.element_at(F.split("path", "/"), -1), F.lit("+"), F.lit("%2B"))
    return decoded(files.select(F.url_decode(name).alias("src_file"), "content"))


def header_rows(cells: DataFrame, key: str) -> DataFrame:
    """Per file, the first row holding ``key``: src_file, header_row, header (its cells)."""
    first = cells.where(F.array_contains("cells", key)).groupBy(F.col("src_file").alias("_file")).agg(
        F.min("src_row").alias("header_row"))
    first = written(first, "header-rows")
    heads = cells.join(first, (F.col("src_file") == F.col("_file")) & (F.col("src_row") == F.col("header_row")))
    return written(heads.select("src_file", "header_row", F.col("cells").alias("header")), "headings")


def exported_headings(feed: str) -> dict[str, str]:
    """The exported heading of each column of a feed, file_name and line_no aside."""
    known = ACTIVITY_HEADINGS if feed == "activities" else WORKBOOK_FEEDS[feed][1]
    return {c: known.get(c, c) for c in schemas.FEED_SCHEMAS[feed].fieldNames() if c not in ("file_name", "line_no")}


def cell_under(heading: str) -> Column:
    """The row's text under a heading of its file (columns ``header`` and ``cells``), or null."""
    pos = F.array_position(F.col("header"), heading).cast("int")
    return F.when(pos > 0, F.try_element_at(F.col("cells"), pos))


def typed_columns(feed: str) -> list[Column]:
    """The feed table's columns over rows of src_file, src_row, header and cells."""
    schema = schemas.FEED_SCHEMAS[feed]
    cols = [cell_under(heading).try_cast(schema[name].dataType).alias(name)
            for name, heading in exported_headings(feed).items()]
    if "file_name" in schema.fieldNames():
        cols += [F.col("src_file").alias("file_name"), F.col("src_row").alias("line_no")]
    return cols


def bind_feed(cells: DataFrame, feed: str) -> DataFrame:
    """Rows below each file's header, bound by heading and typed by the feed schema."""
    heads = header_rows(cells, WORKBOOK_FEEDS[feed][0])
    rows = cells.join(heads, "src_file").where(F.col("src_row") > F.col("header_row"))
    return rows.where(F.exists("cells", lambda x: x.isNotNull())).select(*typed_columns(feed))


def read_workbook_feed(spark: SparkSession, path: str, feed: str, glob: str = "*.xlsx") -> DataFrame:
    """One feed's workbooks under ``path`` as that feed's table."""
    return bind_feed(workbook_cells(spark, path, glob), feed)
