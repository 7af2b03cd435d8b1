"""Customer order workbooks from a drop folder.

``.xlsx`` files are zip archives of XML parts. Each file is read whole with
Spark's ``binaryFile`` source and its first sheet is decoded on an executor
(``zipfile`` + ``xml.etree``), giving one row per data row in the layout the
mapping step reads: ``file_name``, ``row_no`` (the sheet row, 2 = first data
row), ``uploaded_at`` (the file's modification time) and ``cells``, a list
of (header, value) pairs with blank cells as NULL. CSV sheets go through
Spark's own CSV reader into the same layout.
"""

from __future__ import annotations

import csv
import io
import itertools
import posixpath
import re
import zipfile
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickyard.session import ship_library

ROW_SCHEMA = ("file_name string, row_no bigint, uploaded_at timestamp_ntz, "
              "cells array<struct<header:string,value:string>>")
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"^([A-Z]+)(\d+)$")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                posixpath.join("xl", target))
    return "xl/worksheets/sheet1.xml"


def _cell_text(c, shared: list[str]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
    v = c.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    return v.text


def sheet_rows(content: bytes) -> list[tuple[int, list[tuple[str, str | None]]]]:
    """Data rows of the first sheet: (row number, [(header, value), ...]).
    Row 1 holds the headers; blank cells are None."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in zf.namelist():
        sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
        for si in sst.findall("m:si", _NS):
            shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
    sheet = ET.fromstring(zf.read(_first_sheet_path(zf)))
    rows: dict[int, dict[int, str | None]] = {}
    for r in sheet.iter(f"{{{_NS['m']}}}row"):
        rn = int(r.get("r"))
        for c in r.findall("m:c", _NS):
            m = _REF.match(c.get("r", ""))
            if m:
                rows.setdefault(rn, {})[_col_index(m.group(1))] = _cell_text(c, shared)
    headers = rows.get(1, {})
    out = []
    for rn in sorted(k for k in rows if k > 1):
        vals = rows[rn]
        cells = [(h, (vals.get(ci) if vals.get(ci) not in ("",) else None))
                 for ci, h in sorted(headers.items()) if h is not None]
        out.append((rn, cells))
    return out


def csv_rows(content: bytes) -> list:
    """As ``sheet_rows`` for a CSV file: the first line names its cells."""
    lines = list(csv.reader(io.StringIO(content.decode("utf-8-sig"), newline="")))
    headers, rows = (lines[0], lines[1:]) if lines else ([], [])
    return [(number, [(h, v if v.strip() else None)
                      for h, v in itertools.zip_longest(headers, row[:len(headers)], fillvalue="")])
            for number, row in enumerate(rows, 2) if row]


def _decode(batches):
    for pdf in batches:
        names, nos, times, cells = [], [], [], []
        for path, mtime, content in zip(pdf["path"], pdf["modificationTime"], pdf["content"]):
            read = csv_rows if path.lower().endswith(".csv") else sheet_rows
            for rn, row in read(bytes(content)):
                names.append(posixpath.basename(path))
                nos.append(rn)
                times.append(mtime)
                cells.append([{"header": h, "value": v} for h, v in row])
        yield pd.DataFrame({"file_name": names, "row_no": pd.array(nos, dtype="int64"),
                            "uploaded_at": pd.to_datetime(pd.Series(times, dtype="object")),
                            "cells": cells})


def _read_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    ship_library(spark)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path)
             .select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modificationTime"),
                     "content"))
    return files.mapInPandas(_decode, ROW_SCHEMA)


def read_order_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the first sheet of every ``.xlsx`` workbook under ``path``."""
    return _read_files(spark, path, "*.xlsx")


def read_order_csvs(spark: SparkSession, path: str) -> DataFrame:
    """Rows of every ``.csv`` order sheet under ``path``. Each file has its own
    header line, and its first data line is row 2."""
    return _read_files(spark, path, "*.csv")
