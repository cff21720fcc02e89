"""Excel workbooks (.xlsx) as Spark tables.

Spark has no Excel source, so each workbook file is decoded by a small helper
(``zipfile`` and ``xml.etree`` only) inside ``mapInPandas``, one file per
call: it emits one row per cell ``(file, sheet, row, col, value)`` of the
chosen sheet and cell range.  Binding header names to columns, dropping the
header row, pivoting to one row per sheet row and typing by a declared schema
are Spark work (``sheet_table``).

A sheet is chosen by name, by 1-based position, or the first by default; a
range is ``A:K`` (columns) or ``A1:K70`` (a block).  The first row of the range
is the header.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Callable, Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("col", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

# Cells gathered before they are handed to Spark.
BATCH_CELLS = 100_000

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"^([A-Z]+)(\d*)$")


def column_number(letters: str) -> int:
    """1-based column number of a column name (A is 1, AA is 27)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def parse_range(cell_range: str | None) -> tuple[int, int, int, int]:
    """``(first_col, last_col, first_row, last_row)`` of an A1 range; 0 for an open end."""
    if not cell_range:
        return 0, 0, 0, 0
    lo, _, hi = cell_range.upper().partition(":")
    m1, m2 = _REF.match(lo), _REF.match(hi or lo)
    if not m1 or not m2:
        raise ValueError(f"bad cell range {cell_range!r}")
    return (
        column_number(m1.group(1)), column_number(m2.group(1)),
        int(m1.group(2) or 0), int(m2.group(2) or 0),
    )


def _sheet_target(z: zipfile.ZipFile, sheet: str | int | None) -> tuple[str, str]:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheets = [(s.get("name"), s.get(f"{_REL}id")) for s in wb.iter(f"{_MAIN}sheet")]
    if sheet is None:
        name, rid = sheets[0]
    elif isinstance(sheet, int):
        name, rid = sheets[sheet - 1]
    else:
        matches = [s for s in sheets if s[0] == sheet]
        if not matches:
            raise KeyError(f"no sheet named {sheet!r}")
        name, rid = matches[0]
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship") if r.get("Id") == rid)
    target = target.lstrip("/")
    return name, target if target.startswith("xl/") else f"xl/{target}"


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{_MAIN}t")) for si in root.iter(f"{_MAIN}si")]


def workbook_cells(
    name: str, data: bytes, sheet: str | int | None = None, cell_range: str | None = None
) -> list[tuple[str, str, int, int, str | None]]:
    """Cells of one sheet of one workbook, within ``cell_range``, as ``(file, sheet, row, col, value)``."""
    c1, c2, r1, r2 = parse_range(cell_range)
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        sheet_name, target = _sheet_target(z, sheet)
        strings = _shared_strings(z)
        root = ElementTree.fromstring(z.read(target))
    out = []
    for row in root.iter(f"{_MAIN}row"):
        for c in row.iter(f"{_MAIN}c"):
            m = _REF.match(c.get("r", ""))
            if not m:
                continue
            col, r = column_number(m.group(1)), int(m.group(2))
            if (c1 and col < c1) or (c2 and col > c2) or (r1 and r < r1) or (r2 and r > r2):
                continue
            kind = c.get("t")
            v = c.find(f"{_MAIN}v")
            if kind == "inlineStr":
                value = "".join(t.text or "" for t in c.iter(f"{_MAIN}t"))
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = strings[int(v.text)]
            elif kind == "b":
                value = "TRUE" if v.text == "1" else "FALSE"
            else:
                value = v.text
            out.append((name, sheet_name, r, col, value))
    return out


def read_workbook_cells(
    spark: SparkSession, path: str, sheet: str | int | None = None, cell_range: str | None = None,
    glob: str = "*.xlsx",
) -> DataFrame:
    """Cells of the chosen sheet and range of every workbook under ``path``.

    ``file`` is the workbook's full path, so workbooks of one name in several folders stay apart.  ``header`` is the
    text that the first row has in the cell's column: empty for a blank cell, NULL without one and in that row itself.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
        .load(path).select("path", "content")
    )

    schema = T.StructType([*CELL_SCHEMA.fields, T.StructField("header", T.StringType())])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for pdf in batches:
            for p, content in zip(pdf["path"], pdf["content"]):
                cells = workbook_cells(p, bytes(content), sheet, cell_range)
                first = min((c[2] for c in cells), default=0)
                heads = {c[3]: c[4] or "" for c in cells if c[2] == first}
                out += [(*c, heads.get(c[3]) if c[2] > first else None) for c in cells]
                if len(out) >= BATCH_CELLS:
                    yield pd.DataFrame(out, columns=schema.names)
                    out = []
        yield pd.DataFrame(out, columns=schema.names)

    return files.mapInPandas(decode, schema)


def sheet_table(
    cells: DataFrame, schema: T.StructType, header_of: Callable[[Column], Column] | None = None
) -> DataFrame:
    """One row per sheet row below each file's header row, columns bound by header name and typed.

    ``header_of`` turns the trimmed header text into a schema column name
    where they differ (for example day numbers to ``day_`` columns).  Columns
    missing from a file are NULL; values that do not fit the column type are NULL.
    """
    text = F.trim("header")
    body = cells.filter(F.col("header").isNotNull()).withColumn("__name", header_of(text) if header_of else text)
    wide = body.groupBy("file", "row").agg(
        *[F.max(F.when(F.col("__name") == F.lit(f.name), F.col("value"))).alias(f.name) for f in schema.fields]
    )
    return wide.select("file", "row", *[_typed_cell(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def _typed_cell(c: Column, typ: T.DataType) -> Column:
    """Cell text to ``typ``.  Spreadsheets store every number as a double, so an integer
    column accepts ``3.0``; a fractional value there, or text that is not a number, is NULL."""
    if isinstance(typ, T.StringType):
        return c
    t = F.trim(c)
    if isinstance(typ, T.IntegralType):
        d = t.try_cast("double")
        return F.when(d == F.floor(d), d.try_cast(typ))
    return t.try_cast(typ)
