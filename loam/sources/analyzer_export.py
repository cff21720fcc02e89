"""Raw carbon/nitrogen analyser text exports.

An export is a tab-separated text file with ``[Header]``, ``[System]`` and
``[Data]`` sections.  Text cells are written as ``="..."`` (a cell may span
lines, for example a comment), numbers bare.  The ``[Data]`` section starts
with a header row, in one of two layouts: per injection (``Inj. No.``,
``Area``, ``Conc.``, ``Excluded`` ...) or per sample summary (``TOC``, ``TC``,
``NPOC``, ``TN`` ...).

Each file is one instrument run (bounded by the autosampler tray), so a file
is decoded whole by a small tokenizer in ``mapInArrow``, emitting one row per
data line with its cells as a map from column name to text; selecting and
typing columns (``injection_rows``, ``summary_rows``) is ordinary Spark work.
Header and system fields come out one by one with ``line_no`` 0 and the section
name as ``layout``.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINE_SCHEMA = "run_file string, layout string, line_no int, cells map<string,string>, path string"
ARROW_SCHEMA = pa.schema([
    ("run_file", pa.string()), ("layout", pa.string()), ("line_no", pa.int32()), ("cells", pa.map_(pa.string(), pa.string())), ("path", pa.string()),
])
# Cells gathered before they are handed to Spark.
BATCH_CELLS = 200_000
# Most tasks that read exports; Spark alone would make one for every 32 small files.
SCAN_PARTS = 192

# Instrument time stamps, e.g. 11/21/2019 12:19:00 PM.
TIME_FORMAT = "M/d/yyyy h:mm:ss a"
TIME_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AP]M$"

# Instrument column names of the per-injection layout and the table columns they load into.
INJECTION_COLUMNS = [
    ("Type", "sample_type", T.StringType()),
    ("Anal.", "analysis", T.StringType()),
    ("Sample Name", "sample_name", T.StringType()),
    ("Sample ID", "sample_id", T.StringType()),
    ("Origin", "origin", T.StringType()),
    ("Dil.", "dilution", T.DoubleType()),
    ("Notes", "notes", T.StringType()),
    ("Date / Time", "analysed_at", T.TimestampNTZType()),
    ("Spl. No.", "spl_no", T.IntegerType()),
    ("Inj. No.", "inj_no", T.IntegerType()),
    ("Area", "area", T.DoubleType()),
    ("Conc.", "conc", T.DoubleType()),
    ("Unit", "unit", T.StringType()),
    ("Result", "result", T.StringType()),
    ("Excluded", "excluded", T.IntegerType()),
    ("Inj. Vol.", "inj_vol", T.DoubleType()),
]
# Instrument column names of the per-sample summary layout.
SUMMARY_COLUMNS = [
    ("Type", "sample_type", T.StringType()),
    ("Anal.", "analysis", T.StringType()),
    ("Sample Name", "sample_name", T.StringType()),
    ("Sample ID", "sample_id", T.StringType()),
    ("TOC", "TOC", T.DoubleType()),
    ("TC", "TC", T.DoubleType()),
    ("IC", "IC", T.DoubleType()),
    ("POC", "POC", T.DoubleType()),
    ("NPOC", "NPOC", T.DoubleType()),
    ("TN", "TN", T.DoubleType()),
    ("Unit", "unit", T.StringType()),
    ("Vial", "vial", T.StringType()),
    ("Date / Time", "analysed_at", T.TimestampNTZType()),
]

# A quoted or bare piece of text, and the tab or line break after it.
_CELL = re.compile(r'(?:(="[^"]*(?:""[^"]*)*")|([^\t\r\n]+))?(\t|\r\n|\n|\r)?')


def _records(text: str) -> Iterator[list[str | None]]:
    """Split export text into records, honouring quoted cells.

    A quoted cell gives its text (``=""`` is the empty string); an empty bare
    cell is None (no value).
    """
    rec: list[str | None] = []
    cell: str | None = None
    for quoted, bare, end in _CELL.findall(text):
        if quoted:
            cell = quoted[2:-1].replace('""', '"')
        elif bare:
            cell = bare
        if end == "\t":
            rec.append(cell)
            cell = None
        elif end:
            if cell is not None:
                rec.append(cell)
            cell = None
            yield rec
            rec = []
    if cell is not None:
        rec.append(cell)
    if rec:
        yield rec


def export_lines(text: str) -> Iterator[tuple[str, int, list[str], list[str | None]]]:
    """Lines of one export file as ``(layout, line_no, columns, values)``."""
    section = None
    header: list[str] | None = None
    layout = "unknown"
    line = 0
    for rec in _records(text):
        if not rec or all(c is None or c == "" for c in rec):
            continue
        first = (rec[0] or "").strip()
        if first.startswith("[") and first.endswith("]"):
            section = first[1:-1]
            header = None
            continue
        if section == "Data":
            if header is None:
                header = [(c or "").strip() for c in rec]
                layout = "injection" if "Inj. No." in header else "summary"
                plain = all(header) and len(set(header)) == len(header)
                continue
            line += 1
            if plain:
                yield layout, line, header[:len(rec)], rec[:len(header)]
                continue
            cells: dict[str, str | None] = {}
            for col, val in zip(header, rec):
                # Of columns with one name, the largest text counts.
                if col and (cells.get(col) is None or (val is not None and val > cells[col])):
                    cells[col] = val
            yield layout, line, list(cells), list(cells.values())
        elif section is not None:
            yield section.lower(), 0, [first], [rec[1] if len(rec) > 1 else None]


def parse_export(name: str, text: str) -> list[tuple[str, str, int, str, str | None]]:
    """Cells of one export file as ``(run_file, layout, line_no, column, value)`` tuples."""
    return [(name, layout, line, col, val) for layout, line, cols, vals in export_lines(text) for col, val in zip(cols, vals)]


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names: list[str] = []
    values: list[str | None] = []
    ends, rows = [0], []

    def gathered() -> pa.RecordBatch:
        run_file, layout, line_no, path = zip(*rows)
        cells = pa.MapArray.from_arrays(pa.array(ends, pa.int32()), pa.array(names, pa.string()), pa.array(values, pa.string()))
        return pa.RecordBatch.from_arrays(
            [pa.array(run_file), pa.array(layout), pa.array(line_no, pa.int32()), cells, pa.array(path)], schema=ARROW_SCHEMA)

    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            raw = content.as_py()
            try:
                text = raw.decode("utf-8")
            except UnicodeDecodeError:
                text = raw.decode("latin-1")
            name = path.rsplit("/", 1)[-1]
            for layout, line, cols, vals in export_lines(text):
                names += cols
                values += vals
                ends.append(len(names))
                rows.append((name, layout, line, path))
                if len(names) >= BATCH_CELLS:
                    yield gathered()
                    names, values, ends, rows = [], [], [0], []
    if rows:
        yield gathered()


def read_export_cells(spark: SparkSession, path: str, glob: str = "*.txt") -> DataFrame:
    """All lines of the exports under ``path`` (files matching ``glob``, searched recursively), each with its ``cells``.

    Column ``path`` tells exports of one name in several folders apart.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
        .load(path).select("path", "content")
    )
    return files.coalesce(SCAN_PARTS).mapInArrow(_decode, LINE_SCHEMA)


def _typed(cells: DataFrame, layout: str, columns: list[tuple[str, str, T.DataType]]) -> DataFrame:
    out = []
    for src, dst, typ in columns:
        c = F.try_element_at("cells", F.lit(src))
        if isinstance(typ, T.TimestampNTZType):
            c = F.when(F.trim(c).rlike(TIME_PATTERN), F.to_timestamp_ntz(F.trim(c), F.lit(TIME_FORMAT)))
        elif not isinstance(typ, T.StringType):
            c = F.trim(c).try_cast(typ)
        out.append(c.alias(dst))
    return cells.filter(F.col("layout") == F.lit(layout)).select("run_file", "line_no", *out)


def injection_rows(cells: DataFrame) -> DataFrame:
    """Per-injection rows in the analyser table's columns, and the reported ``result``; columns that a file's header lacks are NULL."""
    return _typed(cells, "injection", INJECTION_COLUMNS)


def summary_rows(cells: DataFrame) -> DataFrame:
    """Per-sample summary rows (one concentration column per analysis)."""
    return _typed(cells, "summary", SUMMARY_COLUMNS)


def read_analyzer_exports(spark: SparkSession, path: str) -> DataFrame:
    """Per-injection rows of every export under ``path``."""
    return injection_rows(read_export_cells(spark, path))
