"""Readers and writers: CSV export round trip, lab CSV sheets, analyser text exports, workbooks."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import types as T

from loam.sources.analyzer_export import injection_rows, parse_export, read_export_cells, summary_rows
from loam.sources.csv_export import export_csv, read_csv_export, read_lab_csv, read_texture_report
from loam.sources.storage import output_path, shared_dir
from loam.sources.workbooks import read_workbook_cells, sheet_table, workbook_cells

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("x", T.DoubleType()), T.StructField("at", T.TimestampNTZType()),
])


def test_csv_export_round_trip_keeps_nulls_quotes_and_precision(spark):
    rows = [
        (1, 'comma, "quote"', 0.1 + 0.2, dt.datetime(2020, 1, 2, 3, 4, 5, 123456)),
        (2, "line\nbreak", 1e-300, None),
        (3, None, None, dt.datetime(2021, 12, 31, 23, 59, 59)),
        (4, "", -123456789.123456789, None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    path = tempfile.mkdtemp() + "/csv"
    export_csv(df, path)
    back = sorted(tuple(r) for r in read_csv_export(spark, path, SCHEMA).collect())
    want = sorted(rows)
    assert [r[:1] + r[2:] for r in back] == [r[:1] + r[2:] for r in want]
    assert [r[1] for r in back][:3] == ['comma, "quote"', "line\nbreak", None]
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert "NA" in text and text.startswith("id,name,x,at")


def test_read_lab_csv_trims_and_casts_by_header(spark):
    folder = tempfile.mkdtemp()
    # Made-up lab sheet: padded headers, NULL spellings, a thousands separator and a stray word.
    with open(os.path.join(folder, "sheet.csv"), "w") as fh:
        fh.write(' x , id ,name \n"1,250.5",1, Stagebarn \nNA,2,NaN\nabc,3,\n , 4 , "a, b" \n')
    got = sorted(tuple(r) for r in read_lab_csv(spark, folder, SCHEMA).select("id", "name", "x").collect())
    assert got == [(1, "Stagebarn", 1250.5), (2, None, None), (3, None, None), (4, "a, b", None)]


# Made-up analyser export: header with a comment spanning two lines, then the injection layout.
EXPORT = (
    '="[Header]"\t\r\n="System"\t="TOC-L"\t\r\n="Comments"\t="first line\r\r\nsecond"\t\r\n\r\n'
    '="[System]"\t\r\n="Detector"\t="Combustion"\t\r\n\r\n="[Data]"\t\r\n'
    '="Type"\t="Anal."\t="Sample Name"\t="Sample ID"\t="Notes"\t="Date / Time"\t="Inj. No."\t="Conc."\t="Excluded"\t\r\n'
    '="Unknown"\t="NPOC"\t="12F"\t=""\t="a, ""b""\nc"\t="11/21/2019 1:05:09 PM"\t1\t0.92\t0\t\r\n'
    '="Unknown"\t="NPOC"\t="12F"\t=""\t\t\t2\t\t1\t\r\n'
)
# Made-up summary-layout export.
SUMMARY = (
    '="[Data]"\t\n="Type"\t="Anal."\t="Sample Name"\t="Sample ID"\t="NPOC"\t="TN"\t="Unit"\t="Date / Time"\t\n'
    '="Unknown"\t="NPOC/TN"\t="B7x"\t="rinse"\t="2.5"\t="0.125"\t="mg/L"\t="1/2/2020 3:04:05 AM"\t\n'
)


def test_parse_export_cells():
    cells = parse_export("run.txt", EXPORT)
    header = {(c[1], c[3]): c[4] for c in cells if c[2] == 0}
    assert header[("header", "Comments")] == "first line\r\r\nsecond"
    data = {(c[2], c[3]): c[4] for c in cells if c[1] == "injection"}
    assert data[(1, "Notes")] == 'a, "b"\nc' and data[(1, "Sample ID")] == "" and data[(2, "Notes")] is None


def test_read_exports_both_layouts(spark):
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "a.txt"), "w", newline="") as fh:
        fh.write(EXPORT)
    with open(os.path.join(folder, "b.txt"), "w", newline="") as fh:
        fh.write(SUMMARY)
    cells = read_export_cells(spark, folder)
    assert "Exchange" not in injection_rows(cells)._jdf.queryExecution().executedPlan().toString()
    inj = sorted(injection_rows(cells).collect(), key=lambda r: r.line_no)
    assert [r.inj_no for r in inj] == [1, 2] and inj[0].conc == 0.92 and inj[1].conc is None
    assert inj[0].analysed_at == dt.datetime(2019, 11, 21, 13, 5, 9) and inj[1].excluded == 1
    s = summary_rows(cells).collect()
    assert len(s) == 1 and s[0].NPOC == 2.5 and s[0].TN == 0.125 and s[0].sample_id == "rinse"


def _workbook() -> bytes:
    buf = io.BytesIO()
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   '<sheet name="notes" sheetId="1" r:id="rId1"/><sheet name="jars" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="x"/>'
                   '<Relationship Id="rId2" Target="/xl/worksheets/sheet2.xml" Type="x"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t>jar_ID</t></si><si><t>horizon</t></si>'
                   '<si><r><t>a</t></r><r><t> </t></r></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData/></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{main}"><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1"><v>9</v></c></row>'
                   '<row r="2"><c r="A2"><v>3.0</v></c><c r="B2" t="s"><v>2</v></c><c r="C2"><v>1</v></c></row>'
                   '<row r="3"><c r="A3"><v>4</v></c></row></sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_cells_sheet_by_name_index_and_range():
    data = _workbook()
    by_name = workbook_cells("w.xlsx", data, "jars", "A:B")
    assert by_name == workbook_cells("w.xlsx", data, 2, "A:B")
    assert {(r, c, v) for _, _, r, c, v in by_name} == {(1, 1, "jar_ID"), (1, 2, "horizon"), (2, 1, "3.0"),
                                                         (2, 2, "a "), (3, 1, "4")}
    assert workbook_cells("w.xlsx", data) == []


def test_sheet_table_binds_headers_and_types(spark):
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "g1.xlsx"), "wb") as fh:
        fh.write(_workbook())
    schema = T.StructType([T.StructField("jar_ID", T.LongType()), T.StructField("horizon", T.StringType())])
    got = sorted(tuple(r) for r in sheet_table(read_workbook_cells(spark, folder, "jars", "A1:B3"), schema)
                 .select("jar_ID", "horizon").collect())
    assert got == [(3, "a "), (4, None)]


def test_sheet_table_decodes_each_workbook_once(spark, tmp_path):
    (tmp_path / "g1.xlsx").write_bytes(_workbook())
    schema = T.StructType([T.StructField("jar_ID", T.LongType())])
    plan = sheet_table(read_workbook_cells(spark, str(tmp_path), "jars"), schema)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInPandas") == 1


def test_texture_report_drops_units_and_blank_rows(spark):
    folder = tempfile.mkdtemp()
    # Made-up texture report in the lab's layout.
    with open(os.path.join(folder, "texture.csv"), "w") as fh:
        fh.write("Lab ID,Sample,Date Received,TestCode,Texture,Sand,Silt,Clay\n"
                 ",,,,,%,%,%\n"
                 "101,7,1/15/2020,PSA,Sandy loam,61.25,28.75,10\n"
                 "102,8,2020-02-03,PSA,Loam,NA,40,20\n"
                 ",,,,,,,\n")
    got = sorted(read_texture_report(spark, folder).collect(), key=lambda r: r.sample)
    assert [r.sample for r in got] == [7, 8]
    assert got[0].silt_clay == 38.75 and got[1].sand is None and got[1].silt_clay == 60.0
    assert got[0].date_received == dt.date(2020, 1, 15) and got[1].date_received == dt.date(2020, 2, 3)


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master):
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, d):
        self.dir = d


class _Session:
    """Stand-in for a session, with only what the output-folder lookup reads."""

    def __init__(self, master, values=None):
        self.conf = _Conf(values or {})
        self.sparkContext = _Context(master)


def test_shared_folder_setting_and_fallbacks():
    set_ = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "/shared/ckpt/"})
    assert shared_dir(set_) == "/shared/ckpt" and output_path(set_, "t") == "/shared/ckpt/loam/t"
    chosen = _Session("yarn", {"spark.checkpoint.dir": "/shared/ckpt", "loam.output.dir": "/lake/soil"})
    assert output_path(chosen, "sample_table") == "/lake/soil/sample_table"
    local = _Session("local[4]")
    d = shared_dir(local)
    assert os.path.isdir(d) and local.sparkContext.getCheckpointDir() == d
    with pytest.raises(RuntimeError):
        shared_dir(_Session("yarn"))


def test_csv_export_keeps_spaces_around_text(spark, tmp_path):
    frame = spark.createDataFrame([(1, " pad "), (2, "x\t"), (3, None)], "id long, name string")
    export_csv(frame, str(tmp_path / "csv"))
    back = read_csv_export(spark, str(tmp_path / "csv"), frame.schema)
    assert sorted(back.collect()) == sorted(frame.collect())
