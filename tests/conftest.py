"""Shared fixtures: one local Spark session, DuckDB views over the same tables, frame comparison.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from loam.session import local_session
from loam.sources.sheets import SCHEMAS, clean_sheet

SOIL_TABLES = (
    "soil_samples", "moisture_cores", "loose_moisture", "carbonate_ph", "bulk_cn", "size_fractions",
    "hh_extraction", "toc_extracts", "exchange_cations", "incubation_jars", "jar_readings",
    "analyzer_injections", "beaker_moisture", "fraction_chemistry", "texture_reports",
)


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores="4", shuffle_partitions=8, checkpoint_dir=tempfile.mkdtemp(prefix="loam-test-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def out_dir():
    return tempfile.mkdtemp(prefix="loam-out-")


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOIL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, v if not isinstance(v, float) else round(v, 6)) for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def rows_match(got, want, rel=1e-9):
    """Compare two row lists as multisets, floats within ``rel``; return a message or None."""
    got = sorted([tuple(_norm(v) for v in r) for r in got], key=_key)
    want = sorted([tuple(_norm(v) for v in r) for r in want], key=_key)
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        if len(g) != len(w) or not all(_close(a, b, rel) for a, b in zip(g, w)):
            return f"row {i}: {g} != {w}"
    return None


def assert_same_as_sql(df, sql: str, base: str, rel: float = 1e-9):
    con = duck(base)
    want = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    assert names == df.columns, f"columns {df.columns} != {names}"
    got = [tuple(r) for r in df.collect()]
    msg = rows_match(got, want, rel)
    assert msg is None, msg


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def sheet(spark, name, rows):
    """Build a cleaned sheet from partial rows (missing columns are NULL)."""
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return clean_sheet(spark.createDataFrame(full, schema), name)
