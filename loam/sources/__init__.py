"""Readers and writers: lab sheets, CSV sheets, workbooks, analyser exports, stage tables."""

from loam.sources.sheets import SCHEMAS, clean_sheet, read_raw, read_sheet, read_sheets, sheet_path
from loam.sources.storage import output_path, output_root, read_stage, shared_dir, store, write_stage

__all__ = [
    "SCHEMAS",
    "clean_sheet",
    "output_path",
    "output_root",
    "read_raw",
    "read_sheet",
    "read_sheets",
    "read_stage",
    "shared_dir",
    "sheet_path",
    "store",
    "write_stage",
]
