"""Incremental refresh of the stored sample table when new assay rows arrive.

A sample's row depends only on its own rows (by ``unique_ID``) and on the
rows of its pedon and horizon (loose moisture, exchange, extracts).  So when
new rows arrive, only the samples they touch are rebuilt:

1. the affected samples are those named by new sample-keyed rows, plus every
   registry sample sharing a (pedon, horizon) with new pair-keyed rows;
2. every sheet is cut down to the rows relevant to those samples (semi-joins,
   which prune early and, on sheets partitioned by key, read little);
3. the sample table is rebuilt for those samples only, with the same plan as
   the full build, and their rows are replaced in the stored table, of which
   only the buckets that hold a changed row are written again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.plans.sample_table import sample_table
from loam.sources.buckets import create_table, replace_rows
from loam.sources.storage import output_path, store

SAMPLE_KEYED = ("soil_samples", "moisture_cores", "carbonate_ph", "bulk_cn", "hh_extraction", "size_fractions")
PAIR_KEYED = ("loose_moisture", "exchange_cations", "toc_extracts")
PAIR = ["pedon_ID", "horizon"]


def affected_samples(sheets: dict[str, DataFrame], arrivals: dict[str, DataFrame]) -> DataFrame:
    """``unique_ID`` of every sample whose row the arrivals can change."""
    ids = [arrivals[n].select("unique_ID") for n in SAMPLE_KEYED if n in arrivals]
    pairs = [arrivals[n].select(*PAIR) for n in PAIR_KEYED if n in arrivals]
    if pairs:
        touched = reduce(DataFrame.unionByName, pairs).filter(F.col("pedon_ID").isNotNull() & F.col("horizon").isNotNull())
        ids.append(sheets["soil_samples"].join(touched.distinct(), PAIR, "left_semi").select("unique_ID"))
    if not ids:
        return sheets["soil_samples"].limit(0).select("unique_ID")
    return reduce(DataFrame.unionByName, ids).filter(F.col("unique_ID").isNotNull()).distinct()


def rebuilt_samples(sheets: dict[str, DataFrame], ids: DataFrame) -> DataFrame:
    """Sample-table rows of the samples in ``ids``, from the rows of ``sheets`` that they depend on, repeated ones counting once."""
    registry = sheets["soil_samples"].join(ids, "unique_ID", "left_semi").distinct()
    pairs = registry.select(*PAIR).filter(F.col("pedon_ID").isNotNull() & F.col("horizon").isNotNull()).distinct()
    cut = {}
    for name, df in sheets.items():
        if name == "soil_samples":
            cut[name] = registry
        elif name in SAMPLE_KEYED:
            cut[name] = df.join(ids, "unique_ID", "left_semi").distinct()
        elif name in PAIR_KEYED:
            cut[name] = df.join(pairs, PAIR, "left_semi").distinct()
        else:
            cut[name] = df
    return sample_table(cut)


def create_sample_table(sheets: dict[str, DataFrame], path: str) -> DataFrame:
    """Build the sample table from cleaned sheets and store it at ``path``, ready for updates."""
    return create_table(sample_table(sheets), path, "unique_ID")


def update_sample_table(sheets: dict[str, DataFrame], arrivals: dict[str, DataFrame], path: str) -> int:
    """Bring the sample table stored at ``path`` up to date; return how many of its buckets were rewritten.

    ``sheets`` are the cleaned sheets including the arrivals, ``arrivals`` the cleaned new rows by sheet name.  Rows delivered
    again change nothing, and neither does the split of rows into deliveries.
    """
    spark = sheets["soil_samples"].sparkSession
    ids = store(affected_samples(sheets, arrivals), output_path(spark, "updates/samples"))
    rows = store(rebuilt_samples(sheets, ids), output_path(spark, "updates/rows"))
    return replace_rows(path, ids, rows)
