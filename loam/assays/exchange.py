"""Cation exchange capacity (cmol/kg), measured with one or two extract solutions.

The sheet is keyed by pedon and horizon; ``Sum`` is the lab's own total, kept
as the exchange capacity (CEC) and not recomputed from the cations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.sources.sheets import clean_sheet_sql, read_sheet

# Extract solutions, as written (lower case) on the exchange sheet.
EXTRACTS = ("ammonium chloride", "ammonium acetate")
CATIONS = ("Ca", "Mg", "Na", "K")


def normalise_extract(df: DataFrame) -> DataFrame:
    return df.withColumn("extract", F.lower(F.trim(F.col("extract"))))


def cation_exchange(exchange: DataFrame, samples: DataFrame) -> DataFrame:
    """Exchange rows with the sample id attached from the registry by (pedon_ID, horizon).

    Every registry row with the same pedon and horizon gives a row; no match
    keeps the exchange row with a NULL ``unique_ID``.
    """
    reg = samples.select("pedon_ID", "horizon", "unique_ID")
    return (
        normalise_extract(exchange.distinct())
        .join(reg, ["pedon_ID", "horizon"], "left")
        .select("sample_num", "unique_ID", "pedon_ID", "horizon", "extract", *CATIONS, F.col("Sum").alias("CEC"))
    )


def cec_by_extract(exchange: DataFrame, extracts: tuple[str, ...] = EXTRACTS) -> DataFrame:
    """One row per (pedon_ID, horizon), a column set per extract: ``<value>_<extract>`` means.

    Rows with another extract name are ignored.
    """
    rows = normalise_extract(exchange.distinct()).filter(F.col("extract").isin(list(extracts)))
    aggs = []
    for e in extracts:
        suffix = e.replace(" ", "_")
        for c, src in [(c, c) for c in CATIONS] + [("CEC", "Sum")]:
            aggs.append(F.avg(F.when(F.col("extract") == F.lit(e), F.col(src))).alias(f"{c}_{suffix}"))
    return rows.groupBy("pedon_ID", "horizon").agg(*aggs)


def cation_exchange_job(spark: SparkSession, base: str) -> DataFrame:
    return cation_exchange(read_sheet(spark, base, "exchange_cations"), read_sheet(spark, base, "soil_samples"))


def cec_by_extract_job(spark: SparkSession, base: str) -> DataFrame:
    return cec_by_extract(read_sheet(spark, base, "exchange_cations"))


def _cec_sql_columns() -> str:
    cols = []
    for e in EXTRACTS:
        suffix = e.replace(" ", "_")
        for c, src in [(c, c) for c in CATIONS] + [("CEC", "Sum")]:
            cols.append(f"avg(CASE WHEN extract = '{e}' THEN \"{src}\" END) AS {c}_{suffix}")
    return ", ".join(cols)


CATION_EXCHANGE_SQL = f"""
SELECT x.sample_num, s.unique_ID, x.pedon_ID, x.horizon, lower(x.extract) AS extract,
       x.Ca, x.Mg, x.Na, x.K, x."Sum" AS CEC
FROM ({clean_sheet_sql("exchange_cations", distinct=True)}) x
LEFT JOIN ({clean_sheet_sql("soil_samples")}) s ON s.pedon_ID = x.pedon_ID AND s.horizon = x.horizon
"""

CEC_BY_EXTRACT_SQL = f"""
SELECT pedon_ID, horizon, {_cec_sql_columns()}
FROM (SELECT * REPLACE (lower(extract) AS extract)
      FROM ({clean_sheet_sql("exchange_cations", distinct=True)}))
WHERE extract IN ({", ".join(f"'{e}'" for e in EXTRACTS)})
GROUP BY pedon_ID, horizon
"""
