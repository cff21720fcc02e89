"""Water-holding capacity of soils, as measured when incubation jars are set up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.sources.sheets import clean_sheet_sql, read_sheet


def water_holding_capacity(jars: DataFrame) -> DataFrame:
    """Mean water-holding capacity (g water per g soil) per (pedon_ID, horizon) over all incubation groups.

    Jars without a value don't count, nor do control jars, which have no pedon.  Jars without a known horizon
    are a group of their own.
    """
    return (
        jars.distinct().filter(F.col("pedon_id").isNotNull())
        .groupBy(F.col("pedon_id").alias("pedon_ID"), "horizon")
        .agg(F.avg("WHC").alias("WHC"), F.count("WHC").alias("n_jars"))
    )


def water_holding_capacity_job(spark: SparkSession, base: str) -> DataFrame:
    return water_holding_capacity(read_sheet(spark, base, "incubation_jars"))


WATER_HOLDING_CAPACITY_SQL = f"""
SELECT pedon_id AS pedon_ID, horizon, avg(WHC) AS WHC, count(WHC) AS n_jars
FROM ({clean_sheet_sql("incubation_jars", distinct=True)}) WHERE pedon_id IS NOT NULL GROUP BY pedon_id, horizon
"""
