"""Which soil and climate properties go together: rank correlation of every pair within each horizon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loam.operators.ranks import rank_correlations
from loam.plans.sample_table import SAMPLE_TABLE_SQL, sample_table_from

PROPERTIES = (
    "pH", "SOC", "TN", "IC", "DOC", "DN", "MBC", "MBN", "HH_DOC", "Fe_Al", "relative_fine_fraction",
    "CEC_ammonium_chloride", "CEC_ammonium_acetate", "mean_db", "MAT_C", "MAP_mm",
)


def property_correlations_job(spark: SparkSession, base: str) -> DataFrame:
    return rank_correlations(sample_table_from(spark, base), "unique_ID", "horizon", PROPERTIES)


_CELLS_SQL = " UNION ALL ".join(f"SELECT unique_ID, horizon, {i} AS i, '{c}' AS name, round({c}, 6) AS v FROM t" for i, c in enumerate(PROPERTIES))
PROPERTY_CORRELATIONS_SQL = f"""
WITH t AS MATERIALIZED ({SAMPLE_TABLE_SQL}),
cells AS MATERIALIZED ({_CELLS_SQL}),
pairs AS (SELECT a.horizon, a.name AS x, b.name AS y, a.v AS vx, b.v AS vy, a.v IS NOT NULL AND b.v IS NOT NULL AS both_there
          FROM cells a JOIN cells b ON a.unique_ID = b.unique_ID AND a.i < b.i),
ranks AS (SELECT horizon, x, y,
                 rank() OVER (PARTITION BY horizon, x, y ORDER BY vx) + (count(*) OVER (PARTITION BY horizon, x, y, vx) - 1) / 2 AS rx,
                 rank() OVER (PARTITION BY horizon, x, y ORDER BY vy) + (count(*) OVER (PARTITION BY horizon, x, y, vy) - 1) / 2 AS ry
          FROM pairs WHERE both_there)
SELECT p.horizon, p.x, p.y, coalesce(r.n, 0) AS n, r.rho
FROM (SELECT DISTINCT horizon, x, y FROM pairs) p
LEFT JOIN (SELECT horizon, x, y, count(*) AS n, CASE WHEN min(rx) < max(rx) AND min(ry) < max(ry) THEN corr(rx, ry) END AS rho
           FROM ranks GROUP BY ALL) r
  ON p.horizon IS NOT DISTINCT FROM r.horizon AND p.x = r.x AND p.y = r.y
"""
