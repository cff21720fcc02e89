"""loam: soil laboratory analytics on Spark.

Turns raw soil-assay sheets (moisture cores, carbonate and pH, bulk carbon and
nitrogen, size fractions, extractions, exchange cations, extract carbon,
incubation jars and analyser exports) into per-sample tables, respiration
curves and summary statistics.  Every job is a DataFrame plan: operators take
DataFrames and return DataFrames, so Catalyst prunes, pushes filters and picks
join strategies, and the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
