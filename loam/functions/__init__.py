"""Column-level helpers shared by all jobs: cleaning rules and safe arithmetic."""

from loam.functions.clean import (
    ALL_HORIZONS,
    BULK_CN_HORIZONS,
    CARBONATE_HORIZONS,
    FRACTION_HORIZONS,
    clamp_negative_col,
    clean_horizon,
    clean_text,
    null_nan,
    safe_div,
    strict_avg,
)

__all__ = [
    "ALL_HORIZONS",
    "BULK_CN_HORIZONS",
    "CARBONATE_HORIZONS",
    "FRACTION_HORIZONS",
    "clamp_negative_col",
    "clean_horizon",
    "clean_text",
    "null_nan",
    "safe_div",
    "strict_avg",
]
