"""Cleaning rules applied to every lab sheet, as Spark Column expressions.

The lab sheets are entered by hand, so the same rules apply everywhere:

* text cells are trimmed;
* ``NaN`` in a measurement means "no value" and becomes ``NULL``;
* a horizon code is kept only if, once trimmed, it is exactly one of the
  sheet's lower-case codes; anything else (``"A"``, ``"a/b"``, ``"?"``) loads
  as ``NULL`` while the row itself is kept;
* a division by zero gives ``NULL`` rather than infinity or an error, so the
  jobs run unchanged with ANSI mode on.

All helpers return Column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Horizon codes accepted per sheet (lower case, as the lab records them).
ALL_HORIZONS = ("o", "a", "b", "e", "c", "litter")
CARBONATE_HORIZONS = ("a", "c", "o")
BULK_CN_HORIZONS = ("a", "c", "e", "o")
FRACTION_HORIZONS = ("a", "c", "e")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_nan(c: Column | str) -> Column:
    """``NaN`` becomes ``NULL``; every other value, ``NULL`` included, is kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def clean_text(c: Column | str) -> Column:
    """Trim leading and trailing spaces."""
    return F.trim(_col(c))


def clean_horizon(c: Column | str, levels: Sequence[str] = ALL_HORIZONS) -> Column:
    """Trimmed horizon code if it is exactly one of ``levels``, else ``NULL``."""
    t = F.trim(_col(c))
    return F.when(t.isin(list(levels)), t)


def safe_div(num: Column | str, den: Column | str) -> Column:
    """``num / den``; ``NULL`` when either side is ``NULL`` or ``den`` is 0."""
    return F.try_divide(_col(num), _col(den))


def clamp_negative_col(c: Column | str) -> Column:
    """Negative values become 0; ``NULL`` stays ``NULL``."""
    c = _col(c)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def strict_avg(c: Column | str) -> Column:
    """Mean that is ``NULL`` as soon as any input value is ``NULL``."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))


def month_of(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(_col(ts).cast("date"), "month")
