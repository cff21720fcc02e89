"""Running aggregates along a file's line order that stay balanced when one file is huge.

A plain ``Window.partitionBy(file).orderBy(line)`` sends every row of a file
to one task.  Here lines are cut into fixed-size blocks of line numbers:

1. a partial aggregate gives each block's total (or maximum);
2. a small window over the blocks of each file gives the total of all
   earlier blocks;
3. that offset is joined back on ``(file, block)`` and combined with a window
   inside the block, which sees at most ``block`` line numbers.

All steps share the ``(file, block)`` partitioning, so the whole computation
costs one shuffle of the rows plus one of the block table.  That also holds if
repeated rows are to count once: they are told apart after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Line numbers per block: the most rows one window task sees for a file.
LINE_BLOCK = 1 << 16
# Pieces that rows are dealt into.  Adaptive execution joins small ones, so large inputs get more tasks, not larger ones.
PIECES = 512


def blocked_running(
    df: DataFrame,
    part: str,
    order: str,
    value: str,
    how: str,
    out: str,
    inclusive: bool = True,
    block: int = LINE_BLOCK,
    distinct: bool = False,
) -> DataFrame:
    """Add ``out``: the ``how`` (``"sum"`` or ``"max"``) of ``value`` over rows of the same ``part``
    whose integer ``order`` is at most (``inclusive``) or below the row's own.

    Ties in ``order`` are all included or all excluded (a range frame).  A sum
    over no rows is 0; a maximum over no rows (or only NULLs) is NULL.  With ``distinct``,
    repeated rows of ``df`` count, and come out, once.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    agg = F.sum if how == "sum" else F.max
    blk, key = "__block", "__part"
    # The part is carried as a struct, which is never NULL: a NULL part still joins to its own
    # blocks, and both branches below keep identical plans, so the input is shuffled once and reused.
    rows = df.withColumns({key: F.struct(F.col(part)), blk: F.floor(F.col(order) / F.lit(block))})
    rows = rows.hint("rebalance", PIECES, key, blk)
    rows = rows.distinct() if distinct else rows
    per_block = rows.groupBy(key, blk).agg(agg(value).alias("__block_value"))
    before = Window.partitionBy(key).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(key, blk, agg("__block_value").over(before).alias("__before"))
    end = Window.currentRow if inclusive else -1
    inside = Window.partitionBy(key, blk).orderBy(order).rangeBetween(Window.unboundedPreceding, end)
    joined = rows.join(offsets, [key, blk], "left").withColumn("__inside", agg(value).over(inside))
    if how == "sum":
        total = F.coalesce(F.col("__before"), F.lit(0)) + F.coalesce(F.col("__inside"), F.lit(0))
    else:
        total = F.greatest(F.col("__before"), F.col("__inside"))
    return joined.withColumn(out, total).drop(key, blk, "__before", "__inside")
