"""Which labelled rows a classifier learns from, and a bounded sample of them."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``; a NULL id is in none."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def in_fold(doc_id: Column, folds: int, held_out: int) -> Column:
    return F.coalesce(fold(doc_id, folds) == held_out, F.lit(False))


def sampled_texts(docs: DataFrame, labels: DataFrame, rows: int) -> pa.Table:
    """Texts and labels of about ``rows`` labelled documents, chosen by a hash of their id.

    ``docs`` has doc_id and text, ``labels`` doc_id and label.  All labelled rows come if there are
    no more than ``rows``; the sample's order is random but the same in every run.
    """
    total = labels.count()
    share = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * min(1.0, rows / max(total, 1)))
    # The sampled ids are bounded by ``rows``, so they can go to every task.
    chosen = docs.join(F.broadcast(labels.where(share)), "doc_id")
    mixed = chosen.select("doc_id", "text", "label", F.xxhash64("doc_id", "text", F.lit("order")).alias("at"))
    return mixed.toArrow().sort_by("at").drop_columns("at")
