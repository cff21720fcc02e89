"""Packing token sequences: as few training sequences of fixed size as possible.

Documents become token ids with an end mark; longer ones are cut into full pieces, the rest
first.  Only the number of pieces of each length matters to a packing, so best-fit runs over
that histogram: pieces of one length are placed in whole runs, and the plan stays a short
list however many documents there are.  Pieces are then numbered within their length and
take the slot that the plan holds for their number.
"""

from __future__ import annotations

import os
import sys
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loam.llm.store import kept
from loam.llm.token_counts import read_ranks
from loam.llm.words import worker_memo

# Ship this module's code with each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: How a byte-level vocabulary splits text into words before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
#: Pieces numbered by one task at a time, without and with their ids.
NUMBERED_AT_ONCE = 100_000
NUMBERED_WITH_IDS = 10_000


def read_encoder(path: str):
    """Encoder of a byte-level vocabulary given as a rank file; marks such as an end of text are ordinary text to it."""
    import tiktoken

    ranks = {piece: rank for rank, piece in enumerate(read_ranks(path))}
    return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


def cut(tokenizer: str, size: int, end_token: int, with_ids: bool) -> Callable[[pa.Array], pa.Array]:
    """Function from texts to the pieces of their ids: number, start, length, checksum and, if asked for, the ids."""
    def run(texts: pa.Array) -> pa.Array:
        encoder = worker_memo(f"encoder of {tokenizer}", lambda: read_encoder(SparkFiles.get(tokenizer)))
        offsets, piece, start, length, crc, held = [0], [], [], [], [], []
        for text in texts.to_pylist():
            ids = np.array([*encoder.encode_ordinary(text or ""), end_token], "<u4")
            n = len(ids)
            ends = range((n - 1) % size + 1, n + 1, size)
            for k, end in enumerate(ends):
                begin = ends[k - 1] if k else 0
                own = ids[begin:end].tobytes()
                piece.append(k)
                start.append(begin)
                length.append(end - begin)
                crc.append(zlib.crc32(own))
                held.append(own if with_ids else None)
            offsets.append(len(piece))
        columns = [pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc)), pa.array(held, pa.binary())]
        pieces = pa.StructArray.from_arrays(columns, ["piece", "start", "length", "ids_crc32", "ids"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pieces)

    return run


def token_pieces(
    docs: DataFrame, tokenizer: str, text: str = "text", doc_id: str = "doc_id",
    size: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN, with_ids: bool = True,
) -> DataFrame:
    """Every document's token ids with the end mark, cut into pieces of at most ``size`` tokens.

    ``tokenizer`` is the path of a byte-level rank file.  The first piece takes the rest, the
    others are full.  NULL and empty texts are the end mark alone.  ``ids`` holds 4 bytes per id,
    little-endian, or NULL without ``with_ids``.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    pieces = F.arrow_udf(
        cut(os.path.basename(tokenizer), size, end_token, with_ids),
        "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint,ids:binary>>",
    )
    return docs.select(F.col(doc_id).alias("doc_id"), F.inline(pieces(F.col(text))))


class Plan(NamedTuple):
    """Runs of slots: pieces of ``length`` numbered from ``rank`` go to sequences from ``sequence`` on, at ``offset``."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int


def best_fit(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> Plan:
    """Place the longest first, each into the sequence it leaves least room in, whole runs at a time."""
    runs, free, spaces, opened = [], {}, [], 0

    def leave(space: int, sequence: int, n: int) -> None:
        if space and n:
            if space not in free:
                free[space] = []
                insort(spaces, space)
            free[space].append((sequence, n))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(spaces, length)
            if at == len(spaces):
                fill = size // length
                new = -(-left // fill)
                leave(size, opened, new)
                opened += new
                continue
            space = spaces[at]
            sequence, n = free[space].pop()
            if not free[space]:
                del free[space], spaces[at]
            used = min(n, left)
            runs.append((length, rank, sequence, size - space))
            leave(space, sequence + used, n - used)
            leave(space - length, sequence, used)
            left, rank = left - used, rank + used
    columns = np.array(sorted(runs), np.int64).reshape(-1, 4).T
    return Plan(*columns, opened)


def take_slots(plan: Plan) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Function from length and number within the length to sequence and offset."""
    most = 1 << 50
    keys = plan.length * most + plan.rank

    def run(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        at = np.searchsorted(keys, length * most + rank, "right") - 1
        sequence = plan.sequence[at] + rank - plan.rank[at]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(plan.offset[at])], ["sequence_id", "offset"])

    return run


def numbered(pieces: DataFrame, total: int) -> DataFrame:
    """Number the pieces of each length from 0 in column ``rank``.

    A length that many pieces share is split over buckets, which are counted first, so no task
    sorts more than a bounded part of it.
    """
    order = [c for c in pieces.columns if c != "ids"]
    buckets = total // (NUMBERED_WITH_IDS if "ids" in pieces.columns else NUMBERED_AT_ONCE) + 1
    split = pieces.withColumn("bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = split.groupBy("length", "bucket").count()
    starts = sizes.select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("length", "bucket").orderBy(*order))
    return split.join(starts, ["length", "bucket"]).withColumn("rank", F.col("before") + inside - 1).drop("bucket", "before")


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a place: ``sequence_id`` and ``offset``, gapless from 0 in each sequence."""
    pieces = kept(pieces, "pieces", dense=True)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = F.arrow_udf(take_slots(best_fit(counts, size)), "struct<sequence_id:bigint,offset:bigint>")
    placed = numbered(pieces, sum(counts.values())).withColumn("slot", slots(F.col("length"), F.col("rank")))
    return placed.select(*pieces.columns, "slot.sequence_id", "slot.offset")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, with_ids: bool = True) -> DataFrame:
    """Pieces of all documents with their places and, unless told otherwise, their token ids."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = token_pieces(docs, path, with_ids=with_ids)
    return pack(pieces if with_ids else pieces.drop("ids"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where all documents go in sequences of 1024 tokens; the ids themselves are left to ``token_pieces``."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), with_ids=False)
