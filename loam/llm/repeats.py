"""Removing passages that an earlier document already has.

Every word is removed that lies in a window of 50 words which also starts in a document with a
smaller id.  Windows start at every word, so comparing them one by one would shuffle the corpus
many times over.  Recompression leaves few symbols to compare instead:

1. In rounds, runs of one symbol and pairs of neighbours get a new name each.  A name is a hash of
   what it stands for, so equal text gets equal names in every task without a dictionary.
   The words that a symbol depends on are tracked, so it is known which symbols lie inside a
   window whatever surrounds it: equal windows hold equal interior symbols.  From there on a
   symbol stands for those words, about twenty, which unrelated texts hardly share.
2. Each window is filed under the smallest symbol inside it.  Consecutive windows filed alike form a
   block, about one per fifteen words.  Blocks whose symbol only one document has are done with.
3. Blocks equal as a whole are resolved at once: all but the first document's are repeats.  Where
   blocks share a symbol but differ, at the edges of repeated passages, the first document of
   each variant has its windows verified one by one.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.llm.store import kept
from loam.llm.words import blocks, byte_rules, mix, sequence_hashes, window_starts

# Ship this module's code with each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW_WORDS = 50
#: Rounds of recompression; a symbol then stands for about three words and depends on about twenty.
ROUNDS = 4
#: Stands for "depends on where the text begins or ends".
EDGE = 1 << 40

BLOCKS = "array<struct<symbol:bigint,content:bigint,start:int,n:int>>"


def recompress(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the symbols of the last round depend on: the hash of those words, and their range.

    Symbols that depend on where a text begins or ends are left out.
    """
    symbol, low = words, np.arange(len(words))
    high = low + 1
    for round_ in range(ROUNDS):
        for pairs in (False, True):
            if len(symbol) < 2:
                break
            near = text[1:] == text[:-1]
            before = np.append(-EDGE, np.where(near, low[:-1], -EDGE))
            after = np.append(np.where(near, high[1:], EDGE), EDGE)
            if pairs:
                right = (mix(symbol + np.uint64(round_ + 1)) & np.uint64(1)).astype(bool)
                joins = near & ~right[:-1] & right[1:]
                opens = np.flatnonzero(np.append(True, ~joins))
                sizes = np.diff(np.append(opens, len(symbol)))
                alone = np.ones(len(symbol), bool)
                alone[1:] &= ~joins
                alone[:-1] &= ~joins
                low = np.where(alone & right, before, low)
                high = np.where(alone & ~right, after, high)
                second = symbol[np.minimum(opens + 1, len(symbol) - 1)]
                names = np.where(sizes == 2, mix(symbol[opens] * np.uint64(3) + mix(second)), symbol[opens])
            else:
                joins = near & (symbol[1:] == symbol[:-1])
                opens = np.flatnonzero(np.append(True, ~joins))
                sizes = np.diff(np.append(opens, len(symbol)))
                low, high = before, after
                names = np.where(sizes > 1, mix(symbol[opens] * np.uint64(5) + sizes.astype(np.uint64)), symbol[opens])
            low, high = np.minimum.reduceat(low, opens), np.maximum.reduceat(high, opens)
            symbol, text = names, text[opens]
    inner = (low >= 0) & (high < EDGE)
    low, high = low[inner], high[inner]
    return sequence_hashes(words, low, high - low), low, high


def smallest_inside(symbol: np.ndarray, low: np.ndarray, high: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window the smallest symbol that depends on its words alone, and whether there is one."""
    first = np.searchsorted(low, start)
    n = np.searchsorted(high, start + width, "right") - first
    there = n > 0
    out = np.zeros(len(start), np.uint64)
    table, step = symbol, 1
    while there.any() and step <= n.max():
        now = (n >= step) & (n < 2 * step)
        out[now] = np.minimum(table[first[now]], table[first[now] + n[now] - step])
        table = np.minimum(table[:-step], table[step:]) if len(table) > step else table
        step *= 2
    return out, there


def window_blocks(texts: pa.Array) -> pa.Array:
    """For each text its blocks of windows: symbol, hash of all their words, first window and number of windows."""
    rules, width = byte_rules(), WINDOW_WORDS
    columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(4)]
    counts = np.zeros(len(texts), np.int64)
    for lo, hi, found in blocks(texts, rules):
        start, _ = window_starts(found.first, width)
        if not len(start):
            continue
        text = found.text_of()
        filed, there = smallest_inside(*recompress(found.hash, text), start, width)
        rest = start[~there]
        filed[~there] = sequence_hashes(found.hash, rest, width)
        own = text[start]
        opens = np.flatnonzero(np.append(True, (np.diff(filed) != 0) | (np.diff(own) != 0)))
        n = np.diff(np.append(opens, len(start)))
        begin = start[opens]
        content = sequence_hashes(found.hash, begin, n + width - 1)
        for column, values in zip(columns, (filed[opens].view(np.int64), content.view(np.int64), begin - found.first[own[opens]], n)):
            column.append(values)
        counts[lo:hi] = np.bincount(own[opens], minlength=hi - lo)
    symbol, content, begin, n = (np.concatenate(x) for x in columns)
    rows = pa.StructArray.from_arrays(
        [pa.array(symbol), pa.array(content), pa.array(begin.astype(np.int32)), pa.array(n.astype(np.int32))], ["symbol", "content", "start", "n"]
    )
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), rows)


def single_windows(texts: pa.Array, asked: pa.Array) -> pa.Array:
    """Hashes of the windows in the asked blocks of each text, block by block."""
    wanted = asked.to_pylist()
    out: list = []
    for lo, hi, found in blocks(texts, byte_rules()):
        for i in range(lo, hi):
            first = int(found.first[i - lo])
            own = found.hash[first : int(found.first[i - lo + 1])]
            starts = np.concatenate([np.arange(x["start"], x["start"] + x["n"]) for x in wanted[i]])
            hashes = sequence_hashes(own, starts, WINDOW_WORDS).view(np.int64)
            cuts = np.cumsum([x["n"] for x in wanted[i]])[:-1]
            out.append([
                {"symbol": x["symbol"], "content": x["content"], "windows": part}
                for x, part in zip(wanted[i], np.split(hashes, cuts))
            ])
    kind = pa.struct([("symbol", pa.int64()), ("content", pa.int64()), ("windows", pa.list_(pa.int64()))])
    return pa.array(out, pa.list_(kind))


def without_spans(width: int) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Function from texts and repeated windows (first, number) to word counts and the words kept, joined by one space."""

    def run(texts: pa.Array, spans: pa.Array) -> pa.Array:
        total, removed, kept_text = [], [], []
        for value, own in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
            words = (value or b"").split()
            if own:
                edge = np.zeros(len(words) + 1, np.int64)
                for x in own:
                    edge[x["start"]] += 1
                    edge[x["start"] + x["n"] + width - 1] -= 1
                free = np.cumsum(edge[:-1]) == 0
                left = [w for w, f in zip(words, free.tolist()) if f]
            else:
                left = words
            total.append(len(words))
            removed.append(len(words) - len(left))
            kept_text.append(b" ".join(left))
        return pa.StructArray.from_arrays(
            [pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept_text, pa.binary()).cast(pa.string())],
            ["n_words", "n_removed", "text"],
        )

    return run


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Per row (``doc_id``, ``text_key``) the ``spans`` of windows that start in a document with a smaller id too."""
    found = docs.where("doc_id IS NOT NULL").select("doc_id", "text_key", F.inline(F.arrow_udf(window_blocks, BLOCKS)(F.col("text"))))
    found = kept(found, "blocks")
    shared = found.groupBy("symbol").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("symbol")
    found = kept(found.join(shared, "symbol", "left_semi"), "shared-blocks")

    place = F.struct("doc_id", "text_key", "start", "n")
    variants = found.groupBy("symbol", "content").agg(F.min(place).alias("first"))
    several = variants.groupBy("symbol").count().where("count > 1").select("symbol")
    asked = variants.join(several, "symbol", "left_semi").select("symbol", "content", "first.*")
    by_row = asked.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("symbol", "content", "start", "n")).alias("asked"))
    kind = "array<struct<symbol:bigint,content:bigint,windows:array<bigint>>>"
    checked = docs.join(by_row, ["doc_id", "text_key"]).select(
        "doc_id", F.inline(F.arrow_udf(single_windows, kind)(F.col("text"), F.col("asked")))
    )
    windows = kept(checked.select("doc_id", "symbol", "content", F.posexplode("windows").alias("at", "window")), "windows")
    first = windows.groupBy("symbol", "window").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    again = windows.join(first, ["symbol", "window"]).where("doc_id > first_id").select("symbol", "content", "at").distinct()
    partly = again.groupBy("symbol", "content").agg(F.collect_list("at").alias("at"))

    verdicts = variants.select("symbol", "content", F.col("first.doc_id").alias("first_id")).join(partly, ["symbol", "content"], "left")
    whole = F.array(F.struct("start", "n"))
    some = F.transform("at", lambda x: F.struct((F.col("start") + x).alias("start"), F.lit(1).alias("n")))
    spans = F.when(F.col("doc_id") > F.col("first_id"), whole).otherwise(some)
    judged = found.join(verdicts, ["symbol", "content"]).select("doc_id", "text_key", spans.alias("spans")).where("spans IS NOT NULL")
    return judged.groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id``, ``n_words``, ``n_removed`` and ``text`` of the words kept, joined by one space.

    Words are runs of anything but ASCII white space, compared as they are.  Windows are judged on the
    input, not on what is left.  Texts that are NULL or shorter than a window lose nothing.  A row
    without doc_id loses nothing and takes nothing from others; rows that share a doc_id don't take from each other.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    spans = repeated_windows(rows)
    done = F.arrow_udf(without_spans(WINDOW_WORDS), "struct<n_words:bigint,n_removed:bigint,text:string>")
    return rows.join(spans, ["doc_id", "text_key"], "left").select("doc_id", done("text", "spans").alias("x")).select("doc_id", "x.*")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its words, how many were removed, and a digest of those kept."""
    found = without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
