"""Benchmark decontamination: which stretches of training documents repeat benchmark text.

A benchmark item is cut into windows of consecutive words.  The training side is a
positional inverted index held in shards: each batch of documents indexes the
positions of the terms that the benchmark asks for first, and a window is looked up by
its rarest term, whose position list, shifted by the term's place in the window, gives
the possible starts.  The lists of the other terms then thin these out, next rarest
first, until an exact phrase is left, or, with ``slack``, a proximity match.

The benchmark is sent to the tasks in blocks of bounded size, each searched against all
documents, so neither a large benchmark nor a large corpus meets in one task.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.llm.words import blocks, byte_rules, releasing, trimmed, window_starts

# Ship this module's code with each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW_WORDS = 13
#: Benchmark words sent to the tasks at once (8 bytes each, and as much again for their order).
BLOCK_WORDS = 2_000_000

SPANS = "array<struct<item:string,start:int,end:int>>"


class Phrases(NamedTuple):
    """Benchmark windows: the words of all items in a row, and each window's range and item."""

    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    item: np.ndarray
    names: list[str]


class Lookups(NamedTuple):
    """Windows ordered by rarest term, with the order in which to look up each window's terms."""

    terms: np.ndarray
    first: np.ndarray
    window: np.ndarray
    order: np.ndarray


def item_blocks(items: DataFrame, item_id: str, text: str, block_words: int) -> Iterator[Phrases]:
    """Windows of all items, in blocks of about ``block_words`` words; items without words have none."""
    rows = items.select(F.col(item_id).cast("string").alias("item"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.length("text") / 4)).first()[0] or 0
    parts = int(total // block_words) + 1
    for part in range(parts):
        got = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow()
        yield phrases(got["text"].combine_chunks(), got["item"].to_pylist())


def phrases(texts: pa.Array, names: list[str], width: int = WINDOW_WORDS) -> Phrases:
    rules, held, at = byte_rules(letters_and_digits=True, fold_case=True), [], 0
    for lo, _, found in blocks(texts, rules):
        start, length = window_starts(found.first, width, short=True)
        held.append((found.hash, start + at, length, found.text_of()[start] + lo))
        at += len(found.hash)
    empty = (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    return Phrases(*(np.concatenate(x) for x in zip(empty, *held)), names)


def count_terms(docs: DataFrame, text: str, terms: np.ndarray) -> np.ndarray:
    """How often each of the sorted ``terms`` stands in all documents."""
    rules = byte_rules(letters_and_digits=True, fold_case=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(terms), np.int64)
        for batch in batches:
            for _, _, found in blocks(batch.column(0), rules):
                place, there = positions(found.hash, terms)
                sums += np.bincount(place[there], minlength=len(terms))
        some = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sums[some])], ["term", "n"])

    out = np.zeros(len(terms), np.int64)
    sums = docs.select(text).mapInArrow(releasing(count), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out[sums["term"].to_numpy()] = sums["n"].to_numpy()
    return out


def positions(hashes: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word its place in the sorted ``terms``, and whether it is one of them."""
    if not len(terms):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    return place, terms[place] == hashes


def plan_lookups(asked: Phrases, terms: np.ndarray, counts: np.ndarray) -> Lookups:
    """Order each window's terms by how rare they are; windows with a term that no document has are left out."""
    width = int(asked.length.max()) if len(asked.length) else 1
    offsets = np.arange(width)
    inside = offsets < asked.length[:, None]
    at = np.where(inside, asked.start[:, None] + offsets, 0)
    often = np.where(inside, counts[np.searchsorted(terms, asked.words)[at]] if len(asked.words) else 0, np.iinfo(np.int64).max)
    window = np.flatnonzero((often > 0).all(axis=1)) if len(often) else np.zeros(0, np.int64)
    order = np.argsort(often[window], axis=1, kind="stable").astype(np.int16)
    rarest = asked.words[asked.start[window] + order[:, 0]] if len(window) else np.zeros(0, np.uint64)
    by = np.argsort(rarest, kind="stable")
    found, first = np.unique(rarest[by], return_index=True)
    return Lookups(found, np.append(first, len(by)), window[by], order[by])


def search(asked: Phrases, lookups: Lookups, slack: int = 0) -> Callable[[pa.Array], pa.Array]:
    """Function from texts to the number of their words and the spans that benchmark windows cover."""
    rules = byte_rules(letters_and_digits=True, fold_case=True)

    def matches(found) -> tuple[np.ndarray, ...]:
        """Text, item, start and end of every match in a block."""
        place, there = positions(found.hash, lookups.terms)
        posting = np.flatnonzero(there)
        term = place[posting]
        many = lookups.first[term + 1] - lookups.first[term]
        row = np.repeat(lookups.first[term] - np.append(0, np.cumsum(many)[:-1]), many) + np.arange(many.sum())
        text = np.searchsorted(found.first, np.repeat(posting, many), "right") - 1
        window = lookups.window[row]
        start = np.repeat(posting, many) - lookups.order[row, 0]
        low, high = found.first[text], found.first[text + 1]
        keep = (start >= low) & (start + asked.length[window] <= high)
        for rank in range(1, lookups.order.shape[1]):
            row, text, window, start, low, high = (x[keep] for x in (row, text, window, start, low, high))
            offset = lookups.order[row, rank].astype(np.int64)
            within = offset < asked.length[window]
            wanted = asked.words[asked.start[window] + np.where(within, offset, 0)]
            keep = ~within
            for shift in range(-slack, slack + 1):
                at = start + offset + shift
                fits = within & (at >= low) & (at < high)
                keep |= fits & (found.hash[np.where(fits, at, 0)] == wanted)
        text, window, start, low = text[keep], window[keep], start[keep], low[keep]
        return text, asked.item[window], start - low, start - low + asked.length[window]

    def run(texts: pa.Array) -> pa.Array:
        n_words, held = np.zeros(len(texts), np.int64), [tuple(np.zeros(0, np.int64) for _ in range(4))]
        for lo, hi, found in blocks(texts, rules):
            n_words[lo:hi] = np.diff(found.first)
            if len(lookups.terms):
                text, *rest = matches(found)
                held.append((text + lo, *rest))
        text, item, start, end = joined_spans(*(np.concatenate(x) for x in zip(*held)))
        spans = pa.StructArray.from_arrays(
            [pa.array(asked.names, pa.string()).take(pa.array(item)), pa.array(start, pa.int32()), pa.array(end, pa.int32())],
            ["item", "start", "end"],
        )
        at = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
        return pa.StructArray.from_arrays([pa.array(n_words), pa.ListArray.from_arrays(at, spans)], ["n_words", "spans"])

    return run


def joined_spans(text: np.ndarray, item: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join the overlapping or touching spans of each text and item."""
    if not len(text):
        return text, item, start, end
    order = np.lexsort((end, start, item, text))
    text, item, start, end = (x[order] for x in (text, item, start, end))
    group = np.cumsum(np.append(0, (np.diff(text) != 0) | (np.diff(item) != 0)))
    step = int(end.max()) + 1
    reach = np.maximum.accumulate(end + group * step) - group * step
    opens = np.append(True, (np.diff(group) != 0) | (start[1:] > reach[:-1]))
    closes = np.append(opens[1:], True)
    return text[opens], item[opens], start[opens], reach[closes]


def benchmark_spans(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    slack: int = 0,
    block_words: int = BLOCK_WORDS,
) -> Column:
    """Column over ``docs``: the words of each document and where benchmark windows occur in it.

    ``struct<n_words, spans: array<struct<item, start, end>>>``; positions count words from 0,
    ``end`` is exclusive.  Words are runs of letters, digits and non-ASCII characters with A-Z in
    lower case; a window is 13 consecutive words, or all words of an item that has fewer.
    With ``slack``, each word may stand up to so many words from its place in the window.
    NULL texts and texts without words have no words and no spans; repeated items each count.
    """
    result = f"struct<n_words:bigint,spans:{SPANS}>"
    found = []
    for asked in item_blocks(items, item_id, item_text, block_words):
        terms = np.unique(asked.words)
        lookups = plan_lookups(asked, terms, count_terms(docs, text, terms))
        found.append(F.arrow_udf(trimmed(search(asked, lookups, slack)), result)(F.col(text)))
    return F.struct(found[0]["n_words"].alias("n_words"), F.flatten(F.array(*[x["spans"] for x in found])).alias("spans"))


def words_hit(spans: Column) -> Column:
    """How many words the spans cover together."""
    begin = F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("n"))
    step = lambda have, x: F.struct(
        F.greatest(have["reach"], x["end"]).alias("reach"),
        (have["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(have["reach"], x["start"]))).alias("n"),
    )
    by_start = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))))
    return F.aggregate(by_start, begin, step, lambda have: have["n"])


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word in twenty lies in benchmark text."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its words, the words inside benchmark windows, and the items found."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = benchmark_spans(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct(F.transform("found.spans", lambda x: x["item"])))
    rows = docs.select("doc_id", found.alias("found")).select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        words_hit(F.col("found.spans")).alias("n_hit"),
        items.alias("items"),
    )
    return rows.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that don't repeat benchmark text, with all their columns."""
    found = benchmark_spans(docs, items)
    return docs.where(~contaminated(words_hit(found["spans"]), found["n_words"]))
