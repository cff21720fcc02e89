"""The tree of turns that conversations share from their start, built from its deepest level up.

A node is a distinct sequence of first turns.  At each depth, the nodes found one level deeper lose
their last turn and meet the conversations that end here; equal sequences become one node, and the
figures of its subtree are added up on the way.  There are as many rounds as the longest
conversation has turns.  Sequences are compared by fingerprints of 128 bits.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.llm.store import kept, new_path

# Ship this module's code with each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Ids that a task joins into one piece of text come from a range of 2^10.
ID_RANGE_BITS = 10

WORD = r"[^\x20\x09-\x0D]+"


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``path``: per turn, the fingerprint of all turns up to it, and its words."""
    told = lambda c: F.coalesce(F.col(c), F.lit("")).cast("binary")
    role, text = told("role"), told("text")
    own = F.unhex(F.sha2(F.concat(F.length(role).cast("string").cast("binary"), F.lit(b":"), role, text), 256))
    words = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(WORD)).cast("long")
    marked = turns.where("conv_id IS NOT NULL").select("conv_id", F.struct("turn", own.alias("own"), words.alias("words")).alias("turn"))
    ordered = marked.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def longer(path, turn):
        before = F.coalesce(F.try_element_at(path, F.lit(-1))["key"], F.lit(b""))
        key = F.substring(F.unhex(F.sha2(F.concat(before, turn["own"]), 256)), 1, 16)
        return F.concat(path, F.array(F.struct(key.alias("key"), turn["words"].alias("words"))))

    none = F.array().cast("array<struct<key:binary,words:bigint>>")
    known = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(ordered, "conv_id", "left")
    return known.select("conv_id", F.coalesce(F.aggregate("turns", none, longer), none).alias("path"))


def last_key(path: str):
    """Fingerprint of a whole path; the root's is empty."""
    return F.coalesce(F.try_element_at(F.col(path), F.lit(-1))["key"], F.lit(b""))


def hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's pieces of text, joined by commas; a key's pieces follow each other, in order."""
    last, digest = None, None
    for batch in batches:
        keys, sums = [], []
        for key, piece in zip(batch["key"].to_pylist(), batch["piece"].to_pylist()):
            if key == last:
                digest.update(b"," + piece.encode())
                continue
            if last is not None:
                keys.append(last)
                sums.append(digest.hexdigest())
            last, digest = key, hashlib.sha256(piece.encode())
        yield pa.record_batch([pa.array(keys, pa.binary()), pa.array(sums, pa.string())], ["key", "ends_sha256"])
    if last is not None:
        yield pa.record_batch([pa.array([last], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def ended(paths: DataFrame) -> DataFrame:
    """Conversations with equal turns as one row: ``path``, smallest id, their number, and a checksum of their ids."""
    keyed = paths.withColumn("key", last_key("path"))
    # A common conversation's ids are joined range by range and then hashed piece by piece, never held at once.
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pieces = keyed.groupBy("key", F.shiftright("conv_id", ID_RANGE_BITS).alias("part")).agg(ids.alias("piece"))
    in_order = pieces.repartition("key").sortWithinPartitions("key", "part").select("key", "piece")
    sums = in_order.mapInArrow(hash_pieces, "key binary, ends_sha256 string")
    rows = keyed.groupBy("key").agg(F.first("path").alias("path"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    return rows.join(sums, "key")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the tree over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), the textless root included.

    Turns of a conversation are ordered by ``turn``, NULL first; turns that share a number by their fingerprint.  NULL roles and texts count as empty,
    repeated rows as turns of their own, and rows without a ``conv_id`` belong to no conversation.  ``conversations`` lists the
    ids of all conversations if some have no turns.  Without conversations there is no node.

    Columns: ``node`` and ``parent`` (fingerprints), ``depth``, ``conv_id`` (smallest member) and the parent's, ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes of the subtree, itself included), ``saved_tokens`` (words that sharing saves in the subtree) and
    ``ends_sha256`` (of the ids of conversations that end here, in order, comma-joined).
    """
    ends = kept(ended(conversation_paths(turns, turns if conversations is None else conversations)), "conversation-ends")
    spark, levels = turns.sparkSession, new_path(turns.sparkSession, "trie")
    nothing = F.lit(0).cast("long")
    ends = ends.select("path", "conv_id", "n_convs", nothing.alias("n_children"), nothing.alias("n_leaves"), nothing.alias("saved_tokens"), "ends_sha256")
    deepest = ends.agg(F.max(F.size("path"))).first()[0] or 0
    above = None
    for depth in range(deepest, -1, -1):
        here = ends.where(F.size("path") == depth)
        if above is not None:
            stripped = F.slice("path", 1, depth).alias("path")
            here = here.union(above.select(
                stripped, "conv_id", "n_convs", F.lit(1).cast("long"), "n_leaves", "saved_tokens", F.lit(None).cast("string")))
        total = lambda c: F.sum(c).alias(c)
        merged = here.groupBy(last_key("path").alias("node")).agg(
            F.first("path").alias("path"), F.min("conv_id").alias("conv_id"), total("n_convs"), total("n_children"), total("n_leaves"),
            total("saved_tokens"), F.max("ends_sha256").alias("ends_sha256"))
        words = F.coalesce(F.try_element_at("path", F.lit(-1))["words"], nothing)
        level = merged.withColumns({
            "n_leaves": F.greatest("n_leaves", F.lit(1)),
            "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * words,
            "ends_sha256": F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)),
        })
        level.write.parquet(f"{levels}/depth={depth}")
        above = spark.read.schema(level.schema).parquet(f"{levels}/depth={depth}")
    parent = F.when(F.col("depth") > 0, F.coalesce(F.try_element_at("path", F.lit(-2))["key"], F.lit(b"")))
    nodes = spark.read.schema(above.schema.add("depth", "long")).parquet(levels).withColumn("parent", parent)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select(
        "node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
