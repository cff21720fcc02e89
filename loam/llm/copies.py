"""Exact copies of texts: one owner per distinct text, found with radix tries.

Rows meet in partitions by text length and content hash, and there their full byte strings
go into a compressed radix (Patricia) trie.  The node where a text ends knows how many rows
ended there and which of them has the preferred identifier: that row owns the text.

Each task first does the same with the rows it reads, so a text with millions of copies
reaches the shuffle once per task.  A trie that outgrows its budget is emptied subtree by
subtree: before the shuffle that is always safe, since owners of a part are merged again
later; after it, texts arrive sorted by length and hash, and all but the current ones are final.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.llm.store import free_name
from loam.llm.words import releasing

# Ship this module's code with each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of rows that one trie may hold before it is emptied.
TRIE_BYTES = 24 << 20


class Node:
    """A node of the trie: the bytes leading to it, its children by first byte, and the row owning the text that ends here."""

    __slots__ = ("label", "children", "owner", "copies")

    def __init__(self, label: bytes):
        self.label, self.children, self.owner, self.copies = label, {}, None, 0


def shared_length(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, step, most = 0, 16, min(len(a), len(b))
    while low < most and a[low : low + step] == b[low : low + step]:
        low, step = min(low + step, most), step * 2
    high = min(low + step, most)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: Node, text: bytes) -> Node:
    """The node where ``text`` ends, made if it is new."""
    node, at = root, 0
    while at < len(text):
        child = node.children.get(text[at])
        if child is None:
            child = node.children[text[at]] = Node(text[at:])
            return child
        if not text.startswith(child.label, at):
            same = shared_length(child.label, text[at : at + len(child.label)])
            upper = Node(child.label[:same])
            child.label = child.label[same:]
            upper.children[child.label[0]] = child
            node.children[text[at]] = child = upper
        node, at = child, at + len(child.label)
    return node


def owned(root: Node) -> Iterator[Node]:
    """Nodes where a text ends, subtree by subtree; each subtree is released once it is passed."""
    todo = [root]
    while todo:
        node = todo.pop()
        if node.copies:
            yield node
        todo.extend(node.children.values())
        node.children = {}


def ends(root: Node) -> Iterator[Node]:
    """Nodes where a text ends; the trie stays as it is."""
    todo = [root]
    while todo:
        node = todo.pop()
        if node.copies:
            yield node
        todo.extend(node.children.values())


def normalised(texts: pa.Array) -> pa.Array:
    """Texts as bytes with A-Z in lower case; NULL is empty."""
    return pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.binary())


def merge_copies(text: str, owner: str, copies: str, largest: bool, key: tuple[str, ...] = ()) -> Callable:
    """Function over Arrow batches that leaves one row per distinct text.

    ``key`` names columns by which the rows are sorted; rows with the same text share them.
    """

    def better(a, b) -> bool:
        return a is not None and (b is None or (a > b if largest else a < b))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root, held, size, last, read = Node(b""), [], 0, None, 0

        def owners_only() -> list[pa.RecordBatch]:
            """The rows in ``held`` that own a text, as one batch; rows that only repeat one are released."""
            nodes = list(ends(root))
            if not nodes:
                return []
            starts = np.cumsum([0, *(b.num_rows for b in held)])
            rows = pa.Table.from_batches(held).take(pa.array([int(starts[x.owner[1]]) + x.owner[2] for x in nodes]))
            for i, node in enumerate(nodes):
                node.owner = (node.owner[0], 0, i)
            return rows.combine_chunks().to_batches()

        def emptied() -> Iterator[pa.RecordBatch]:
            nodes = list(owned(root))
            if nodes:
                rows = pa.Table.from_batches(held)
                starts = np.cumsum([0, *(b.num_rows for b in held)])
                rows = rows.take(pa.array([int(starts[x.owner[1]]) + x.owner[2] for x in nodes]))
                place = rows.schema.get_field_index(copies)
                rows = rows.set_column(place, copies, pa.array([x.copies for x in nodes], pa.int64()))
                yield from rows.to_batches(max_chunksize=2000)

        for batch in batches:
            keys = list(zip(*(batch.column(k).to_pylist() for k in key))) if key else None
            ids, counts = batch.column(owner).to_pylist(), batch.column(copies).to_pylist()
            if read > TRIE_BYTES:
                held, read = owners_only(), 0
            held.append(batch)
            read += batch.nbytes
            for i, value in enumerate(normalised(batch.column(text)).to_pylist()):
                if size > TRIE_BYTES and (keys is None or keys[i] != last):
                    yield from emptied()
                    root, held, size = Node(b""), [batch], 0
                node = insert(root, value)
                if not node.copies or better(ids[i], node.owner[0]):
                    node.owner = (ids[i], len(held) - 1, i)
                node.copies += counts[i]
                size += len(value) + 200 if node.copies == counts[i] else 0
                last = keys[i] if keys else None
        yield from emptied()

    return run


def digests(texts: pa.Array) -> pa.Array:
    """SHA-256 (lowercase hex) of the normalised texts."""
    return pa.array([hashlib.sha256(x).hexdigest() for x in normalised(texts).to_pylist()], pa.string())


def text_digest(text: str) -> Column:
    return F.arrow_udf(digests, "string")(F.col(text))


def distinct_texts(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", keep: str = "largest", copies: str = "copies") -> DataFrame:
    """One row per distinct text, with all columns of the row that owns it and how many rows share it.

    Texts are equal when identical after lower-casing A-Z only; NULL counts as empty.  The owner
    is the row with the largest (or smallest) ``doc_id``, a NULL one only if there is no other;
    among rows with the same ``doc_id`` any one stays.  The count goes to column ``copies``.
    """
    size, digest = free_name(docs, "text_bytes"), free_name(docs, "text_hash")
    rows = docs.withColumns({
        copies: F.lit(1).cast("long"),
        size: F.coalesce(F.octet_length(text), F.lit(0)),
        digest: F.xxhash64(F.lower(F.coalesce(F.col(text), F.lit("")))),
    })
    here = rows.mapInArrow(releasing(merge_copies(text, doc_id, copies, keep == "largest")), rows.schema)
    met = here.repartition(size, digest).sortWithinPartitions(size, digest)
    owners = met.mapInArrow(releasing(merge_copies(text, doc_id, copies, keep == "largest", (size, digest))), rows.schema)
    return owners.drop(size, digest)


def copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the document that stays in its place, and the size of its group of equal texts.

    Rows repeated with the same doc_id and text are one document: they share their verdict.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    owners = distinct_texts(docs).select(
        F.col("doc_id").alias("keep_id"), F.col("copies").alias("group_size"), text_digest("text").alias("text_sha256")
    )
    rows = docs.select("doc_id", text_digest("text").alias("text_sha256"))
    return rows.join(owners, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
