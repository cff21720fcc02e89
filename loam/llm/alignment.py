"""Alignment of two tokenizers over the same texts, and how often their tokens meet.

Both tokenizers cut a text's bytes into tokens.  Wherever a token of each ends at the same byte,
the text falls into groups that neither one crosses.  Those common ends are found by a galloping
search: the tokenizer with fewer tokens in a text drives it, and each of its ends is sought in
the other's list from where the one before it was found, in steps that double, then by halving.
The positions found cut both lists of tokens, so a group is a range of ranks on either side.

Every token of a group is linked to every token on the other side.  How many documents hold a
pair of linked tokens is counted over the whole corpus.  A bounded number of the most frequent
pairs goes to every task; the others, none of which is frequent, are joined.
"""

from __future__ import annotations

import hashlib
import os
import sys
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.llm.packing import read_encoder
from loam.llm.store import kept
from loam.llm.token_counts import read_ranks
from loam.llm.words import releasing, worker_memo

# Ship this module's code with each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Characters of text handled at once; a longer text is handled alone.
BLOCK = 1 << 20
#: Every so many ends are sought from the start of their text, those between from the last of these.
STRIDE = 16
#: Groups with more links than this are counted by distinct tokens instead of link by link.
LARGE_GROUP = 1 << 12
#: Pairs whose counts go to every task, 17 bytes each.
FREQUENT_PAIRS = 1 << 20

ALIGNMENT = "struct<a:array<int>,b:array<int>,a_ends:array<int>,b_ends:array<int>>"
LINKS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<bigint>, times array<bigint>"


def piece_bytes(piece: str) -> bytes:
    """Bytes of a word piece: U+2581 stands for a space, <0xHH> for one byte."""
    if len(piece) == 6 and piece.startswith("<0x") and piece.endswith(">"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


class Vocabularies:
    """Both encoders and their tokens; ``a_path`` is a byte-level rank file, ``b_path`` a word-piece model that puts a space before each text."""

    def __init__(self, a_path: str, b_path: str):
        import sentencepiece

        self.pieces = sentencepiece.SentencePieceProcessor(model_file=b_path)
        self.encode_a = read_encoder(a_path).encode_ordinary
        self.b = [piece_bytes(self.pieces.id_to_piece(i)) for i in range(self.pieces.get_piece_size())]
        self.a_length, self.b_length = (np.array([len(x) for x in known]) for known in (read_ranks(a_path), self.b))

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of every text on both sides; none where the word pieces don't give the text back (byte-level tokens always do)."""
        a, b = [], self.pieces.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            same = text and (" " + text).encode() == b"".join(map(self.b.__getitem__, b[i]))
            a.append(self.encode_a(" " + text) if same else [])
            b[i] = b[i] if same else []
        return a, b


def gallop(ends: np.ndarray, start: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """First position in ``ends``, not before ``start``, whose value is at least ``wanted``; one must exist."""
    low, high, step = start.copy(), start.copy(), 1
    behind = np.flatnonzero(ends[high] < wanted)
    while len(behind):
        low[behind] = high[behind] + 1
        high[behind] = np.minimum(high[behind] + step, len(ends) - 1)
        step *= 2
        behind = behind[ends[high[behind]] < wanted[behind]]
    apart = np.flatnonzero(low < high)
    while len(apart):
        middle = (low[apart] + high[apart]) // 2
        right = ends[middle] < wanted[apart]
        low[apart] = np.where(right, middle + 1, low[apart])
        high[apart] = np.where(right, high[apart], middle)
        apart = apart[low[apart] < high[apart]]
    return low


def common_ends(short: np.ndarray, long: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in both lists of the values they share; ``start`` is where the text of each value of ``short`` begins in ``long``."""
    anchors = gallop(long, start[::STRIDE], short[::STRIDE])
    at = gallop(long, np.maximum(start, np.repeat(anchors, STRIDE)[: len(short)]), short)
    same = long[at] == short
    return np.flatnonzero(same), at[same]


def joint_ends(a: np.ndarray, b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each side that end where one of the other side does.

    ``a`` and ``b`` are the ends of all tokens of a run of texts, counted through it; ``first_a`` and
    ``first_b`` hold every text's first token, and the number of all tokens at the end.
    """
    n_a, n_b = np.diff(first_a), np.diff(first_b)
    both = np.zeros(len(a), bool), np.zeros(len(b), bool)
    for driver, (short, long, n, first, drives) in enumerate(((a, b, n_a, first_b, n_a <= n_b), (b, a, n_b, first_a, n_a > n_b))):
        own = np.flatnonzero(np.repeat(drives, n))
        if len(own):
            start = np.repeat(first[:-1], n)[own]
            mine, other = common_ends(short[own], long, start)
            both[driver][own[mine]] = True
            both[1 - driver][other] = True
    return np.flatnonzero(both[0]), np.flatnonzero(both[1])


def runs(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose sizes add up to ``limit`` at most, one row at least."""
    total, lo = np.concatenate([[0], np.cumsum(sizes)]), 0
    while lo < len(sizes):
        hi = max(lo + 1, int(np.searchsorted(total, total[lo] + limit, "right")) - 1)
        yield lo, hi
        lo = hi


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of one side, and where each text's begin."""
    first = np.cumsum([0, *map(len, lists)])
    return np.fromiter(chain.from_iterable(lists), np.int32, int(first[-1])), first


def align(a_name: str, b_name: str) -> Callable[[pa.Array], pa.Array]:
    """Function from texts to their tokens by both vocabularies and the ranks after which both end."""

    def run(texts: pa.Array) -> pa.Array:
        known = worker_memo(f"vocabularies {a_name} {b_name}", lambda: Vocabularies(SparkFiles.get(a_name), SparkFiles.get(b_name)))
        (a, first_a), (b, first_b) = map(flat, known.encode([x or "" for x in texts.to_pylist()]))
        a_at, b_at = joint_ends(np.cumsum(known.a_length[a]), np.cumsum(known.b_length[b]), first_a, first_b)
        cut = np.searchsorted(a_at, first_a)
        groups = np.diff(cut)
        a_ends = a_at + 1 - np.repeat(first_a[:-1], groups)
        b_ends = b_at + 1 - np.repeat(first_b[:-1], groups)
        columns = [(first_a, a), (first_b, b), (cut, a_ends), (cut, b_ends)]
        lists = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(x, pa.int32())) for at, x in columns]
        return pa.StructArray.from_arrays(lists, ["a", "b", "a_ends", "b_ends"])

    return run


def marked_numbers(limit: int) -> np.ndarray:
    """Text of ``3 * id + mark`` for ids below ``limit``: the id in decimal and a comma, a bar or a semicolon, filled with zero bytes."""
    return np.array([f"{i}{mark}" for i in range(limit) for mark in ",|;"], "S").reshape(limit * 3, 1).view(np.uint8)


def tally(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of their times."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(times[order], first) if len(first) else times[:0]


def linked(texts: np.ndarray, a: np.ndarray, b: np.ndarray, a_cut: np.ndarray, b_cut: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, pair and number of links for every distinct pair of tokens linked in a text.

    Group ``g`` belongs to text ``texts[g]`` and holds tokens ``a_cut[g]`` to ``a_cut[g + 1]`` of ``a``, and so for ``b``.
    A pair is the first token's id times 2^32 plus the second's.
    """
    n_a, n_b = np.diff(a_cut), np.diff(b_cut)
    links = n_a * n_b
    plain = np.flatnonzero(links <= LARGE_GROUP)
    group = np.repeat(plain, links[plain])
    inside = np.arange(len(group)) - np.repeat(np.cumsum(links[plain]) - links[plain], links[plain])
    wide_a, wide_b = int(a.max(initial=0)) + 1, int(b.max(initial=0)) + 1
    key = lambda text, x, y: (text * wide_a + x) * wide_b + y
    one, other = np.divmod(inside, n_b[group])
    keys = [key(texts[group], a[a_cut[group] + one], b[b_cut[group] + other])]
    times = [np.ones(len(group), np.int64)]
    for g in np.flatnonzero(links > LARGE_GROUP):
        x, x_times = np.unique(a[a_cut[g] : a_cut[g + 1]], return_counts=True)
        y, y_times = np.unique(b[b_cut[g] : b_cut[g + 1]], return_counts=True)
        keys.append(key(texts[g], x[:, None].astype(np.int64), y[None, :]).ravel())
        times.append((x_times[:, None] * y_times[None, :]).ravel())
    keys, times = tally(np.concatenate(keys), np.concatenate(times))
    rest, y = np.divmod(keys, wide_b)
    text, x = np.divmod(rest, wide_a)
    return text, x << 32 | y, times


def flattened(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column and the offset of each list in them."""
    at = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)])
    return column.flatten().to_numpy().astype(np.int64), at


def describe_links(aligned: pa.Array) -> pa.StructArray:
    """Counts, a checksum and the linked pairs of alignments."""
    (a, a_at), (b, b_at), (a_ends, at), (b_ends, _) = (flattened(aligned.field(n)) for n in ("a", "b", "a_ends", "b_ends"))
    texts = np.repeat(np.arange(len(aligned)), np.diff(at))
    a_cut = np.concatenate([[0], a_ends + a_at[texts]])
    b_cut = np.concatenate([[0], b_ends + b_at[texts]])
    n_a, n_b = np.diff(a_cut), np.diff(b_cut)
    # Both sides' tokens in the order of the checksum: a group's tokens of one side, then those of the other.
    codes = np.empty(len(a) + len(b), np.int64)
    a_place = np.arange(len(a)) + np.repeat(b_cut[:-1], n_a)
    b_place = np.arange(len(b)) + np.repeat(a_cut[1:], n_b)
    codes[a_place], codes[b_place] = 3 * a, 3 * b
    codes[a_place[a_cut[1:] - 1]] += 1
    codes[b_place[b_cut[1:] - 1]] += 2
    limit = 1 << int(codes.max(initial=0) // 3).bit_length()
    letters = worker_memo(f"numbers below {limit}", lambda: marked_numbers(limit))[codes]
    ends = np.concatenate([[0], np.cumsum(np.count_nonzero(letters, axis=1))])[a_at + b_at].tolist()
    told = letters[letters > 0].tobytes()
    # The mark after a text's last number isn't part of it.
    sums = [hashlib.sha256(told[begin : end - 1]).hexdigest() if end > begin else "" for begin, end in zip(ends, ends[1:])]
    text, pairs, times = linked(texts, a, b, a_cut, b_cut)
    n_links = np.bincount(texts, n_a * n_b, len(aligned)).astype(np.int64)
    offsets = pa.array(np.searchsorted(text, np.arange(len(aligned) + 1)), pa.int32())
    columns = [
        *(pa.array(x, pa.int64()) for x in (np.diff(a_at), np.diff(b_at), np.diff(at), n_links)), pa.array(sums, pa.string()),
        *(pa.ListArray.from_arrays(offsets, pa.array(x, pa.int64())) for x in (pairs, times)),
    ]
    return pa.StructArray.from_arrays(columns, ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])


def find_links(a_name: str, b_name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Function over batches of doc_id and text that aligns a bounded part of them at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64)
            for lo, hi in runs(sizes, BLOCK):
                told = describe_links(align(a_name, b_name)(batch["text"].slice(lo, hi - lo)))
                yield pa.record_batch([batch["doc_id"].slice(lo, hi - lo), *told.flatten()], ["doc_id", *(f.name for f in told.type)])

    return run


def shipped(docs: DataFrame, *paths: str) -> list[str]:
    """Names under which tasks find the files at ``paths``."""
    for path in paths:
        docs.sparkSession.sparkContext.addFile(path)
    return [os.path.basename(x) for x in paths]


def aligned_tokens(docs: DataFrame, a_path: str, b_path: str, text: str = "text", out: str = "aligned") -> DataFrame:
    """Add ``out``: ids of both tokenizers' tokens (``a``, ``b``) and, per group, the rank after its last token (``a_ends``, ``b_ends``).

    ``a_path`` is a byte-level rank file, applied to the text with a space before it; ``b_path`` a word-piece model
    that adds this space itself.  NULL and empty texts, and texts that a tokenizer doesn't give back
    unchanged, have empty lists.
    """
    return docs.withColumn(out, F.arrow_udf(align(*shipped(docs, a_path, b_path)), ALIGNMENT)(F.col(text)))


def pair_counts(links: DataFrame) -> DataFrame:
    """``pair``, ``n`` (documents that hold it) and ``best`` (no pair with the same first token has more)."""
    counts = kept(links.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pair-counts")
    token = F.shiftright("pair", 32).alias("token")
    # One row per token of the first vocabulary at most.
    most = counts.groupBy(token).agg(F.max("n").alias("most"))
    joined = counts.withColumn("token", token).join(F.broadcast(most), "token")
    return joined.select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def frequent_from(counts: DataFrame, limit: int) -> int:
    """A count that at most ``limit`` pairs reach: the lowest such power of two."""
    octaves = counts.groupBy(F.length(F.bin("n")).alias("octave")).count().orderBy(F.desc("octave")).collect()
    total, lowest = 0, 1 << 62
    for octave, n in octaves:
        total += n
        if total > limit:
            break
        lowest = 1 << octave - 1
    return lowest


def score_links(frequent: pa.Table) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Function from a document's pairs to its links' scores, leaving over pairs that ``frequent`` lacks."""
    frequent = frequent.sort_by("pair")
    known, n, best = (frequent[c].to_numpy() for c in ("pair", "n", "best"))

    def run(pairs: pa.Array, times: pa.Array) -> pa.Array:
        (pair, at), (times, _) = flattened(pairs), flattened(times)
        row = np.repeat(np.arange(len(at) - 1), np.diff(at))
        place = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
        found = known[place] == pair if len(known) else np.zeros(len(pair), bool)
        n_best, count_sum = np.zeros(len(at) - 1, np.int64), np.zeros(len(at) - 1, np.int64)
        np.add.at(n_best, row[found], times[found] * best[place[found]])
        np.add.at(count_sum, row[found], times[found] * n[place[found]])
        left = np.concatenate([[0], np.cumsum(np.bincount(row[~found], minlength=len(at) - 1))])
        rest = pa.StructArray.from_arrays([pa.array(pair[~found]), pa.array(times[~found])], ["pair", "times"])
        columns = [pa.array(n_best), pa.array(count_sum), pa.ListArray.from_arrays(pa.array(left, pa.int32()), rest)]
        return pa.StructArray.from_arrays(columns, ["n_best", "count_sum", "rest"])

    return run


def link_scores(docs: DataFrame, a_path: str, b_path: str, doc_id: str = "doc_id", text: str = "text", frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """How well the links of every document agree with the whole corpus; one row per row of ``docs``.

    ``n_best`` links are of pairs that no other pair of the same first token outnumbers, ``count_sum`` adds up the number of documents
    that hold the pair of each link.  The rows of repeated ids count as documents of their own.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = texts.mapInArrow(releasing(find_links(*shipped(texts, a_path, b_path))), LINKS)
    links = kept(found.withColumn("row", F.monotonically_increasing_id()), "links")
    counts = kept(pair_counts(links), "pairs")
    lowest = frequent_from(counts, frequent)
    score = F.arrow_udf(score_links(counts.where(F.col("n") >= lowest).toArrow()), "struct<n_best:bigint,count_sum:bigint,rest:array<struct<pair:bigint,times:bigint>>>")
    scored = kept(links.withColumn("s", score("pairs", "times")).drop("pairs", "times").select("*", "s.*").drop("s"), "scored")
    rare = scored.select("row", F.inline("rest")).join(counts.where(F.col("n") < lowest), "pair")
    more = rare.groupBy("row").agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum"))
    both = lambda c, more_c: (F.col(c) + F.coalesce(more_c, F.lit(0))).alias(c)
    return scored.join(more, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", both("n_best", "more_best"), both("count_sum", "more_sum"), "groups_sha256")


def document_alignment(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Links between byte-level and word-piece tokens of all documents, by the files in ``tokenizers`` (default: ``TOKENIZER_DIR``)."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return link_scores(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
