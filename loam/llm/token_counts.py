"""Token counts by greedy longest match, without building the pieces.

The vocabulary becomes an automaton: a trie of its pieces in which every node knows where
matching goes on when the next byte doesn't fit (its failure link), and how many pieces are
complete by then.  Each byte of a word is read once, and a word's count is the sum of
those numbers.  Words recur, so each task keeps the counts it has worked out.
"""

from __future__ import annotations

import base64
import os
import sys
from typing import NamedTuple

import pyarrow as pa
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.llm.words import worker_memo

# Ship this module's code with each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Words whose counts a worker keeps at most; beyond it the table starts anew.
KNOWN_WORDS = 1_000_000


class Automaton(NamedTuple):
    """Transitions by ``node * 256 + byte``; per node the failure link (-1: none) and the pieces complete on taking it."""

    step: dict[int, int]
    fail: list[int]
    pops: list[int]


def read_ranks(path: str) -> list[bytes]:
    """Pieces of a rank file: one base64 piece and its rank a line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(x.split()[0]) for x in lines if x.strip()]


def build(pieces: list[bytes]) -> Automaton:
    """Automaton of a vocabulary; nodes are numbered by level, so links are set in one sweep."""
    step: dict[int, int] = {}
    parent, byte, whole = [-1], [-1], [False]
    level = [(0, x) for x in sorted(set(pieces)) if x]
    depth = 0
    while level:
        after = []
        for node, piece in level:
            key = node * 256 + piece[depth]
            if key not in step:
                step[key] = len(parent)
                parent.append(node)
                byte.append(piece[depth])
                whole.append(False)
            if depth + 1 == len(piece):
                whole[step[key]] = True
            else:
                after.append((step[key], piece))
        level, depth = after, depth + 1
    fail, pops = [-1] * len(parent), [0] * len(parent)
    for node in range(1, len(parent)):
        if whole[node]:
            fail[node], pops[node] = 0, 1
            continue
        at, done = fail[parent[node]], pops[parent[node]]
        while at >= 0 and at * 256 + byte[node] not in step:
            done += pops[at]
            at = fail[at]
        if at >= 0:
            fail[node], pops[node] = step[at * 256 + byte[node]], done
    return Automaton(step, fail, pops)


def count_pieces(automaton: Automaton, word: bytes) -> int:
    """Pieces of the greedy longest match from the left; a word that can't be matched whole is 1 unknown piece."""
    step, fail, pops = automaton
    node = count = 0
    for byte in word:
        after = step.get(node * 256 + byte)
        while after is None:
            count += pops[node]
            node = fail[node]
            if node < 0:
                return 1
            after = step.get(node * 256 + byte)
        node = after
    while node > 0:
        count += pops[node]
        node = fail[node]
    return count if node == 0 else 1


class WordCounts(dict):
    """Pieces by word, worked out when first asked for; a word is matched with a space before it."""

    def __init__(self, automaton: Automaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = count = count_pieces(self.automaton, b" " + word)
        return count


def token_counts(text: str, vocabulary: str) -> Column:
    """``struct<n_words, n_tokens>`` of a text column by the rank file ``vocabulary`` (a name given to ``addFile``).

    Words are runs of non-white-space characters; each counts the pieces of " word".
    NULL and texts without words have 0 of both.
    """

    def count(texts: pa.Array) -> pa.Array:
        counts = worker_memo(f"pieces of {vocabulary}", lambda: WordCounts(build(read_ranks(SparkFiles.get(vocabulary)))))
        n_words, n_tokens = [], []
        for value in texts.cast(pa.binary()).to_pylist():
            words = value.split() if value else []
            n_words.append(len(words))
            n_tokens.append(sum(map(counts.__getitem__, words)))
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())], ["n_words", "n_tokens"])

    return F.arrow_udf(count, "struct<n_words:bigint,n_tokens:bigint>")(F.col(text))


def document_token_counts(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Words and greedy pieces of every document, by a rank file (default: the byte-level one in ``TOKENIZER_DIR``)."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    spark.sparkContext.addFile(path)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return docs.select("doc_id", token_counts("text", os.path.basename(path)).alias("n")).select("doc_id", "n.n_words", "n.n_tokens")
