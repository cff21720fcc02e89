"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one that adds what toxic
text holds far more often.  A short window of toxic text compresses better with the second.
A document's windows with the largest gain, and how many gain clearly, give its score, through
a logistic curve and a threshold calibrated on labelled rows that the dictionaries never saw.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.llm.sampling import in_fold, sampled_texts
from loam.llm.words import release_memory

# Ship this module's code with each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Labelled rows that the model learns from at most (about).
TRAINING_ROWS = 10_000
#: Share of them kept for calibration.
CALIBRATION_SHARE = 0.3
WINDOW_WORDS = 5
ORDINARY_BYTES, TOXIC_BYTES = 60_000, 16_000
LEVEL = 3
THRESHOLD = 0.7

LETTERS = re.compile(rb"[a-z\x80-\xff]+")


class Model(NamedTuple):
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray


def lowered(text: str | None) -> bytes:
    return (text or "").lower().encode()


def unlike(texts: list[str]) -> list[int]:
    """Places of texts that share no sketch value with an earlier one, so near copies count once."""
    seen, out = set(), []
    for i, text in enumerate(texts):
        words = lowered(text).split()
        sketch = sorted({zlib.crc32(b" ".join(words[k : k + 3])) for k in range(max(1, len(words) - 2))})[:8]
        if seen.isdisjoint(sketch):
            seen.update(sketch)
            out.append(i)
    return out


def train_dictionaries(texts: list[str], toxic: np.ndarray) -> tuple[bytes, bytes]:
    """Dictionary contents for ordinary and toxic text; what compresses best comes last.

    Words are weighed by how many texts of a class hold them.  A word goes to the toxic side if toxic
    texts hold it at least eight times as often, and too often for chance among so many words.
    """
    held = {0: Counter(), 1: Counter()}
    for text, kind in zip(texts, toxic):
        held[int(kind)].update(set(LETTERS.findall(lowered(text))))
    n = {1: max(1, int(toxic.sum())), 0: max(1, int((1 - toxic).sum()))}
    chance = np.log(len(held[0]) + len(held[1]) + 1)

    def evidence(a: int, b: int) -> float:
        rate = (a + b) / (n[0] + n[1])
        return a * np.log(a / n[1] / rate) + (b * np.log(b / n[0] / rate) if b else 0.0)

    marked = [
        w for w, a in held[1].items()
        if a >= 3 and a / n[1] >= 8 * (held[0][w] + 0.5) / n[0] and evidence(a, held[0][w]) >= chance
    ]
    marked.sort(key=lambda w: (held[1][w], w))
    common = sorted(held[0], key=lambda w: (held[0][w], w))[-20_000:]
    ordinary = b" ".join(common)[-ORDINARY_BYTES:]
    return ordinary, b" ".join([ordinary, b" ".join(marked)[-TOXIC_BYTES:], b""])


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    held = zstandard.ZstdCompressionDict(content.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    held.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_content_size=False, write_dict_id=False)


def measures(ordinary: bytes, toxic: bytes) -> Callable[[list[str]], np.ndarray]:
    """Function from texts to what their windows gain from the toxic dictionary."""
    plain, marked = compressor(ordinary).compress, compressor(toxic).compress

    def run(texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), 7))
        for i, text in enumerate(texts):
            words = lowered(text).split()
            gains = []
            for k in range(0, len(words), WINDOW_WORDS):
                window = b" " + b" ".join(words[k : k + WINDOW_WORDS]) + b" "
                gains.append(len(plain(window)) - len(marked(window)))
            top = sorted(gains, reverse=True)
            n = max(1, len(top))
            clear = [sum(g >= least for g in top) / n for least in (4, 6)]
            out[i] = [*(top + [0, 0, 0])[:3], *clear, np.log(n), 1.0]
        return out

    return run


def logistic(features: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Weights of a lightly regularised logistic regression, by Newton's method."""
    scale = np.maximum(features.std(axis=0), 1e-6)
    scale[-1] = 1.0
    x, w = features / scale, np.zeros(features.shape[1])
    ridge = np.full(len(w), 0.5)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve(x.T @ (x * (p * (1 - p) + 1e-6)[:, None]) + np.diag(ridge), x.T @ (label - p) - ridge * w)
    return w / scale


def calibrated(margin: np.ndarray, label: np.ndarray) -> float:
    """The margin at which telling toxic from ordinary rows gives the best F1."""
    order = np.argsort(-margin, kind="stable")
    hits = np.cumsum(label[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + label.sum())
    best = int(np.argmax(f1))
    after = margin[order[min(best + 1, len(order) - 1)]]
    return float((margin[order[best]] + after) / 2)


def split(texts: list[str], label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the rows to learn from and to calibrate on; both get some of each class that has two unlike texts."""
    learn, check = [], []
    for kind in (0, 1):
        rows = np.flatnonzero(label == kind)
        own = rows[unlike([texts[i] for i in rows])]
        kept_back = int(np.ceil(len(own) * CALIBRATION_SHARE)) if len(own) > 1 else 0
        learn.append(own[: len(own) - kept_back])
        check.append(own[len(own) - kept_back :])
    return np.sort(np.concatenate(learn)), np.sort(np.concatenate(check))


def train(sample: pa.Table) -> Model:
    """Model from a table of text and label (1: toxic); without two unlike texts of each kind every score is 0."""
    texts, label = sample["text"].to_pylist(), sample["label"].to_numpy().astype(np.int64)
    learn, check = split(texts, label)
    if not 0 < label[learn].sum() < len(learn) or not 0 < label[check].sum() < len(check):
        return Model(b"", b"", np.zeros(0))
    ordinary, toxic = train_dictionaries([texts[i] for i in learn], label[learn])
    features = measures(ordinary, toxic)([texts[i] for i in check])
    weights = logistic(features, label[check])
    weights[-1] += np.log(THRESHOLD / (1 - THRESHOLD)) - calibrated(features @ weights, label[check])
    return Model(ordinary, toxic, weights)


def toxicity_score(model: Model, text: str = "text") -> Column:
    """Score of a text column from 0 to 1; from 0.7 a text counts as toxic.  NULL counts as empty."""

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        measure = measures(model.ordinary, model.toxic) if len(model.weights) else None
        for texts in batches:
            if measure is None:
                yield pa.array(np.zeros(len(texts)))
            else:
                yield pa.array(1 / (1 + np.exp(-np.clip(measure(texts.to_pylist()) @ model.weights, -30, 30))))
        del measure
        release_memory()

    return F.arrow_udf(scores, "double")(F.col(text))


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Model from the labelled documents outside the held-out fold; of several labels the highest counts."""
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~in_fold(F.col("doc_id"), 3, 1))
    return train(sampled_texts(docs.select("doc_id", "text"), known.groupBy("doc_id").agg(F.max("toxic").alias("label")), rows))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity score and verdict."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = docs.select("doc_id", in_fold(F.col("doc_id"), 3, 1).alias("held_out"), toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that don't count as toxic, with all their columns."""
    return docs.where(toxicity_score(learn_toxicity(docs, labels)) < THRESHOLD)
