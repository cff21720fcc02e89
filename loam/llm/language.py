"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams, taken from the UTF-8 bytes so that
accented letters speak for themselves.  Weights are trained with follow-the-regularised-leader
under an elastic-net penalty, which leaves most of them at zero, and the probabilities are
then calibrated with a temperature.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.llm.sampling import in_fold, sampled_texts
from loam.llm.words import text_bytes

# Ship this module's code with each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Labelled rows that the model learns from at most (about).
TRAINING_ROWS = 6_000
#: Share of them kept for the temperature.
CALIBRATION_SHARE = 0.25
#: Hashed n-grams told apart; a power of two.
FEATURES = 4096
UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def letter_codes() -> np.ndarray:
    """Lower-case letters and non-ASCII bytes keep a code of their own, all else is a gap."""
    codes = np.zeros(256, np.uint32)
    codes[97:123] = codes[65:91] = np.arange(1, 27)
    codes[128:] = np.arange(27, 155)
    return codes


def gram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, how often each hashed pair and triple of characters occurs."""
    codes = letter_codes()
    data, at = text_bytes(texts)
    for begin, end in zip(at[:-1].tolist(), at[1:].tolist()):
        c = codes[data[begin:end]]
        if len(c) < 2:
            yield np.bincount(c, minlength=FEATURES)
            continue
        pairs = c[:-1] * np.uint32(157) + c[1:]
        triples = pairs[:-1] * np.uint32(157) + c[2:]
        grams = np.concatenate([pairs, triples]) * np.uint32(2654435761) >> np.uint32(32 - FEATURES.bit_length() + 1)
        yield np.bincount(grams, minlength=FEATURES)


def tf_idf(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    """One row of unit length per text."""
    rows = np.zeros((len(texts), FEATURES), np.float32)
    for i, counts in enumerate(gram_counts(texts)):
        rows[i] = np.log1p(counts) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def inverse_document_frequency(docs: DataFrame, text: str) -> np.ndarray:
    """Over all documents: how many hold each n-gram, as a weight."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for counts in gram_counts(batch.column(0)):
                held += counts > 0
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(np.append(held, n))], ["gram", "n"])

    sums = docs.select(text).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(FEATURES + 1)
    held[sums["gram"].to_numpy()] = sums["n"].to_numpy()
    return (np.log((1 + held[-1]) / (1 + held[:-1])) + 1).astype(np.float32)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def follow_the_leader(
    x: np.ndarray, y: np.ndarray, classes: int, epochs: int = 8, batch: int = 32,
    rate: float = 0.5, damping: float = 1.0, l1: float = 0.02, l2: float = 0.1,
) -> np.ndarray:
    """Weights by FTRL-proximal: each follows its own gradient sum, and stays zero while that is within ``l1``."""
    z = np.zeros((x.shape[1], classes))
    n = np.zeros_like(z)
    target = np.eye(classes)[y]

    def weights() -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((damping + np.sqrt(n)) / rate + l2))

    random = np.random.default_rng(0)
    for _ in range(epochs):
        order = random.permutation(len(x))
        for k in range(0, len(x), batch):
            rows = order[k : k + batch]
            w = weights()
            gradient = x[rows].T @ (softmax(x[rows] @ w) - target[rows])
            z += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / rate * w
            n += gradient**2
    return weights()


def best_temperature(scores: np.ndarray, y: np.ndarray) -> float:
    """The temperature under which the true languages of held-back rows are likeliest."""
    loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(y)), y] + 1e-12).mean()
    return float(min(np.geomspace(0.02, 5, 120), key=loss)) if len(y) else 1.0


def train(sample: pa.Table, idf: np.ndarray) -> Model:
    """Model from a table of text and label; without labels every language is unknown."""
    languages, y = np.unique(np.array(sample["label"].to_pylist(), dtype=str), return_inverse=True)
    x = tf_idf(sample["text"].combine_chunks() if sample.num_rows else pa.array([], pa.string()), idf)
    order = np.random.default_rng(1).permutation(len(x))
    cut = len(x) - int(len(x) * CALIBRATION_SHARE)
    learn, check = order[:cut], order[cut:]
    weights = follow_the_leader(x[learn], y[learn], len(languages))
    return Model(languages.tolist(), idf, weights, best_temperature(x[check] @ weights, y[check]))


def language(model: Model, text: str = "text") -> Column:
    """``struct<lang_pred, score>``: the likeliest language and its probability.

    ``und`` with score 0 where the text is NULL or has no letter, or no language was learned.
    """

    def predict(texts: pa.Array) -> pa.Array:
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        names, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        for k in range(0, len(texts) if model.languages else 0, 1000):
            p = softmax(tf_idf(texts.slice(k, 1000), model.idf) @ model.weights / model.temperature)
            names[k : k + 1000] = np.array(model.languages, object)[p.argmax(axis=1)]
            score[k : k + 1000] = p.max(axis=1)
        names[~letters], score[~letters] = UNKNOWN, 0.0
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], ["lang_pred", "score"])

    return F.arrow_udf(predict, "struct<lang_pred:string,score:double>")(F.col(text))


def document_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language, learned from the labelled documents outside the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    known = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out)
    labels = known.groupBy("doc_id").agg(F.min("lang").alias("label"))
    model = train(sampled_texts(docs.select("doc_id", "text"), labels, TRAINING_ROWS), inverse_document_frequency(known, "text"))
    return docs.select("doc_id", held_out.alias("held_out"), language(model).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score"
    )
