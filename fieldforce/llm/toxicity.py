"""Toxicity scores from an online-learned linear model over hashed word n-grams.

Features are the distinct words, word pairs and pairs with one word left out between
them, hashed to 2**20 coordinates. FTRL-proximal logistic regression gives each
coordinate its own learning rate, and its L1 term keeps most weights at exactly
zero, so what is broadcast is a short list of weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldforce.llm.text import WordHasher, chunks, encoded, held_out, labelled_sample, read_table

HASH_BITS = 20
#: Labelled texts that the model learns from at most, taken in order of a hash of their keys.
TRAINING_ROWS = 12_000
THRESHOLD = 0.3


def hashed_features(hasher: WordHasher, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(coordinates, end of each text in them): distinct per text, texts in order."""
    hashes, ends = hasher(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    parts, owners = [hashes], [owner]
    for gap, seed in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        same = owner[:-gap] == owner[gap:]
        parts.append((hashes[:-gap] * np.uint64(seed) + hashes[gap:])[same] * np.uint64(0x165667B19E3779F9))
        owners.append(owner[:-gap][same])
    coordinates = np.concatenate(parts) >> np.uint64(64 - HASH_BITS)
    keys = np.unique((np.concatenate(owners).astype(np.uint64) << np.uint64(HASH_BITS)) | coordinates)
    ends = np.searchsorted(keys, np.arange(1, len(texts) + 1).astype(np.uint64) << np.uint64(HASH_BITS))
    return (keys & np.uint64((1 << HASH_BITS) - 1)).astype(np.int64), ends


def fit_ftrl(
    rows: list[np.ndarray], labels: np.ndarray, alpha: float = 2.0, beta: float = 1.0, l1: float = 6.0, l2: float = 0.0, epochs: int = 3
) -> np.ndarray:
    """Weights of all coordinates; the last one, at index 2**HASH_BITS, is the intercept."""
    z, n = np.zeros((1 << HASH_BITS) + 1), np.zeros((1 << HASH_BITS) + 1)

    def weights(i: np.ndarray | slice) -> np.ndarray:
        zi = z[i]
        return np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(n[i])) / alpha + l2))

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for row in order.permutation(len(rows)):
            i = np.append(rows[row], 1 << HASH_BITS)
            w = weights(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[row]
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    return weights(slice(None))


def train(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id", max_rows: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Learn from at most `max_rows` labelled texts: (coordinates, their non-zero weights).

    Rows without a label are left out; a null text counts as empty. Without any
    labelled text every text scores one half.
    """

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, rows, known = WordHasher(), [], []
        for batch in batches:
            texts = list(batch.t)
            for start, end in chunks(texts):
                found, ends = hashed_features(hasher, texts[start:end])
                rows += [part.astype(np.int32) for part in np.split(found, ends[:-1])]
            known += list(batch.y)
        w = fit_ftrl(rows, np.array(known))
        kept = np.flatnonzero(w)
        yield pd.DataFrame({"i": kept, "w": w[kept]})

    sample = labelled_sample(docs, labels, text, label, key, max_rows)
    learned = sample.repartition(1).sortWithinPartitions("h", "t").mapInPandas(fit, "i long, w double").toPandas()
    return learned.i.to_numpy(np.int64), learned.w.to_numpy()


def toxicity(spark: SparkSession, model: tuple[np.ndarray, np.ndarray], text: Column) -> Column:
    """Probability that a text is toxic; null and empty texts get the model's base rate."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = np.zeros((1 << HASH_BITS) + 1)
        weights[shared.value[0]] = shared.value[1]
        hasher = WordHasher()
        for batch in batches:
            texts, out = list(batch), np.empty(len(batch))
            for start, end in chunks(texts):
                found, ends = hashed_features(hasher, texts[start:end])
                sums = np.concatenate(([0.0], np.cumsum(weights[found])))
                out[start:end] = np.diff(sums[ends], prepend=0.0)
            yield pd.Series(1 / (1 + np.exp(-np.clip(out + weights[-1], -35, 35))))

    return score(encoded(text))


def document_model(spark: SparkSession, folder: str) -> tuple[np.ndarray, np.ndarray]:
    """The model learned from the labelled documents that are not held out."""
    labels = read_table(spark, folder, "labels").filter(~held_out(F.col("doc_id"), 4, 2))
    return train(read_table(spark, folder, "documents"), labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of the keys.

    One row per document: doc_id, held_out, score from 0 to 1, predicted (1 from 0.3).
    """
    scored = read_table(spark, folder, "documents").select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), toxicity(spark, document_model(spark, folder), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that do not count as toxic, all columns unchanged."""
    return docs.filter(toxicity(spark, document_model(spark, folder), docs["text"]) < THRESHOLD)
