"""Ranked search for query texts among all documents, by weighted common words.

Documents are cut down to the words of the queries. Those with the same counts and the
same length norm get equal scores for every query, so each such class is scored once
and only then expanded to its documents. Copies and short texts share classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldforce.llm.text import WordHasher, chunks, encoded, read_table, shared_folder

TOP = 10
#: Bytes of query text, about, that one pass over the documents searches for.
PART_BYTES = 1 << 20
#: Scores and word matches that a worker holds at once.
_BLOCK = 1 << 21


@dataclass(frozen=True)
class Queries:
    """Query words by their sorted hashes, with the queries that have each word and how often."""

    keys: list
    words: np.ndarray
    starts: np.ndarray
    queries: np.ndarray
    times: np.ndarray


def read_queries(items: DataFrame, text: str, key: str) -> Queries:
    """The words of all rows; equal rows and keys are queries of their own."""
    table = items.select(F.col(key).alias("k"), encoded(F.col(text)).alias("t")).toPandas()
    hashes, ends = WordHasher()(list(table.t))
    words, word = np.unique(hashes, return_inverse=True)
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    pairs, times = np.unique(word * max(1, len(ends)) + owner, return_counts=True)
    word, owner = np.divmod(pairs, max(1, len(ends)))
    return Queries([None if pd.isna(k) else k for k in table.k], words, np.searchsorted(word, np.arange(len(words) + 1)), owner, times)


def word_counts(docs: DataFrame, text: str, key: str, words: Broadcast) -> DataFrame:
    """(id, n, words, counts): all words of a text, and how often each of the sorted `words` occurs in it."""

    @F.pandas_udf("n long, words array<int>, counts array<long>")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hasher, known = WordHasher(), words.value
        for batch in batches:
            texts, parts = list(batch), []
            for start, end in chunks(texts):
                hashes, ends = hasher(texts[start:end])
                at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
                found = np.flatnonzero(known[at] == hashes) if len(known) else at[:0]
                owner = np.searchsorted(ends, found, "right")
                pairs, times = np.unique(owner * max(1, len(known)) + at[found], return_counts=True)
                owner, word = np.divmod(pairs, max(1, len(known)))
                cuts = np.searchsorted(owner, np.arange(1, len(ends)))
                parts.append(pd.DataFrame({"n": np.diff(ends, prepend=0), "words": np.split(word.astype(np.int32), cuts), "counts": np.split(times, cuts)}))
            yield pd.concat(parts) if parts else pd.DataFrame(columns=["n", "words", "counts"])

    return docs.select(F.col(key).cast("long").alias("id"), counted(encoded(F.col(text))).alias("c")).select("id", "c.*")


def scores(queries: Queries, weights: np.ndarray, norms: np.ndarray, words: list[np.ndarray], counts: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, scores of some rows for every query) for rows of word counts, block by block."""
    sizes = np.array([len(w) for w in words])
    word, tf = np.concatenate(words), np.concatenate(counts)
    row = np.repeat(np.arange(len(words)), sizes)
    gain = weights[word] * (1_000_000_000 * tf // (1000 * tf + 8 * norms[row]))
    users = np.diff(queries.starts)[word]
    cost = np.cumsum(np.bincount(row, users, len(words)) + len(queries.keys))
    cuts = np.unique(np.searchsorted(cost, np.arange(0, cost[-1] + _BLOCK, _BLOCK)))
    for first, last in zip(cuts, [*cuts[1:], len(words)], strict=True):
        start, end = np.searchsorted(row, [first, last])
        if first == last:
            continue
        n = users[start:end]
        entry = np.repeat(np.arange(start, end), n)
        posting = np.arange(len(entry)) - np.repeat(np.cumsum(n) - n, n) + queries.starts[word[entry]]
        total = np.zeros((last - first) * len(queries.keys), np.int64)
        np.add.at(total, (row[entry] - first) * len(queries.keys) + queries.queries[posting], gain[entry] * queries.times[posting])
        yield first, total.reshape(last - first, -1)


def _best(rows: pd.DataFrame, top: int) -> pd.DataFrame:
    rows = rows.sort_values(["query", "score", "first"], ascending=[True, False, True], kind="stable")
    return rows[rows.groupby("query").cumcount() < top]


def _search(docs: DataFrame, items: DataFrame, text: str, key: str, item_text: str, item_key: str, top: int) -> DataFrame:
    spark = docs.sparkSession
    queries, folder = read_queries(items, item_text, item_key), shared_folder(spark, "words")
    word_counts(docs, text, key, spark.sparkContext.broadcast(queries.words)).write.parquet(folder)
    counted = spark.read.parquet(folder)
    n_docs, n_words = counted.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    holders = np.zeros(len(queries.words), np.int64)
    for word, n in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect():  # one row per query word
        holders[word] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    shared = spark.sparkContext.broadcast((queries, weights))

    # Rows of a class are equal in norm, words and counts; the hash only makes them meet quickly.
    same = ["h", "norm", "words", "counts"]
    norm = F.expr(f"25 + (75 * n * {n_docs}L) div {n_words}L")
    found = counted.filter((F.size("words") > 0) & F.col("id").isNotNull()).withColumn("norm", norm).withColumn("h", F.xxhash64("norm", "words", "counts"))
    # No query needs more of a class than its first documents.
    first = found.withColumn("place", F.row_number().over(Window.partitionBy(*same).orderBy("id"))).filter(F.col("place") <= top)
    classes = first.groupBy(*same).agg(F.array_sort(F.collect_list("id")).alias("ids"))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries, weights = shared.value
        best, least = pd.DataFrame({"query": [], "score": [], "first": [], "ids": []}), np.ones(len(queries.keys), np.int64)
        for batch in batches:
            for start, block in scores(queries, weights, batch.norm.to_numpy(), list(batch.words), list(batch.counts)) if len(batch) else ():
                row, query = np.nonzero(block >= least)
                ids = batch.ids.iloc[start + row]
                rows = pd.DataFrame({"query": query, "score": block[row, query], "first": [i[0] for i in ids], "ids": list(ids)})
                best = _best(pd.concat([best, rows]) if len(best) else rows, top)
                full = best.groupby("query").score.agg(["size", "min"])
                full = full[full["size"] == top]
                least[full.index.to_numpy(np.int64)] = full["min"]
        if len(best):
            yield best.assign(key=pd.Series([queries.keys[q] for q in best["query"]], best.index, object))[["query", "key", "score", "ids"]]

    kind = items.schema[item_key].dataType.simpleString()
    members = classes.select("norm", "words", "counts", "ids").mapInPandas(scored, f"query int, key {kind}, score long, ids array<long>")
    members = members.select("query", "key", "score", F.explode("ids").alias("id"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return members.withColumn("rank", rank).filter(F.col("rank") <= top).select(F.col("key").alias(item_key), "rank", F.col("id").alias(key), "score")


def best_documents(docs: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id", item_text: str = "text", item_key: str = "item_id", top: int = TOP, part_bytes: int = PART_BYTES) -> DataFrame:
    """(item_key, rank, key, score): for each item the `top` documents with the highest scores above 0.

    Words are runs of letters, digits and characters beyond ASCII, A-Z in lower case. Rare
    words weigh more, and a word's repeats count for less in long documents. Equal scores
    are ranked by ascending integer key. A null text has no words; an item without known
    words has no rows. Documents without a key count for the weights but are not ranked.
    Repeated rows are ranked each on their own. Items of more than `part_bytes` of text are
    searched for in parts, with a pass over the documents for each.
    """
    parts = max(1, -(-(items.agg(F.sum(F.octet_length(item_text))).first()[0] or 0) // part_bytes))
    part = F.pmod(F.xxhash64(item_key, item_text), F.lit(parts))
    return reduce(DataFrame.union, [_search(docs, items.filter(part == i), text, key, item_text, item_key, top) for i in range(parts)])


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that come nearest to each benchmark item in their words."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
