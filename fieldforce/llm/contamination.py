"""Benchmark passages in training documents, found with suffix arrays.

Each task orders the suffixes of its documents, a few megabytes at a time, and
binary-searches the start of every benchmark suffix in them. All matches of a whole
window are found with their places; documents are judged by the share they cover.
A large benchmark is searched part by part, and the places found are put together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldforce.llm.text import ROW, WordHasher, chunks, encoded, read_table, shared_folder, with_row_number

WINDOW_WORDS = 13
#: A document is contaminated if benchmark windows cover at least one in this many of its words.
CONTAMINATED_ONE_IN = 20
#: Bytes of benchmark text, about, that one search takes. Every task holds all their windows, some 20 times as much.
PART_BYTES = 4 << 20


class SuffixArray:
    """The suffixes of a word sequence, ordered by their first `depth` words."""

    def __init__(self, hashes: np.ndarray, depth: int = WINDOW_WORDS) -> None:
        self.vocabulary, rank = np.unique(hashes, return_inverse=True)
        self.ids = np.append(rank, np.full(depth, -1))
        width = 1
        self.order = np.argsort(rank)
        while width < depth:
            following = np.zeros(len(rank), np.uint64)
            following[: max(0, len(rank) - width)] = rank[width:] + 1
            keys = (rank.astype(np.uint64) << np.uint64(32)) | following
            self.order = np.argsort(keys)
            keys = keys[self.order]
            rank = np.empty(len(rank), np.int64)
            rank[self.order] = np.concatenate(([0], np.cumsum(keys[1:] != keys[:-1])))
            width *= 2

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row of the pattern, place in the sequence) for every occurrence of each row of word hashes."""
        ids = np.searchsorted(self.vocabulary, patterns)
        known = np.flatnonzero((self.vocabulary[np.minimum(ids, len(self.vocabulary) - 1)] == patterns).all(axis=1))
        ids = ids[known]
        low, high = self._bound(ids, False), self._bound(ids, True)
        counts = high - low
        places = np.repeat(low - np.concatenate(([0], np.cumsum(counts)[:-1])) if len(counts) else low, counts) + np.arange(counts.sum())
        return np.repeat(known, counts), self.order[places]

    def _bound(self, patterns: np.ndarray, after_equal: bool) -> np.ndarray:
        """For each pattern, how many suffixes sort before it, or with it too."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.order))
        steps = np.arange(patterns.shape[1])
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            rows, wanted = self.ids[self.order[middle][:, None] + steps], patterns[open_]
            differ = rows != wanted
            first = differ.argmax(axis=1)[:, None]
            before = np.take_along_axis(rows < wanted, first, 1)[:, 0]
            if after_equal:
                before |= ~differ.any(axis=1)
            low[open_[before]], high[open_[~before]] = middle[before] + 1, middle[~before]
        return low


@dataclass(frozen=True)
class Benchmark:
    """The windows of all items: for each window length, the word hashes and the item of each window."""

    items: list[str | None]
    windows: dict[int, tuple[np.ndarray, np.ndarray]]


def read_benchmark(benchmark: DataFrame, text: str = "text", key: str = "item_id", window: int = WINDOW_WORDS) -> Benchmark:
    """The windows of `window` words of every item; a shorter item is one window, one without words has none.

    Items without an id are searched for like any other.
    """
    table = benchmark.select(F.col(key).cast("string").alias("k"), encoded(F.col(text)).alias("t")).distinct().toPandas()
    hashes, ends = WordHasher()(list(table.t))
    found: dict[int, tuple[list[np.ndarray], list[int]]] = {}
    for item, words in enumerate(np.split(hashes, ends[:-1]) if len(ends) else []):
        if length := min(window, len(words)):
            views = np.lib.stride_tricks.sliding_window_view(words, length)
            kept = found.setdefault(length, ([], []))
            kept[0].append(views)
            kept[1].extend([item] * len(views))
    return Benchmark([None if pd.isna(k) else k for k in table.k], {n: (np.concatenate(rows), np.array(owners)) for n, (rows, owners) in found.items()})


def search(texts: list[bytes], benchmark: Benchmark, hasher: WordHasher) -> Iterator[tuple[int, list[dict]]]:
    """Per text: its words and its matches as (first_word, n_words, item), each as long as text and item agree."""
    hashes, ends = hasher(texts)
    n = np.diff(ends, prepend=0)
    # A word that no benchmark has stands between texts, so that no match runs over their ends.
    hashes = np.insert(hashes, ends, 0)
    starts = np.concatenate(([0], (ends + np.arange(1, len(ends) + 1))[:-1]))
    array = SuffixArray(hashes)
    found = []
    for length, (windows, owners) in benchmark.windows.items():
        window, place = array.find(windows)
        if not len(place):
            continue
        # Windows next to each other in both texts belong to one longer match.
        order = np.lexsort((place, place - window))
        place, window = place[order], window[order]
        item = owners[window]
        first = np.flatnonzero(np.concatenate(([True], (np.diff(place) != 1) | (np.diff(window) != 1) | (np.diff(item) != 0))))
        text = np.searchsorted(starts, place[first], "right") - 1
        found.append(np.stack((text, place[first] - starts[text], np.diff(np.append(first, len(place))) + length - 1, item[first]), axis=1))
    matches: list[list[dict]] = [[] for _ in texts]
    for text, start, size, item in np.unique(np.concatenate(found), axis=0).tolist() if found else ():
        matches[text].append({"first_word": start, "n_words": size, "item": benchmark.items[item]})
    yield from zip(n.tolist(), matches, strict=True)


def summary(n_words: Column, matches: Column) -> Column:
    """What `benchmark_matches` returns, from the words of a text and its matches in any order."""

    def covered(seen: Column, match: Column) -> Column:
        end = match["first_word"] + match["n_words"]
        new = F.greatest(F.lit(0), end - F.greatest(seen["end"], match["first_word"]))
        return F.struct(F.greatest(seen["end"], end).alias("end"), (seen["hit"] + new).alias("hit"))

    none = F.lit(0).cast("long")
    return F.struct(
        n_words.alias("n_words"),
        F.aggregate(F.array_sort(matches), F.struct(none.alias("end"), none.alias("hit")), covered, lambda seen: seen["hit"]).alias("n_hit"),
        F.coalesce(F.array_max(matches["n_words"]), none).alias("longest_match"),
        F.array_sort(F.array_distinct(matches["item"])).alias("items"),
        matches.alias("matches"),
    )


def benchmark_matches(spark: SparkSession, text: Column, benchmark: Benchmark) -> Column:
    """A struct for a text column: n_words, n_hit, longest_match, items and matches.

    `matches` holds every matched range of words as (first_word, n_words, item), counted
    from 0. n_hit is the number of words in any of them and `items` the sorted ids of
    matched items; all items without an id are one null at its end. A null text has no
    words. Repeated items and ids count once.
    """
    shared = spark.sparkContext.broadcast(benchmark)

    @F.pandas_udf("n_words long, matches array<struct<first_word long, n_words long, item string>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            texts = list(batch)
            rows = [row for start, end in chunks(texts) for row in search(texts[start:end], shared.value, hasher)]
            yield pd.DataFrame(rows, columns=["n_words", "matches"])

    places = found(encoded(text))
    return summary(places["n_words"], places["matches"])


def with_matches(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """The documents with what `benchmark_matches` finds in their text as column `_match`.

    A benchmark of more than `part_bytes` is searched in parts, each in a pass of its
    own, so that driver and workers hold one part at a time.
    """
    parts = -(-(benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes)
    if parts <= 1:
        return docs.withColumn("_match", benchmark_matches(spark, docs["text"], read_benchmark(benchmark)))
    numbered, folder = with_row_number(docs), shared_folder(spark, "matches")
    for part in range(parts):
        items = read_benchmark(benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part))
        found = numbered.select(ROW, benchmark_matches(spark, F.col("text"), items).alias("m")).select(ROW, "m.n_words", "m.matches")
        # The first part has a row for every document, the others for those with matches.
        found.filter(F.lit(part == 0) | (F.size("matches") > 0)).write.mode("append").parquet(folder)
    places = spark.read.parquet(folder).groupBy(ROW).agg(F.max("n_words").alias("n"), F.flatten(F.collect_list("matches")).alias("found"))
    return numbered.join(places.select(ROW, summary(F.col("n"), F.col("found")).alias("_match")), ROW).drop(ROW)


def contaminated(match: Column) -> Column:
    """Whether benchmark windows cover enough of a document."""
    return (match["n_hit"] > 0) & (match["n_hit"] * CONTAMINATED_ONE_IN >= match["n_words"])


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, the matched items, the verdict and the matched ranges.

    items_sha256 is the hash of the comma-joined ids of matched items, sorted as text.
    Items without an id add one to n_items together and nothing to the hash.
    """
    matched = with_matches(spark, read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return matched.select(
        "doc_id",
        F.col("_match.n_words").alias("n_words"),
        F.col("_match.n_hit").alias("n_hit"),
        F.size("_match.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "_match.items").cast("binary"), 256).alias("items_sha256"),
        contaminated(F.col("_match")).alias("contaminated"),
        F.col("_match.longest_match").alias("longest_match"),
        F.col("_match.matches").alias("matches"),
    )


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that benchmark passages do not contaminate, all columns but one named `_match` unchanged."""
    return with_matches(spark, docs, read_table(spark, folder, "benchmark")).filter(~contaminated(F.col("_match"))).drop("_match")
