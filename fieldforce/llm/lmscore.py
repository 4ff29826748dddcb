"""Text likelihood under a word-pair model whose counts live in a log-frequency Bloom filter.

The filter holds a pair once for every doubling of its count. Asking for higher and
higher levels until one is missing gives the count back, rounded down to a power of two.
It is cut into segments that tasks build side by side, has a fixed size, and goes to
all workers. Rare words and all other pairs are counted and answered where their hashes
meet, in the same shuffle, so that the model grows with the training texts.

Words outside the broadcast vocabulary are one class to the pair model: it predicts the
class, and the word's own count then tells which member of it stands there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldforce.llm.text import SPACED, WordHasher, chunks, delete_folder, encoded, held_out, mix, read_table, shared_folder

#: Most frequent words whose counts are sent to all workers.
VOCABULARY = 400_000
#: Most frequent pairs of these words, which the filter holds.
PAIRS = 2_000_000
#: Weight of the pair estimate; the rest goes to the single word.
PAIR_WEIGHT = 0.3
SEGMENTS = 128
SEGMENT_BITS = 1 << 19
PROBES = 5
#: Keys looked up at once; each takes a row of probes.
_ASKED = 1 << 15

#: Stands for all words outside the vocabulary in pairs.
_RARE = np.uint64(0x14057B7EF767814F)
_END = np.uint64(0x5851F42D4C957F2D)


def tokens(hasher: WordHasher, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(word hashes with an end token after each text, number of tokens up to the end of each)."""
    hashes, ends = hasher(texts)
    return np.insert(hashes, ends, _END), ends + np.arange(1, len(texts) + 1)


def pair_hashes(found: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place of the second word, hash of the pair) for all neighbours within a text."""
    second = np.ones(len(found), bool)
    second[np.concatenate(([0], ends[:-1]))] = False
    place = np.flatnonzero(second)
    return place, mix(found[place - 1] * np.uint64(0x9E3779B97F4A7C15) + found[place])


def positions(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """(segment of each key, its PROBES bits within the segment) for one count level."""
    h = mix(keys + np.uint64(level * 0xC2B2AE3D27D4EB4F % (1 << 64)))
    step = (h >> np.uint64(32)) | np.uint64(1)
    bits = (h[:, None] + np.arange(PROBES, dtype=np.uint64) * step[:, None]) % np.uint64(SEGMENT_BITS)
    return (keys % np.uint64(SEGMENTS)).astype(np.int64), bits.astype(np.int64)


def filled_segment(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One segment's bits with every key at levels 1, 2, ... up to 1 + log2 of its count."""
    bits = np.zeros(SEGMENT_BITS, bool)
    levels = np.frexp(counts.astype(np.float64))[1]
    for level in range(1, int(levels.max(initial=0)) + 1):
        bits[positions(keys[levels >= level], level)[1].ravel()] = True
    return np.packbits(bits)


def stored_counts(segments: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The counts of keys by repeated probes, rounded down to powers of two; 0 where level 1 is missing."""
    counts = np.zeros(len(keys))
    for start in range(0, len(keys), _ASKED):
        asked, level = np.arange(start, min(start + _ASKED, len(keys))), 1
        while len(asked) and level <= 63:
            segment, bits = positions(keys[asked], level)
            held = (segments[segment[:, None], bits >> 3] >> (7 - (bits & 7)) & 1).all(axis=1)
            asked = asked[held]
            counts[asked] = 2.0 ** (level - 1)
            level += 1
    return counts


def count_filter(counts: DataFrame) -> np.ndarray:
    """The filter's segments for rows of hashes `h` and counts `c`; tasks fill one segment each."""

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"segment": rows.segment[:1], "bits": [filled_segment(rows.h.to_numpy().view(np.uint64), rows.c.to_numpy()).tobytes()]})

    placed = counts.select("h", "c").withColumn("segment", (F.pmod("h", F.lit(SEGMENTS))).cast("int"))
    segments = np.zeros((SEGMENTS, SEGMENT_BITS // 8), np.uint8)
    for row in placed.groupBy("segment").applyInPandas(fill, "segment int, bits binary").toLocalIterator():
        segments[row.segment] = np.frombuffer(row.bits, np.uint8)
    return segments


def least_count(counts: DataFrame, limit: int) -> int:
    """The least count c that at most `limit` rows reach."""
    per_count = counts.groupBy(F.floor(F.log2("c") * 16).alias("band")).agg(F.count("*").alias("n"), F.min("c").alias("least")).orderBy("band", ascending=False).collect()
    total, least = 0, 1 << 62
    for band in per_count:
        total += band.n
        if total > limit:
            break
        least = band.least
    return least


def _arrays(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = rows.select("h", "c").toArrow()
    hashes, counts = table["h"].to_numpy().view(np.uint64), table["c"].to_numpy()
    order = np.argsort(hashes)
    return hashes[order], counts[order]


def _lookup(hashes: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Counts of keys in a sorted vocabulary, 0 if they aren't in it."""
    if not len(hashes):
        return np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
    return np.where(hashes[at] == keys, counts[at], 0)


def _counted(texts: DataFrame, vocabulary: Broadcast | None = None) -> DataFrame:
    """(h, c): exact counts of all tokens or, with a vocabulary, of all pairs of neighbouring tokens."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher(SPACED)
        for batch in batches:
            texts, found = list(batch.t), []
            for start, end in chunks(texts):
                hashes, ends = tokens(hasher, texts[start:end])
                if vocabulary:
                    hashes = pair_hashes(np.where(_lookup(*vocabulary.value, hashes) > 0, hashes, _RARE), ends)[1]
                found.append(hashes)
            hashes, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"h": hashes.view(np.int64), "c": counts})

    return texts.mapInPandas(count, "h long, c long").groupBy("h").agg(F.sum("c").alias("c"))


def score_texts(docs: DataFrame, learn: Column, text: str = "text", key: str = "doc_id", vocabulary_size: int = VOCABULARY, stored_pairs: int = PAIRS) -> DataFrame:
    """Score every text with a model of the rows for which `learn` is true.

    Per row: key, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (sum of log10 add-one word probabilities) and score (log10
    probability with word pairs). A null text is just an end token. Without training
    texts every token has probability 1. Rows that repeat a key are scored apart.
    `vocabulary_size` words and `stored_pairs` pairs go to all workers, other counts stay spread out.
    """
    spark, folder = docs.sparkSession, shared_folder(docs.sparkSession, "counts")
    learned = docs.filter(learn).select(encoded(F.col(text)).alias("t"))
    _counted(learned).write.parquet(f"{folder}/words")
    counts = spark.read.parquet(f"{folder}/words")
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    divisor = total + distinct + 1
    words = _arrays(counts.filter((F.col("c") >= least_count(counts, vocabulary_size)) | (F.col("h") == int(_END))))
    rare_total = total - int(words[1].sum())
    # What all rare words and one unseen word weigh together under the single-word estimate.
    rare_mass = rare_total + distinct - len(words[0]) + 1
    vocabulary = spark.sparkContext.broadcast(words)
    # A pair seen once is never worth a place in the filter.
    _counted(learned, vocabulary).filter("c > 1").write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    least = least_count(pairs, stored_pairs)
    bloom = spark.sparkContext.broadcast(count_filter(pairs.filter(F.col("c") >= least)))
    delete_folder(spark, folder)

    # The filter answers with powers of two; lower ones than any stored count are false.
    lowest = 2.0 ** (int(least).bit_length() - 1)

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double, asked array<long>, factors array<float>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher(SPACED)
        for batch in batches:
            texts, parts = list(batch), []
            for start, end in chunks(texts):
                found, ends = tokens(hasher, texts[start:end])
                first = np.concatenate(([0], ends[:-1]))
                seen = _lookup(*vocabulary.value, found)
                rare = seen == 0
                single = np.log10((seen + 1) / divisor)
                place, pair = pair_hashes(np.where(rare, _RARE, found), ends)
                before = np.where(rare, rare_total, seen)[place - 1]
                # After a token seen in training, part of the probability belongs to the pairs.
                place, pair, before = place[before > 0], pair[before > 0], before[before > 0]
                factor = PAIR_WEIGHT / (1 - PAIR_WEIGHT) * divisor / before / np.where(rare, rare_mass, seen + 1)[place]
                held = stored_counts(bloom.value, pair)
                stored = held >= lowest
                full = single.copy()
                full[place] += math.log10(1 - PAIR_WEIGHT)
                full[place[stored]] += np.log10(1 + held[stored] * factor[stored])
                # The rest is asked for: an infinite factor marks a rare word.
                word, other = np.flatnonzero(rare), np.flatnonzero(~stored)
                owner = np.searchsorted(ends, np.concatenate((word, place[other])), "right")
                order = np.argsort(owner, kind="stable")
                cuts = np.searchsorted(owner[order], np.arange(1, len(ends)))
                asked = np.concatenate((found[word], pair[other])).view(np.int64)[order]
                factors = np.concatenate((np.full(len(word), np.inf), factor[other])).astype(np.float32)[order]
                sums = {name: np.add.reduceat(values, first) for name, values in (("n_known", (~rare).astype(np.int64)), ("base_score", single), ("score", full))}
                parts.append(pd.DataFrame({"n_tokens": np.diff(ends, prepend=0), **sums, "asked": np.split(asked, cuts), "factors": np.split(factors, cuts)}))
            yield pd.concat(parts) if parts else pd.DataFrame(columns=["n_tokens", "n_known", "base_score", "score", "asked", "factors"])

    own = [key, "n_tokens", "n_known", "base_score", "score"]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key), F.coalesce(learn, F.lit(False)).alias("learned"), scored(encoded(F.col(text))).alias("s"))
    # One question without a factor carries what is known of the row itself.
    itself = F.array(F.struct(F.col("row").alias("asked"), F.lit(None).cast("float").alias("factors")))
    asked = rows.select("row", "learned", key, "s.*").select("row", "learned", *own, F.explode(F.concat(itself, F.arrays_zip("asked", "factors"))).alias("q"))
    # Questions of training texts have a positive factor. As every occurrence asks, these also give the count.
    sign = F.when(F.col("learned"), F.col("q.factors")).otherwise(-F.col("q.factors"))
    asked = asked.select("row", F.col("q.asked").alias("h"), sign.alias("x"), *[F.when(F.col("q.factors").isNull(), F.col(name)).alias(name) for name in own])
    answered = asked.withColumn("c", F.count_if(F.col("x") > 0).over(Window.partitionBy("h")))
    size = F.abs("x")
    word = F.when(size == math.inf, F.log10(F.col("c") + 1))
    # Rounded down to a power of two, like the counts in the filter.
    pair = F.log10(1 + size * F.expr("shiftleft(1L, length(bin(c)) - 1)"))
    more = F.when(size.isNull() | (F.col("c") == 0), 0.0)
    return (
        answered.groupBy("row")
        .agg(
            F.max(key).alias(key),
            F.max("n_tokens").alias("n_tokens"),
            F.sum(F.coalesce("n_known", ((size == math.inf) & (F.col("c") > 0)).cast("long"))).alias("n_known"),
            F.sum(F.coalesce("base_score", more, word, F.lit(0.0))).alias("base_score"),
            F.sum(F.coalesce("score", more, word, pair)).alias("score"),
        )
        .select(key, "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document under a model of six sevenths of them."""
    docs, aside = read_table(spark, folder, "documents"), held_out(F.col("doc_id"), 7, 2)
    return score_texts(docs, ~aside).withColumn("held_out", aside)
