"""Phrases whose words stand together more often than chance, per language.

Words are counted first: no phrase is more frequent than its rarest word. Every place where
two frequent words meet then gives one window, the run of frequent words from there on, cut
off at a phrase's greatest length. Windows are dealt by their first two words into groups
that fit a memory budget; each group's windows, in order, are the leaves of a subtree of
suffixes, and a phrase's count is the total of the leaves below it. A pair with more
occurrences than a group should hold is dealt by its whole windows, and the totals of its
parts are added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldforce.llm.text import WordHasher, byte_table, chunks, encoded, mix, read_table, shared_folder

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
#: Phrase starts that one subtree is built from.
GROUP_STARTS = 200_000
#: A pair is counted ahead in the stretches of text where it makes up one in so many words.
PAIR_SHARE = 20_000
#: Windows are shuffled in so many turns, each for its own first pairs, so that only a part of them is on disk at once.
TURNS = 2
UNKNOWN = "und"

_BREAKS = b".,;:!?\n\v\f\r"
_WORDS = byte_table(b" \t" + _BREAKS)
_IS_BREAK = np.isin(np.arange(256), list(_BREAKS))
_NEXT = np.uint64(0x9E3779B97F4A7C15)
_TEXT_BYTES = 2 << 20
_SALTS = 32


def extended(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word."""
    return mix(phrase * _NEXT + word)


def tokenised(hasher: WordHasher, lang: str, joined: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of the words, which differ between languages; whether the next word is in the same piece)."""
    hashes, starts = hasher.located(joined)
    piece = np.searchsorted(np.flatnonzero(_IS_BREAK[np.frombuffer(joined, np.uint8)]), starts)
    return hashes ^ np.uint64(xxhash.xxh64_intdigest(lang)), np.append(piece[1:] == piece[:-1], False)[: len(hashes)]


def _by_language(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, bytes]]:
    """The texts of a language joined by line breaks, some megabytes at a time."""
    for batch in batches:
        for lang, texts in batch.groupby("lang").t:
            texts = list(texts)
            for start, end in chunks(texts, _TEXT_BYTES):
                yield lang, b"\n".join(texts[start:end])


def word_counts(texts: DataFrame) -> DataFrame:
    """(lang, h, words, word, c): counts of words, and per language all words as h = 0, words = 0.

    Pairs (words = 2) are counted only where they are common. What a pair lacks is less than
    one in PAIR_SHARE words, so the counts tell which pairs are too frequent for one group.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher(_WORDS)
        for lang, joined in _by_language(batches):
            hashes, together = tokenised(hasher, lang, joined)
            found, at, counts = np.unique(hashes, return_index=True, return_counts=True)
            names = joined.translate(_WORDS).split() if len(at) else []
            yield pd.DataFrame({"lang": lang, "h": found.view(np.int64), "words": 1, "word": [names[i] for i in at], "c": counts})
            first = np.flatnonzero(together)
            found, counts = np.unique(extended(hashes[first], hashes[first + 1]), return_counts=True)
            common = counts * PAIR_SHARE >= len(hashes)
            yield pd.DataFrame({"lang": lang, "h": found[common].view(np.int64), "words": 2, "word": b"", "c": counts[common]})
            yield pd.DataFrame({"lang": [lang], "h": 0, "words": 0, "word": b"", "c": len(hashes)})

    counted = texts.mapInPandas(count, "lang string, h long, words int, word binary, c long")
    return counted.groupBy("lang", "h", "words", "word").agg(F.sum("c").alias("c"))


def numbered(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The place of each word in a sorted vocabulary, from 1; 0 for words outside it."""
    if not len(vocabulary):
        return np.zeros(len(hashes), np.uint64)
    at = np.searchsorted(vocabulary, hashes)
    return np.where(vocabulary.take(at, mode="clip") == hashes, at + 1, 0).astype(np.uint64)


def windows(hashes: np.ndarray, together: np.ndarray, vocabulary: np.ndarray, max_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(places where two words of the vocabulary meet, numbers of the up to `max_words` words from there on, then zeros)."""
    words = numbered(vocabulary, hashes)
    goes_on = np.zeros(len(words) + max_words, bool)
    first = np.flatnonzero(together)
    goes_on[first] = (words[first] > 0) & (words[first + 1] > 0)
    starts = np.flatnonzero(goes_on)
    runs = np.zeros((len(starts), max_words), np.uint64)
    runs[:, 0], open_ = words[starts], np.arange(len(starts))
    for step in range(1, max_words):
        open_ = open_[goes_on[starts[open_] + step - 1]]
        runs[open_, step] = words[starts[open_] + step]
    return starts, runs


def layout(vocabulary: np.ndarray, max_words: int) -> tuple[int, list[range]]:
    """(bits of a word's number, the words of a run that share each 64-bit column)."""
    bits = max(len(vocabulary).bit_length(), 1)
    return bits, [range(i, min(i + 64 // bits, max_words)) for i in range(0, max_words, 64 // bits)]


def packed(runs: np.ndarray, vocabulary: np.ndarray) -> list[np.ndarray]:
    """Runs in as few columns as hold them, which sort like the runs."""
    bits, columns = layout(vocabulary, runs.shape[1])
    return [np.bitwise_or.reduce([runs[:, i] << np.uint64(bits * (words[-1] - i)) for i in words]) for words in columns]


def unpacked(columns: list[np.ndarray], vocabulary: np.ndarray, max_words: int) -> np.ndarray:
    bits, places = layout(vocabulary, max_words)
    mask = np.uint64((1 << bits) - 1)
    return np.stack([column >> np.uint64(bits * (words[-1] - i)) & mask for column, words in zip(columns, places, strict=True) for i in words], axis=1)


def subtree_counts(tree: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word numbers, totals) of the phrases that begin the sorted runs at least `least` times in all, for 2 words, 3 and so on."""
    new = np.ones(len(tree), bool)
    new[1:] = tree[1:, 0] != tree[:-1, 0]
    for words in range(2, tree.shape[1] + 1):
        new[1:] |= tree[1:, words - 1] != tree[:-1, words - 1]
        nodes = np.flatnonzero(new)
        totals = np.add.reduceat(counts, nodes)
        kept = (totals >= least) & (tree[nodes, words - 1] > 0)
        yield tree[nodes[kept], :words].astype(np.int64), totals[kept]


def _described(numbers: np.ndarray, totals: np.ndarray, vocabulary: np.ndarray, names: pa.Table) -> pd.DataFrame:
    """Phrases of one length with their hash h; `firsts` and `rests` are those of the parts before and after each cut."""
    words = numbers.shape[1]
    hashes = vocabulary[numbers - 1]

    def part(start: int, end: int) -> np.ndarray:
        h = hashes[:, start]
        for i in range(start + 1, end):
            h = extended(h, hashes[:, i])
        return h.view(np.int64)

    cuts = range(1, words)
    firsts, rests = (np.stack([part(*ends) for ends in side], axis=1) for side in ([(0, k) for k in cuts], [(k, words) for k in cuts]))
    texts = [names["word"].take(pa.array(column - 1)).to_pylist() for column in numbers.T]
    return pd.DataFrame(
        {
            "lang": names["lang"].take(pa.array(numbers[:, 0] - 1)).to_pylist(),
            "phrase": [b" ".join(phrase).decode() for phrase in zip(*texts, strict=True)],
            "words": words,
            "h": part(0, words),
            "a": totals,
            "firsts": list(firsts),
            "rests": list(rests),
        }
    )


def phrase_windows(texts: DataFrame, vocabulary: Broadcast, groups: int, max_words: int, turn: int = 0, turns: int = 1) -> DataFrame:
    """(part, w0, w1, ..., c): the windows of one turn by group; parts below 0 hold only some windows of their pairs."""
    names = [f"w{i}" for i in range(len(layout(vocabulary.value[0], max_words)[1]))]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, (frequent, _, hot) = WordHasher(_WORDS), vocabulary.value
        for lang, joined in _by_language(batches):
            hashes, together = tokenised(hasher, lang, joined)
            starts, runs = windows(hashes, together, frequent, max_words)
            pair = extended(hashes[starts], hashes[starts + 1])
            now = (pair >> np.uint64(32)) % np.uint64(turns) == turn
            columns, pair = packed(runs[now], frequent), pair[now]
            split, whole = np.isin(pair, hot), pair
            for column in columns:
                whole = extended(whole, column)
            part = (np.where(split, whole, pair) % np.uint64(groups)).astype(np.int64)
            part = np.where(split, -1 - part, part)
            # In order, as neighbours that begin alike take less room in a shuffle.
            order = np.lexsort([*columns[::-1], part])
            part, columns = part[order], [column[order] for column in columns]
            new = np.ones(len(order), bool)
            new[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
            at = np.flatnonzero(new)
            found = {name: column[at].view(np.int64) for name, column in zip(names, columns, strict=True)}
            yield pd.DataFrame({"part": part[at], **found, "c": np.diff(at, append=len(order))})

    return texts.mapInPandas(cut, f"part long, {', '.join(f'{name} long' for name in names)}, c long")


def frequent_words(short: DataFrame, groups: int, starts: int) -> Broadcast:
    """For all workers: sorted hashes of the frequent words, their texts and languages, and the pairs too frequent for one group."""
    names = short.filter("words = 1").select("h", "lang", "word").toArrow()
    hashes = names["h"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    # Fewer pairs than a turn has groups can be that frequent.
    hot = short.filter((F.col("words") == 2) & (F.col("c") * groups > 2 * starts)).select("h").toArrow()["h"].to_numpy().view(np.uint64)
    return short.sparkSession.sparkContext.broadcast((hashes[order], names.select(["lang", "word"]).take(pa.array(order)).combine_chunks(), hot))


def _phrase_counts(texts: DataFrame, vocabulary: Broadcast, groups: int, min_count: int, max_words: int, turn: int) -> DataFrame:
    """(lang, phrase, words, h, a, firsts, rests): one turn's phrases of two words or more that occur `min_count` times."""

    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        hashes, names, _ = vocabulary.value
        least = 1 if rows.part.iloc[0] < 0 else min_count
        columns = [rows[name].to_numpy().view(np.uint64) for name in rows.columns[1:-1]]
        order = np.lexsort(columns[::-1])
        runs = unpacked([column[order] for column in columns], hashes, max_words)
        found = [_described(numbers, totals, hashes, names) for numbers, totals in subtree_counts(runs, rows.c.to_numpy()[order], least) if len(totals)]
        return pd.concat(found) if found else pd.DataFrame()

    dealt = phrase_windows(texts, vocabulary, groups, max_words, turn, TURNS).groupBy("part")
    counted = dealt.applyInPandas(grow, "lang string, phrase string, words int, h long, a long, firsts array<long>, rests array<long>")
    merged = counted.groupBy("lang", "phrase", "words", "h").agg(F.sum("a").alias("a"), F.first("firsts").alias("firsts"), F.first("rests").alias("rests"))
    return merged.filter(F.col("a") >= min_count)


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP, group_starts: int = GROUP_STARTS) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's `top` phrases.

    Phrases are 2 to `max_words` words within a piece of text between the marks .,;:!? and
    line breaks, A-Z in lower case. One that occurs a >= `min_count` times is scored by its
    weakest cut: 1000 * a * n / (l * r), rounded down, for n words in all and l and r
    occurrences of the parts. Phrases inside a longer one that is as frequent are left out.
    Equal scores go by count, then phrase. Rows without a language form the language `und`;
    null texts have no words. Repeated rows count each.
    """
    spark, folder = docs.sparkSession, shared_folder(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(lang, F.lit(UNKNOWN)).alias("lang"), encoded(F.col(text)).alias("t"))
    word_counts(texts).filter((F.col("c") >= min_count) | (F.col("words") == 0)).write.parquet(f"{folder}/short")
    short = spark.read.parquet(f"{folder}/short")
    starts = short.filter("words = 1").agg(F.coalesce(F.sum("c"), F.lit(0))).first()[0] // TURNS
    groups = max(-(-starts // group_starts), 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    vocabulary = frequent_words(short, groups, starts)
    for turn in range(TURNS):
        _phrase_counts(texts, vocabulary, groups, min_count, max_words, turn).write.mode("append").parquet(f"{folder}/long")
    phrases = spark.read.parquet(f"{folder}/long")

    counts = short.filter("words = 1").select("h", "c").union(phrases.select("h", F.col("a").alias("c")))
    cuts = phrases.select("lang", "phrase", "h", "a", F.posexplode(F.arrays_zip("firsts", "rests")).alias("k", "cut"))
    totals = short.filter("words = 0").select("lang", F.col("c").alias("n"))
    scored = (
        cuts.join(counts.select(F.col("h").alias("first"), F.col("c").alias("l")), F.col("cut.firsts") == F.col("first"))
        .join(counts.select(F.col("h").alias("rest"), F.col("c").alias("r")), F.col("cut.rests") == F.col("rest"))
        .join(totals, "lang")
        # Decimals, as these products can pass 64 bits.
        .withColumn("score", F.expr("(cast(1000 as decimal(38)) * a * n) div (cast(l as decimal(38)) * r)"))
        .groupBy("lang", "phrase", "h", "a", "n")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    # Any longer phrase as frequent has one of a single word more that is as frequent too.
    longer = phrases.filter("words > 2").select("a", F.explode(F.array(F.element_at("firsts", -1), F.element_at("rests", 1))).alias("h"))
    scored = scored.join(longer.groupBy("h").agg(F.max("a").alias("longer")), "h", "left").filter(F.coalesce(F.col("longer") < F.col("a"), F.lit(True)))

    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    # First the best of every part of a language, so that the last ranking meets few rows.
    part = Window.partitionBy("lang", F.pmod("h", F.lit(_SALTS))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language among the documents."""
    return collocations(read_table(spark, folder, "documents"))
