"""A training mix in which every source has its target share of the words.

The words of a source form one sequence, cut into blocks of fixed length. Each
output shard draws how many of its slots every source fills; the slots of a source
walk through a pseudorandom permutation of its blocks, so a block comes again only
after all others of its source. A join on block numbers gives the documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldforce.llm.text import ROW, SPACED, encoded, read_table, with_row_number, words

BLOCK_WORDS = 64
SHARDS = 64
#: Weights that the sources get in order of their names, over and over.
WEIGHTS = (1, 2, 3)
#: How many times over the mix may take the words of a source.
MAX_REPEATS = 3
#: Sources are named data sets; their totals are handled on the driver up to this number.
MAX_SOURCES = 100_000
#: Parts of a source whose word positions are added up side by side: so many, and one more for every PART_ROWS documents.
PARTS = 64
PART_ROWS = 100_000


def share_out(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> list[float]:
    """Targets that add up to all sizes, by weight, but at most `repeats` times a source's size.

    What a full source can't take goes to the others by weight until none is above.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weight[i] for i in open_)
        full = {i for i in open_ if unit * weight[i] > repeats * sizes[i]}
        for i in full or open_:
            targets[i] = float(repeats * sizes[i]) if full else unit * weight[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def draw_slots(targets: list[float], sizes: list[int], block: int, shards: int, repeats: int, seed: int) -> np.ndarray:
    """Slots per shard and source: whole slots that a source is owed by now, the rest as a multinomial draw.

    A source never gets more slots than `repeats` passes over its blocks have.
    """
    blocks = np.array([-(-size // block) for size in sizes])
    wanted = np.array([t * b / s if s else 0.0 for t, b, s in zip(targets, blocks, sizes, strict=True)])
    random, counts, given = np.random.default_rng(seed), [], np.zeros(len(sizes))
    for shard in range(1, shards + 1):
        owed = np.maximum(wanted * shard / shards - given, 0)
        sure = np.floor(owed)
        rest = owed - sure
        free = max(0, round(wanted.sum() * shard / shards - given.sum() - sure.sum()))
        counts.append(sure + (random.multinomial(free, rest / rest.sum()) if rest.sum() else 0))
        given += counts[-1]
    counts = np.array(counts, np.int64).reshape(shards, len(sizes))
    before = np.cumsum(counts, axis=0) - counts
    return np.clip(repeats * blocks - before, 0, counts)


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of 0..size-1, chosen by key, puts each index.

    A four-round Feistel network permutes the next power of four; what falls outside
    the size is sent through again.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    value, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        h, m, v = half[todo], low[todo], value[todo]
        a, b = v >> h, v & m
        for turn in range(4):
            x = (b + key[todo].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn + 1)) * np.uint64(0xD6E8FEB86659FD93)
            a, b = b, a ^ ((x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32) & m)
        value[todo] = (a << h) | b
        todo = todo[value[todo] >= size[todo].astype(np.uint64)]
    return value.astype(np.int64)


def word_counts(docs: DataFrame, text: str, source: str, key: str, order: str) -> DataFrame:
    """(row, order, key, source, size): the words of every document.

    `order` hashes a document's id and text, so it doesn't depend on how the input is split.
    `row` tells apart rows that are equal in both.
    """

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([len(words(t, SPACED)) for t in texts], dtype=np.int64)

    return docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.xxhash64(order, text).alias("order"),
        F.col(key).alias("key"),
        F.col(source).cast("string").alias("source"),
        counted(encoded(F.col(text))).alias("size"),
    ).checkpoint()


def source_plan(sizes: DataFrame) -> pd.DataFrame:
    """(source, source_size, parts, target), sources by code point with null last."""
    parts = F.lit(PARTS) + F.floor(F.count("*") / PART_ROWS)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), parts.alias("parts")).limit(MAX_SOURCES + 1).toPandas()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them under fewer names")
    rows = sorted(zip(totals.source, totals.source_size, totals.parts, strict=True), key=lambda r: (r[0] is None, r[0] or ""))
    plan = pd.DataFrame(rows, columns=["source", "source_size", "parts"])
    plan["target"] = share_out([int(n) for n in plan.source_size])
    return plan


def mixed_blocks(spark: SparkSession, sizes: DataFrame, plan: pd.DataFrame, block: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """What fills the mix: (shard, slot, slot_word, row, first_word, n_words), one row per piece of a document.

    Takes (row, order, size, s, parts) per document, where s is the place of its source in the plan.
    The pieces of a slot in order of `slot_word` make up one block; `slot_word` counts
    from 0 in the block and `first_word` from 0 in the document.
    """
    totals = [int(n) for n in plan.source_size]
    counts = draw_slots(list(plan.target), totals, block, shards, MAX_REPEATS, seed)
    before, cells = np.cumsum(counts, axis=0) - counts, np.cumsum(counts)
    blocks = np.array([-(-n // block) for n in totals], np.int64)
    drawn = spark.sparkContext.broadcast((before.ravel(), np.concatenate(([0], cells)), blocks))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, cells, blocks = drawn.value
        for batch in batches:
            slot = batch.id.to_numpy()
            cell = np.searchsorted(cells, slot, "right") - 1
            source = cell % len(blocks)
            turn, index = np.divmod(before[cell] + slot - cells[cell], blocks[source])
            yield pd.DataFrame({"shard": cell // len(blocks), "slot": slot, "s": source, "block": permuted(index, blocks[source], source + seed)})

    slots = spark.range(int(cells[-1]) if len(cells) else 0).mapInPandas(place, "shard long, slot long, s long, block long")
    # Word positions: within hashed parts of a source side by side, then the parts in a row.
    parts = sizes.filter("size > 0").select("row", "order", "size", "s", F.pmod("order", "parts").alias("part"))
    within = parts.withColumn("start", F.sum("size").over(Window.partitionBy("s", "part").orderBy("order", "row")) - F.col("size"))
    sums = parts.groupBy("s", "part").agg(F.sum("size").alias("n"))
    offsets = sums.select("s", "part", (F.sum("n").over(Window.partitionBy("s").orderBy("part")) - F.col("n")).alias("offset"))
    placed = within.join(offsets, ["s", "part"]).withColumn("start", F.col("start") + F.col("offset"))
    pieces = placed.select("*", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block))).alias("block"))
    first = F.greatest(F.lit(0), F.col("block") * block - F.col("start"))
    last = F.least(F.col("size"), (F.col("block") + 1) * block - F.col("start"))
    within_slot = F.col("start") + first - F.col("block") * block
    return slots.join(pieces, ["s", "block"]).select("shard", "slot", within_slot.alias("slot_word"), "row", first.alias("first_word"), (last - first).alias("n_words"))


def planned(docs: DataFrame, text: str, source: str, key: str, order: str) -> tuple[DataFrame, DataFrame]:
    """The documents as (row, key, size, source_size, target) and the pieces of them that fill the mix."""
    spark = docs.sparkSession
    sizes = word_counts(docs, text, source, key, order)
    plan = source_plan(sizes)
    targets = spark.createDataFrame(
        [(i, r.source, int(r.source_size), int(r.parts), float(r.target)) for i, r in enumerate(plan.itertuples())],
        "s long, name string, source_size long, parts long, target double",
    )
    known = sizes.join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("name")))
    return known, mixed_blocks(spark, known, plan)


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """One row per document: its key, size, source_size, target of its source and the words taken from it.

    Words are runs without white space, null texts have none. A document is taken at
    most MAX_REPEATS times over. Documents without a source form one source. The result
    doesn't depend on how the input is split; rows with equal keys and texts may swap theirs.
    """
    known, blocks = planned(docs, text, source, key, key)
    taken = blocks.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return known.join(taken, "row", "left").select(F.col("key").alias(key), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: words taken from each against the target of its source."""
    return mix_sources(read_table(spark, folder, "documents"))


_WORD = re.compile(rb"[^ \t\n\v\f\r]+")


def cut(text: bytes, first: np.ndarray, count: np.ndarray) -> list[str]:
    """The passages of `count` words from word `first` on, each as it stands in the text."""
    spans = np.array([word.span() for word in _WORD.finditer(text)], np.int64).reshape(-1, 2)
    return [text[a:b].decode("utf-8", "replace") for a, b in zip(spans[first, 0].tolist(), spans[first + count - 1, 1].tolist(), strict=True)]


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix itself: one row per drawn piece of a document, with the piece as its text.

    `shard`, `slot` and `slot_word` order the pieces; those of a slot make up one block.
    `first_word` is the place of the piece in its document and `taken` its number of
    words, so a source's `taken` add up to about its `target`. Beside them stand size,
    source_size and the other columns of the document, but for columns that have one of
    these names already. A passage drawn again is a row
    again. Rows that repeat an id, or have none, count as documents of their own.
    """
    numbered = with_row_number(docs)
    known, blocks = planned(numbered, "text", "source", ROW, "doc_id")
    # All pieces of a document meet its text once, so that a long text isn't copied for each.
    drawn = blocks.groupBy("row").agg(F.collect_list(F.struct("shard", "slot", "slot_word", "first_word", F.col("n_words").alias("taken"))).alias("_pieces"))
    takes = known.join(drawn, "row").select(F.col("key").alias(ROW), "size", "source_size", "target", "_pieces")

    @F.pandas_udf("array<string>")
    def passages(texts: pd.Series, first: pd.Series, count: pd.Series) -> pd.Series:
        return pd.Series([cut(*row) for row in zip(texts, first, count, strict=True)], dtype=object)

    added = ["shard", "slot", "slot_word", "first_word", "taken"]
    joined = numbered.drop("size", "source_size", "target", *added).join(takes, ROW)
    texts = joined.withColumn("_texts", passages(encoded(F.col("text")), F.col("_pieces.first_word"), F.col("_pieces.taken")))
    pieces = texts.withColumn("_piece", F.explode(F.arrays_zip("_pieces", "_texts"))).withColumn("text", F.col("_piece._texts"))
    return pieces.select("*", "_piece._pieces.*").drop(ROW, "_pieces", "_texts", "_piece")
