"""Near-duplicate documents: SimHash fingerprints linked by covering locality-sensitive hashing.

Fingerprints that differ in at most `radius` bits are linked, and linked documents
form a group. The masks of `covering_masks` are built so that any such pair agrees
on all bits of at least one mask; no link can be missed, unlike with random masks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldforce.llm.text import ROW, SPACED, encoded, read_table, with_row_number, words

SHINGLE_WORDS = 3
RADIUS = 3
#: Fingerprints that are compared in one bucket; larger buckets are split.
BUCKET = 4096


def simhash(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the shingles of a text as a signed integer; 0 without words.

    A bit is set if over half of the shingle hashes (XXH64, seed 42) have it. A text
    of fewer than `size` words is one shingle.
    """
    found = words(text, SPACED)
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found])
    starts = np.concatenate(([0], ends[:-1]))
    size = min(size, len(found))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], 42) for a, b in zip(starts[: len(found) - size + 1].tolist(), (ends[size - 1 :] - 1).tolist(), strict=True)]
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = np.array(hashes[i : i + (1 << 14)], np.uint64)
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes)).view(np.int64)[0])


def fingerprint(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column; a null text counts as empty."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, size) for t in texts], dtype=np.int64)

    return hashed(encoded(text))


def covering_masks(radius: int, free: int = -1) -> np.ndarray:
    """2**(radius+1)-1 masks over the free bits: for any `radius` of these, one mask holds none of them.

    Each free bit gets a non-zero vector of radius+1 binary digits and each mask another
    such vector; the mask holds the bits whose vector has an odd product with its own.
    The vectors of `radius` bits leave at least one mask vector orthogonal to all.
    """
    vectors = np.arange(1, 2 ** (radius + 1))
    bits = np.flatnonzero(np.unpackbits(np.array([free], np.int64).view(np.uint8)))
    odd = np.zeros((len(vectors), 64), bool)
    odd[:, bits] = np.bitwise_count(vectors[:, None] & vectors[np.arange(len(bits)) % len(vectors)]) % 2 == 1
    return np.packbits(odd, axis=1).view(np.int64).ravel()


def finer_masks(radius: int, mask: int) -> np.ndarray:
    """Masks that split the fingerprints agreeing on a mask: any pair of them within the radius agrees on one of these too."""
    return mask | covering_masks(radius, ~mask)


def distance(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    """Number of differing bits. Counted unsigned, as NumPy counts those of a negative number's absolute value."""
    return np.bitwise_count(np.asarray(a ^ b).view(np.uint64))


def spanning_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links (member, root) that join the fingerprints just as all pairs within the radius would.

    Each group is grown from one member; what it has reached is not compared again,
    so a dense group of m costs about m comparisons of whole arrays with ever less left.
    """
    links = []
    while len(prints) > 1:
        root, prints = prints[0], prints[1:]
        reached = [root]
        while reached and len(prints):
            near = distance(prints, reached.pop()) <= radius
            if near.any():
                links += [(int(p), int(root)) for p in prints[near]]
                reached += list(prints[near])
                prints = prints[~near]
    return links


def links(prints: DataFrame, radius: int = RADIUS, bucket: int = BUCKET) -> DataFrame:
    """(a, b): links between distinct fingerprints `f` that connect all pairs within the radius.

    Fingerprints meet in a bucket where they agree on a mask. Buckets of one are left
    out; those of more than `bucket` are split by finer masks before they are gathered,
    which loses no pair. At radius 3 those leave 16 bits open, so no part holds more
    than 65,536 fingerprints however many there are.
    """

    def keyed(masks: Column, first: Column) -> Column:
        return F.transform(masks, lambda mask, i: F.struct((first + i).alias("m"), F.col("f").bitwiseAND(mask).alias("k")))

    masks = covering_masks(radius)
    finer = [F.array(*[F.lit(int(m)) for m in finer_masks(radius, int(mask))]) for mask in masks]
    placed = prints.select("f", F.inline(keyed(F.array(*[F.lit(int(m)) for m in masks]), F.lit(0))))
    shared = placed.groupBy("m", "k").agg(F.count("*").alias("size")).filter("size > 1")
    split = F.when(F.col("size") <= bucket, F.array(F.struct("m", "k"))).otherwise(keyed(F.array(*finer)[F.col("m")], (F.col("m") + 1) * len(masks)))
    placed = placed.join(shared, ["m", "k"]).select("f", F.inline(split)).repartition("m", "k").sortWithinPartitions("m", "k")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.empty((0, 3), np.int64)

        def found(rows: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
            sizes = np.diff(np.append(starts, len(rows)))
            two = starts[sizes == 2]
            a, b = rows[two, 2], rows[two + 1, 2]
            near = distance(a, b) <= radius
            more = [link for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True) for link in spanning_links(rows[start : start + size, 2], radius)]
            others = np.array(more, np.int64).reshape(-1, 2)
            return pd.DataFrame({"a": np.concatenate((a[near], others[:, 0])), "b": np.concatenate((b[near], others[:, 1]))})

        for batch in batches:
            rows = np.concatenate((held, batch[["m", "k", "f"]].to_numpy(np.int64)))
            starts = np.concatenate(([0], np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1))
            held = rows[starts[-1] :]
            if len(starts) > 1:
                yield found(rows[: starts[-1]], starts[:-1])
        if len(held):
            yield found(held, np.zeros(1, np.int64))

    return placed.mapInPandas(compare, "a long, b long").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """(a, b): for every node of the links but the smallest of its component, that smallest node.

    Alternates two steps until nothing changes: each node ties its larger neighbours,
    then its smaller ones, to the smallest node that it knows. Both keep components
    whole and never hold more links than before.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b")
    edges, state = edges.distinct().checkpoint(), None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            return edges
        state = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = smaller.union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per document: its key, its fingerprint as 16 hex digits and component_id.

    component_id is the smallest key of all documents reachable over links, itself
    included; null keys do not count for it. Texts without words have fingerprint 0
    and link like any other. An empty table gives an empty result.
    """
    prints = docs.select(F.col(key).alias("key"), fingerprint(F.col(text), size).alias("f")).checkpoint()
    firsts = prints.groupBy("f").agg(F.min("key").alias("first"))
    roots = connected(links(firsts.select("f"), radius)).select(F.col("a").alias("f"), F.col("b").alias("root"))
    rooted = firsts.join(roots, "f", "left").withColumn("root", F.coalesce("root", "f"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "root").select("f", "component_id")
    return prints.join(groups, "f").select(F.col("key").alias(key), F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, at most three differing bits."""
    return near_duplicates(read_table(spark, folder, "documents"))


def one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group, that with the smallest id, all columns unchanged.

    Of rows that repeat the smallest id one stays. A row without an id stays only if its
    whole group has none.
    """
    numbered = with_row_number(docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    groups = near_duplicates(numbered.select("text", order.alias("place")), key="place")
    later = groups.filter(F.col("place")[ROW] != F.col("component_id")[ROW]).select(F.col("place")[ROW].alias(ROW))
    return numbered.join(later, ROW, "left_anti").select(*docs.columns)
