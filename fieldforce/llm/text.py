"""Shared text helpers: word splitting on UTF-8 bytes, vectorised word hashes, folders for interim data.

Lower-casing touches A-Z only and words are told apart by ASCII bytes, so all of
it can run on encoded text: every byte of a character beyond ASCII is 0x80 or more.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldforce.session import ensure_checkpoint_dir

#: Bytes of text hashed at once; bounds the arrays that a Python worker holds.
CHUNK_BYTES = 1 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the corpus tables stored as `<name>.parquet` in a folder."""
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


#: Column that tells the rows of a table apart.
ROW = "_row_number"


def with_row_number(docs: DataFrame) -> DataFrame:
    """The table with its rows numbered, in a checkpoint.

    How files are packed into partitions depends on the cores at hand, so numbers made
    anew at each read could differ; these are stored beside their rows.
    """
    return docs.withColumn(ROW, F.monotonically_increasing_id()).checkpoint()


def encoded(text: Column) -> Column:
    """Text as UTF-8 bytes, empty for null: what the Python side of an operator receives."""
    return F.coalesce(text.cast("binary"), F.lit(b""))


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether a row belongs to the part kept from training, by the CRC-32 of its key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == part, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, text: str, label: str, key: str, max_rows: int) -> DataFrame:
    """(h, t, y): encoded texts and labels of at most `max_rows` labelled keys, those with the smallest hashes h.

    The keys are drawn from the labels alone, so only their texts are moved.
    """
    drawn = (
        labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull())
        .select(F.col(key).alias("k"), F.xxhash64(key).alias("h"), F.col(label).cast("double").alias("y"))
        .orderBy("h", "k", "y")
        .limit(max_rows)
    )
    texts = docs.select(F.col(key).alias("k"), encoded(F.col(text)).alias("t"))
    return texts.join(F.broadcast(drawn), "k").select("h", "t", "y")


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new path for interim data in the folder that driver and executors share."""
    return f"{ensure_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder made by `shared_folder`, wherever it is stored."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def byte_table(separators: bytes) -> bytes:
    table = bytearray(range(256))
    table[65:91] = range(97, 123)
    for byte in separators:
        table[byte] = 32
    return bytes(table)


#: Maps each byte to its lower-case form, or to a blank if no word holds it.
ALPHANUMERIC = byte_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
SPACED = byte_table(b" \t\n\v\f\r")


def words(text: bytes, table: bytes = ALPHANUMERIC) -> list[bytes]:
    """The lower-case words of a text: runs of letters and digits, or with SPACED all between white space."""
    return text.translate(table).split()


def chunks(texts: Sequence[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about `limit` bytes together; a longer text is a range of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class WordHasher:
    """Hashes every word of many texts with whole-array operations.

    A word's hash is a polynomial over its bytes modulo 2**64, taken from running
    powers of the whole buffer and shifted back to the word's start.
    """

    def __init__(self, table: bytes = ALPHANUMERIC) -> None:
        self.table = table
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        def powers(base: int) -> np.ndarray:
            out = np.full(n, base & _MASK, np.uint64)
            out[0] = 1
            return np.multiply.accumulate(out)

        if n > len(self.powers):
            self.powers, self.inverses = powers(_BASE), powers(pow(_BASE, -1, 1 << 64))

    def located(self, joined: bytes) -> tuple[np.ndarray, np.ndarray]:
        """(hash of each word in order, place of its first byte)."""
        joined = joined.translate(self.table)
        if not joined.strip():
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        data = np.frombuffer(joined, np.uint8)
        self._grow(len(data))
        inside = data != 32
        starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        values = _VALUES[data]
        values *= self.powers[: len(data)]
        values *= inside
        return mix(np.add.reduceat(values, starts) * self.inverses[starts]), starts

    def __call__(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(hash of each word in order, for each text the number of words up to its end)."""
        hashes, starts = self.located(b" ".join(texts))
        return hashes, np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
