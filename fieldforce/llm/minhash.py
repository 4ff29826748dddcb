"""Document fingerprints by one-permutation MinHash, in Spark's own functions only.

Each five-word shingle is hashed once. The top bits of the hash choose one of BINS
bins, each bin keeps its smallest hash, and an empty bin takes over that of another
bin which a fixed pseudorandom series of steps leads to. A fingerprint holds the
lowest four bits of each bin as one hex digit, hashed with the bin's number first,
so that a hash which fills many bins doesn't agree with another in all at once.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldforce.llm.text import read_table

SHINGLE_WORDS = 5
BINS = 128
_BIN_BITS = BINS.bit_length() - 1
#: Chance that two different hashes agree in the bits that are kept.
_CHANCE = 1 / 16


def _bin(h: Column) -> Column:
    return F.shiftrightunsigned(h, 64 - _BIN_BITS).cast("int")


#: An empty bin b looks for a filled one at b ^ step, for each step in this order.
_STEPS = random.Random(5).sample(range(1, BINS), BINS - 1)


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of a text column: BINS hex digits.

    Words are runs without white space. A text of fewer than five words, or none, is
    one shingle; a null text counts as empty.
    """
    made = [f"_{name}_{step}" for step in ("words", "shingles", "least", "filled", "bins")]
    words, shingles, least, filled, bins = map(F.col, made)
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(" \t\n\x0b\f\r"))
    steps = [
        F.transform(F.split(trimmed, "[\t-\r ]+"), lambda w: F.xxhash64(w)),
        F.array_sort(
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - (SHINGLE_WORDS - 1))),
                lambda i: F.xxhash64(*[F.try_element_at(words, i + k) for k in range(SHINGLE_WORDS)]),
            )
        ),
        # Hashes of one bin stand together once sorted, the least of them first.
        F.filter(shingles, lambda h, i: (i == 0) | (_bin(h) != _bin(F.try_element_at(shingles, i)))),
        F.map_from_arrays(F.transform(least, _bin), least),
        F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.try_element_at(filled, b)),
    ]
    for column, step in zip(made, steps, strict=True):
        docs = docs.withColumn(column, step)

    def value(b: Column) -> Column:
        # Most bins are filled or find a filled one within a few steps.
        near = [bins[b.bitwiseXOR(F.lit(step))] for step in _STEPS[:4]]
        others = F.filter(F.array(*map(F.lit, _STEPS)), lambda step: bins[b.bitwiseXOR(step)].isNotNull())
        return F.coalesce(bins[b], *near, bins[b.bitwiseXOR(others[0])])

    digits = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.hex(F.xxhash64(value(b), b).bitwiseAND(15)))
    return docs.withColumn(name, F.array_join(digits, "")).drop(*made)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles of two fingerprints, from 0 to 1.

    Digits of different hashes agree by chance once in 16 times, which is taken off.
    """
    equal = F.aggregate(F.sequence(F.lit(1), F.lit(BINS)), F.lit(0), lambda n, i: n + (F.substring(a, i, 1) == F.substring(b, i, 1)).cast("int"))
    return F.greatest(F.lit(0.0), (equal / BINS - _CHANCE) / (1 - _CHANCE))


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add `next`, a struct of columns of the row with the next larger key; the last row gets the first one's.

    The keys are cut into ranges at their approximate quantiles. The first row of each
    range is also sent to the range before it, so every range can be read on its own.
    Null keys come first; rows that repeat a key follow one another.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    least, cuts = docs.agg(F.min(order), F.percentile_approx(order, [i / parts for i in range(parts)], 100 * parts)).first()
    bounds = F.array(*[F.lit(cut).cast("long") for cut in sorted({least or 0, *(cuts or [])})])
    docs = docs.withColumn("_order", order).withColumn("_range", F.size(F.filter(bounds, lambda cut: cut <= F.col("_order"))))
    before = F.when(F.col("_range") == 1, F.size(bounds)).otherwise(F.col("_range") - 1)
    own, copy = F.struct(F.col("_range").alias("part"), F.lit(False).alias("copy")), F.struct(before.alias("part"), F.lit(True).alias("copy"))
    first = F.element_at(bounds, F.col("_range")) == F.col("_order")
    sent = docs.withColumn("_sent", F.explode(F.when(first, F.array(own, copy)).otherwise(F.array(own))))
    window = Window.partitionBy("_sent.part").orderBy("_sent.copy", "_order", *columns)
    return sent.withColumn("next", F.lead(F.struct(*columns)).over(window)).filter("not _sent.copy").drop("_order", "_range", "_sent")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness.

    The edited copy ends in the start of the next document instead of its own last
    quarter. near_edited compares the two, near_next the document with the next one.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(with_fingerprint(docs, "text", "fingerprint"), "doc_id", ["fingerprint", "text"])
    n = F.char_length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next.text", F.lit(1), quarter))
    docs = docs.select("doc_id", n.cast("long").alias("n_chars"), "fingerprint", F.col("next.fingerprint").alias("next_fingerprint"), edited.alias("edited"))
    docs = with_fingerprint(docs, "edited", "edited_fingerprint")
    return docs.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
