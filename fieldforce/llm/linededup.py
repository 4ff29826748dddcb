"""Lines that many documents share, kept in one document only; Spark's own functions throughout.

Line hashes live in levelled sorted runs. Documents come in batches of falling keys.
Each batch is merge-anti-joined with the runs, so that a line belongs to the largest
key that holds it, and adds what is left as a run of its own. Full levels are compacted.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldforce.llm.text import delete_folder, read_table, shared_folder

#: Shorter lines, by characters, are never dropped.
MIN_CHARS = 40
#: Documents that must share a line before it is dropped from all but one.
MIN_DOCUMENTS = 5
BATCHES = 4
#: Runs that a level takes before they are merged into one run of the next.
FANOUT = 3

_HASH = ["h", "g"]
_BLANKS = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class LineRuns:
    """Rows with unique line hashes `h` and `g`, in runs sorted by hash below a shared folder.

    n batches leave about log n runs, so that a new batch reads few files and every row
    is rewritten about log n times.
    """

    def __init__(self, spark: SparkSession, fanout: int = FANOUT) -> None:
        self.spark, self.fanout = spark, fanout
        self.levels: list[list[str]] = [[]]

    def rows(self) -> DataFrame:
        """The rows of all runs."""
        return self.spark.read.parquet(*[run for level in self.levels for run in level])

    def add(self, batch: DataFrame) -> None:
        """Add the rows of a batch whose hashes no run has; a batch holds each hash once."""
        if any(self.levels):
            batch = batch.join(self.rows().select(*_HASH).hint("merge"), _HASH, "left_anti")
        self._store(batch, 0)
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fanout:
                self.levels[level] = []
                self._store(self.spark.read.parquet(*runs), level + 1)
                for run in runs:
                    delete_folder(self.spark, run)

    def _store(self, rows: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        path = shared_folder(self.spark, f"lines-{level}")
        rows.repartition(*_HASH).sortWithinPartitions(*_HASH).write.parquet(path)
        self.levels[level].append(path)


def line_key(line: Column) -> Column:
    """What equal lines have in common: no blanks at the ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_BLANKS)), _UPPER, _UPPER.lower())


def _split(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hashes(key: Column) -> list[Column]:
    # Two seeds, as 64 bits alone are too few for the lines of a large corpus.
    return [F.xxhash64(key).alias("h"), F.xxhash64(F.lit(1), key).alias("g")]


def _order(key: str) -> Column:
    return F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))


def line_keepers(docs: DataFrame, text: str, key: str, min_chars: int, min_documents: int, batches: int) -> DataFrame:
    """(h, g, keeper): hashes of the lines in at least `min_documents` rows, with the largest key that holds each."""
    spark, runs = docs.sparkSession, LineRuns(docs.sparkSession)
    cuts = docs.agg(F.percentile_approx(_order(key), [i / batches for i in range(1, batches)] or [1.0])).first()[0] or []
    bounds = [-(1 << 63), *sorted(set(cuts)), (1 << 63) - 1]
    # An octet is cheaper to count than a character, and a text never has fewer.
    long = F.filter(_split(F.col(text)), lambda line: F.octet_length(line) >= min_chars)
    lines = docs.select(_order(key).alias("keeper"), F.explode(F.array_distinct(F.transform(long, line_key))).alias("line"))
    held = lines.filter(F.char_length("line") >= min_chars).select("keeper", *_hashes(F.col("line")))
    # One column per batch: the largest key in it that holds the line.
    parts = [F.max(F.when((F.col("keeper") >= low) & ((F.col("keeper") < high) | (i == len(bounds) - 2)), F.col("keeper"))).alias(f"part{i}") for i, (low, high) in enumerate(pairwise(bounds))]
    folder = shared_folder(spark, "lines-shared")
    held.groupBy(*_HASH).agg(F.count("*").alias("n"), *parts).filter(F.col("n") >= min_documents).drop("n").write.parquet(folder)
    shared = spark.read.parquet(folder)
    for part in reversed(range(len(parts))):
        runs.add(shared.select(*_HASH, F.col(f"part{part}").alias("keeper")).filter("keeper is not null"))
    delete_folder(spark, folder)
    return runs.rows()


def with_kept_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """Add `_lines`, a struct of `kept` (the text without repeated lines), `n_lines` and `n_dropped`.

    Lines that are equal but for blanks at their ends and the case of A-Z are the same. One
    of at least `min_chars` characters in at least `min_documents` rows stays only in the
    row with the largest integer key, there as often as it occurs. A null or empty text is
    one empty line. A null key is smaller than all others. Rows that share a key count as
    documents of their own, and all of them keep the lines which that key holds.
    """
    keepers = line_keepers(docs, text, key, min_chars, min_documents, batches)
    # Rows with the same key and text lose the same lines, so these two tell rows apart well enough.
    same = [_order(key).alias("_key"), F.xxhash64(text).alias("_text")]
    lines = docs.select(*same, F.posexplode(_split(F.col(text))).alias("at", "line")).filter(F.octet_length("line") >= min_chars)
    found = lines.select("_key", "_text", "at", *_hashes(line_key(F.col("line")))).join(keepers, _HASH).filter(F.col("_key") != F.col("keeper"))
    dropped = found.groupBy("_key", "_text").agg(F.array_sort(F.collect_set("at")).alias("_dropped"))

    joined = docs.withColumns({"_key": same[0], "_text": same[1]}).join(dropped, ["_key", "_text"], "left")
    # Columns of their own, so that no step of the transform below splits the text again.
    joined = joined.withColumn("_every", _split(F.col(text))).withColumn("_ends", F.concat(F.array(F.lit(-1)), F.col("_dropped"), F.array(F.size("_every"))))
    every, ends = F.col("_every"), F.col("_ends")
    between = F.transform(ends, lambda end, i: F.when(i == 0, F.array().cast("array<string>")).otherwise(F.slice(every, ends[i - 1] + 2, end - ends[i - 1] - 1)))
    kept = F.when(F.col("_dropped").isNull(), F.coalesce(F.col(text), F.lit(""))).otherwise(F.array_join(F.flatten(between), "\n"))
    counts = F.size(every).cast("long").alias("n_lines"), F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped")
    return joined.withColumn("_lines", F.struct(kept.alias("kept"), *counts)).drop("_key", "_text", "_dropped", "_every", "_ends")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, those dropped as repeats, and the SHA-256 of the lines that stay."""
    docs = with_kept_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "_lines.n_lines", "_lines.n_dropped", F.sha2(F.col("_lines.kept").cast("binary"), 256).alias("kept_sha256"))
