"""Text quality scores from a sparse ensemble of rules over text statistics.

Shallow trees propose the rules: every path from a root to a node is a conjunction
of comparisons. Logistic regression with an L1 penalty keeps the few rules that
matter, and these become one Spark column expression, so scoring needs no model.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fieldforce.llm.text import encoded, held_out, labelled_sample, read_table

#: Labelled texts that the rules are learned from at most, taken in order of a hash of their keys.
TRAINING_ROWS = 30_000
THRESHOLD = 0.3

STATISTICS = [
    "words", "word_length", "longest_word", "distinct_words", "top_word", "upper", "digits", "symbols",
    "exclamations", "bars", "lines", "line_words", "repeated_lines", "repeated_pairs", "non_ascii", "full_stops",
]

_UPPER, _LOWER, _DIGITS = bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(48, 58))
_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"()-?")
_BEYOND_ASCII = bytes(range(128, 256))


def text_statistics(text: bytes) -> tuple[float, ...]:
    """The values of STATISTICS for one text; all 0 if it has no words."""
    words = text.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n, size = len(words), len(text)
    counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]

    def share(of: bytes) -> float:
        return 1 - len(text.translate(None, of)) / size

    upper, lower = share(_UPPER), share(_LOWER)
    return (
        float(n),
        sum(map(len, words)) / n,
        float(max(map(len, words))),
        len(counts) / n,
        max(counts.values()) / n,
        upper / (upper + lower) if upper + lower else 0.0,
        share(_DIGITS),
        share(_SYMBOLS),
        text.count(b"!") / n,
        text.count(b"|") / n,
        float(len(lines)),
        n / len(lines),
        1 - len(set(lines)) / len(lines),
        1 - len(set(zip(words, words[1:], strict=False))) / (n - 1) if n > 1 else 0.0,
        share(_BEYOND_ASCII),
        text.count(b".") / n,
    )


@F.pandas_udf(StructType([StructField(name, DoubleType()) for name in STATISTICS]))
def _statistics(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_statistics(text) for text in texts], columns=STATISTICS)


def statistics(text: Column) -> Column:
    """A struct of STATISTICS; a null text counts as empty."""
    return _statistics(encoded(text))


#: A conjunction of comparisons: (statistic, whether it must exceed the bound, bound).
Rule = tuple[tuple[str, bool, float], ...]


def tree_rules(description: str) -> set[Rule]:
    """Every path of the trees that a Spark forest's `toDebugString` prints, shortened to its tightest bounds."""
    rules, path = set(), []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [step for step in path if step[0] < depth] + [(depth, STATISTICS[int(found[2])], found[3] == ">", float(found[4]))]
            bounds: dict[tuple[str, bool], float] = {}
            for _, name, above, bound in path:
                bounds[name, above] = (max if above else min)(bound, bounds.get((name, above), bound))
            rules.add(tuple(sorted((name, above, bound) for (name, above), bound in bounds.items())))
    return rules


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; the score is the logistic function of the intercept and the weights of all rules that hold."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, stats: Column) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + holds(rule, stats) * F.lit(weight)
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule, stats: Column) -> Column:
    """1.0 where a struct of statistics meets every comparison of a rule, else 0.0."""
    met = F.lit(True)
    for name, above, bound in rule:
        met = met & (stats[name] > bound if above else stats[name] <= bound)
    return met.cast("double")


def train(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id", max_rows: int = TRAINING_ROWS) -> RuleModel:
    """Learn rules from at most `max_rows` labelled texts.

    Rows without a label are left out. With a single label, or none, every text gets
    the share of label 1, or one half.
    """
    sample = labelled_sample(docs, labels, text, label, key, max_rows).select("h", "y", _statistics("t").alias("s")).checkpoint()
    n, positive = sample.agg(F.count("y"), F.sum("y")).first()
    if not n or positive in (0, n):
        return RuleModel(0.0 if not n else 12.0 if positive else -12.0, {})
    values = sample.select("y", "s", array_to_vector(F.array(*[F.col("s")[name] for name in STATISTICS])).alias("x"))
    forest = RandomForestClassifier(labelCol="y", featuresCol="x", numTrees=24, maxDepth=3, maxBins=64, featureSubsetStrategy="onethird", seed=11)
    rules = sorted(tree_rules(forest.fit(values).toDebugString))
    matrix = sample.select("y", array_to_vector(F.array(*[holds(rule, F.col("s")) for rule in rules])).alias("x")).checkpoint()
    lasso = LogisticRegression(labelCol="y", featuresCol="x", elasticNetParam=1.0, regParam=0.001, maxIter=60).fit(matrix)
    weights = {rule: float(w) for rule, w in zip(rules, lasso.coefficients, strict=True) if w}
    return RuleModel(float(lasso.intercept), weights)


def document_model(spark: SparkSession, folder: str) -> RuleModel:
    """The rules learned from the labelled documents that are not held out."""
    labels = read_table(spark, folder, "labels").filter(~held_out(F.col("doc_id"), 5, 0))
    return train(read_table(spark, folder, "documents"), labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of the keys.

    One row per document: doc_id, held_out, score from 0 to 1, predicted (1 from 0.3).
    """
    model = document_model(spark, folder)
    measured = read_table(spark, folder, "documents").select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), statistics(F.col("text")).alias("s"))
    scored = measured.select("doc_id", "held_out", model.score(F.col("s")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the rules accept, all columns unchanged."""
    return docs.filter(document_model(spark, folder).score(statistics(docs["text"])) >= THRESHOLD)
