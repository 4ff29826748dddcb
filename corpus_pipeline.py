"""From raw documents to a training mix: filter, deduplicate, decontaminate, mix.

Each stage is written as Parquet before the next one reads it, so a lost executor
or a stopped run costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fieldforce.llm.contamination import without_benchmark
from fieldforce.llm.mixing import mixed
from fieldforce.llm.quality import without_poor
from fieldforce.llm.simhash import one_per_group
from fieldforce.llm.text import read_table, shared_folder
from fieldforce.llm.toxicity import without_toxic

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality", without_poor),
    ("toxicity", without_toxic),
    ("near_duplicates", one_per_group),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the passages of the mix."""
    docs, folder = read_table(spark, sf_dir, "documents"), shared_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
