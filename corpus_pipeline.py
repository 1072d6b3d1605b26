"""Prepare a training corpus: filter, deduplicate, decontaminate and mix the table of documents.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, which
are stored before the next stage reads them. Stages take null ids and texts, repeated
rows, empty tables and extra columns; what that means is said at each operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.llm import decontaminate, exact_dedup, mixing, simhash, toxicity
from farebox.llm.common import saved, without_rows


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.5, by a lexicon learned from ``labels``."""
    model = toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return without_rows(docs, toxicity.score(docs, model).where("score >= 0.5"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with equal text: the one with the smallest doc_id."""
    return without_rows(docs, exact_dedup.exact_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by SimHash fingerprints of three-word shingles at most two bits apart."""
    return without_rows(docs, simhash.near_duplicates(docs, shingle_words=3, radius=2).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    return without_rows(docs, decontaminate.benchmark_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select("row").distinct())


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The remaining documents, repeated towards the target weights of their sources and shuffled."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` below ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
