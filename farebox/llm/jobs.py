"""Jobs that apply the corpus operators to a folder of tables.

Each takes ``(spark, data_dir)``, reads ``documents``, ``pages``, ``benchmark`` or
``labels`` below ``data_dir`` whole, and returns a DataFrame.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import decontaminate, exact_dedup, html_text, mixing, ppm, quality, secret_scan, simhash, surrogates, toxicity, warc
from farebox.llm.common import saved, training_part
from farebox.session import new_run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents")).drop("row")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with how much of its question and answer they hold."""
    return decontaminate.benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")).drop("row")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records, read the archives back, and say how each page is stored."""
    path = new_run_dir(spark, "warc")
    warc.write_captures(_table(spark, data_dir, "pages"), path)
    captures = saved(warc.assemble_captures(warc.read_records(spark, path)).select(
        "capture_id", F.col("metadata.fields")["page-id"].cast("long").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        "response.record_type", F.col("response.refers_to").alias("stored_id")), "captures")
    stored = captures.select(F.col("capture_id").alias("stored_id"), F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("stored_bytes"))
    return captures.join(stored, "stored_id", "left").select(
        "page_id", F.coalesce("payload_bytes", "stored_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of near-duplicates it is in."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents")).drop("row")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(_table(spark, data_dir, "pages"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a byte-context model of the corpus, and under single words."""
    return ppm.score_documents(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of good quality, learned from the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    model = quality.fit(docs, _table(spark, data_dir, "labels"))
    return _predicted(quality.score(docs, model), 0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, by a lexicon learned from the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.fit(docs, _table(spark, data_dir, "labels"))
    return _predicted(toxicity.score(docs, model), 0.5)


def _predicted(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", (~training_part(F.col("doc_id"), 5)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced; the key is the setting ``spark.farebox.surrogateKey``.

    Without it each call draws a new random key, so that nobody can undo the surrogates, nor match them with another call's.
    """
    key = spark.conf.get("spark.farebox.surrogateKey", None) or token_hex(32)
    replaced = surrogates.replace_entities(_table(spark, data_dir, "documents"), key)
    return replaced.withColumn("n_chars", F.length("text").cast("long"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shuffled mixture of all sources in which small sources are repeated more often."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets, with counts and a checksum of those of the general kinds."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents"))
    general = [rule.kind for rule in secret_scan.BASE_RULES]
    listed = "array_join(transform({}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"
    base = f"filter(spans, s -> s.kind in ({', '.join(map(repr, general))}))"
    return found.select(
        "doc_id", *[F.expr(f"size(filter(spans, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in general],
        F.sha2(F.expr(listed.format(base)), 256).alias("base_sha256"), F.expr(listed.format("spans")).alias("spans"))
