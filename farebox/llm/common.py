"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import new_run_dir


#: Characters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read back, which cuts its lineage."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """A column name like ``base`` that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


#: The setting that replaces the current number of cores where Spark plans how to cut files into partitions.
CORES_FOR_SPLITS = "spark.sql.leafNodeDefaultParallelism"


def with_row_key(df: DataFrame, name: str) -> DataFrame:
    """Number the rows, so that rows with a null or repeated id stay apart.

    The numbers follow the position in the input's partitions. Spark cuts files
    into partitions by the number of cores it sees, which changes when executors
    are lost or join, so that number is fixed for the session here (unless it is
    set already): two reads of one stored table then number its rows alike.
    """
    spark = df.sparkSession
    if spark.conf.get(CORES_FOR_SPLITS, None) is None:
        spark.conf.set(CORES_FOR_SPLITS, spark.sparkContext.defaultParallelism)
    return df.withColumn(name, F.monotonically_increasing_id())


#: Up to so many row numbers are sent to every executor; a longer list is joined by shuffling.
BROADCAST_ROWS = 2_000_000


def without_rows(df: DataFrame, dropped: DataFrame, key: str = "row") -> DataFrame:
    """``df`` without the rows whose number ``dropped`` lists in its column ``key``."""
    name = free_name(df, "row_key")
    out = saved(dropped.select(F.col(key).alias(name)), "dropped_rows")
    if out.count() <= BROADCAST_ROWS:
        out = F.broadcast(out)
    return with_row_key(df, name).join(out, name, "left_anti").select(*[F.col(f"`{c}`") for c in df.columns])


def training_part(doc_id, parts: int):
    """True for the rows a model may learn from: those whose id does not fall in the first of ``parts`` hash classes."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % parts != 0
