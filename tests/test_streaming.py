import os
import shutil

import pytest
from pyspark.sql import functions as F
from farebox.operators import state as S
from farebox.plans import stream_jobs
from farebox.plans.static_jobs import StaticLoad
from farebox.sources.archive import open_archive


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def _batch(snapshots, entities):
    return snapshots.select(F.struct("*").alias("snapshot"), F.lit(None).cast(entities.schema).alias("entity")).unionByName(
        entities.select(F.lit(None).cast(snapshots.schema).alias("snapshot"), F.struct("*").alias("entity")))


def test_static_stream_applies_archives_whole(spark, tiny, scratch):
    rows = open_archive(spark, tiny).gtfs_feed_rows
    shutil.copy(os.path.join(tiny, "feed_sources.parquet"), scratch)
    landing, out = os.path.join(scratch, "gtfs_feed_rows.parquet"), os.path.join(scratch, "run")
    _land(rows.where("row_pos % 2 = 0"), landing)
    stream_jobs.static_feed_stream(spark, scratch, out_dir=out)
    _land(rows.where("row_pos % 2 = 1"), landing)
    assert _rows(stream_jobs.static_feed_stream(spark, scratch, out_dir=out)) == _rows(StaticLoad.of(spark, tiny).load_report())
