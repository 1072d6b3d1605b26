"""Landed data is used whole: new files, tables of part files, and archives with damaged payloads."""

import shutil

from pyspark.sql import functions as F

from farebox.operators import realtime as R
from farebox.plans import insight_jobs, payload_jobs, static_jobs, stream_jobs



def part_files(spark, tiny, folder, tables, parts=3):
    """The archive with ``tables`` stored as folders of part files."""
    for name in ("feed_sources", "gtfs_feed_rows", "rt_snapshots", "rt_entities", "rt_payloads"):
        df = spark.read.parquet(f"{tiny}/{name}.parquet")
        (df.repartition(parts) if name in tables else df.coalesce(1)).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_new_archive_is_in_the_next_load(spark, tiny, scratch):
    rows = spark.read.parquet(f"{tiny}/gtfs_feed_rows.parquet")
    spark.read.parquet(f"{tiny}/feed_sources.parquet").write.parquet(f"{scratch}/feed_sources.parquet")
    first, second = [r[0] for r in rows.select("archive").distinct().orderBy("archive").limit(2).collect()]
    rows.where(F.col("archive") == first).coalesce(1).write.parquet(f"{scratch}/gtfs_feed_rows.parquet")
    assert {r.archive for r in static_jobs.static_feed_load(spark, scratch).collect()} == {first}
    rows.where(F.col("archive") == second).coalesce(1).write.parquet(f"{scratch}/more")
    import glob
    for n, path in enumerate(glob.glob(f"{scratch}/more/*.parquet")):
        shutil.copy(path, f"{scratch}/gtfs_feed_rows.parquet/later-{n}.parquet")
    assert {r.archive for r in static_jobs.static_feed_load(spark, scratch).collect()} == {first, second}


def test_streams_read_tables_of_part_files(spark, tiny, scratch):
    folder = part_files(spark, tiny, scratch, {"rt_payloads", "rt_snapshots"})
    decoded = stream_jobs.payload_decode_stream(spark, folder).orderBy("payload_id").collect()
    batch = payload_jobs.rt_snapshot_decode(spark, tiny).select(*decoded[0].asDict()).orderBy("payload_id").collect()
    assert decoded == batch
    columns = ["snapshot_id", "status", "entity_count"]
    log = stream_jobs.feed_fetch_log_stream(spark, folder).select(*columns)
    assert sorted(log.collect()) == sorted(insight_jobs.feed_fetch_log(spark, tiny).select(*columns).collect())


def test_entity_log_of_one_kind_equals_the_filtered_log(spark, tiny):
    a = [spark.read.parquet(f"{tiny}/{t}.parquet") for t in ("rt_snapshots", "rt_entities")]
    keys = ["snapshot_id", "entity_pos", "entity_id"]
    for kind in R.PAYLOADS:
        one = R.of_kind(R.entity_log(*a, kind=kind), kind).select(*keys)
        assert sorted(one.collect()) == sorted(R.of_kind(R.entity_log(*a), kind).select(*keys).collect())
