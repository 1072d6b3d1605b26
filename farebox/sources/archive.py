"""Access to the landed transit archive.

The archive is a folder of Parquet tables:

* ``feed_sources``   - the configured static and realtime sources;
* ``gtfs_feed_rows`` - every data row of every member of every landed static
  archive, as a header-to-cell map;
* ``rt_snapshots``   - one row per landed realtime snapshot (decoded header);
* ``rt_entities``    - the decoded entities of those snapshots;
* ``rt_payloads``    - raw serialized realtime payloads still to be decoded;
* ``gtfs_zips``      - raw static timetable zips still to be read.

Readers are lazy: column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLES = ("feed_sources", "gtfs_feed_rows", "rt_snapshots", "rt_entities", "rt_payloads", "gtfs_zips")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Archive:
    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def feed_sources(self) -> DataFrame:
        return self.table("feed_sources")

    @property
    def gtfs_feed_rows(self) -> DataFrame:
        return self.table("gtfs_feed_rows")

    @property
    def rt_snapshots(self) -> DataFrame:
        return self.table("rt_snapshots")

    @property
    def rt_entities(self) -> DataFrame:
        return self.table("rt_entities")

    @property
    def rt_payloads(self) -> DataFrame:
        return self.table("rt_payloads")

    @property
    def gtfs_zips(self) -> DataFrame:
        return self.table("gtfs_zips")


def open_archive(spark: SparkSession, data_dir: str) -> Archive:
    return Archive(spark, data_dir)
