"""Static timetable jobs over a landed archive: each takes ``(spark, data_dir)``.

``StaticLoad`` builds the shared plan once per job: chosen member rows, the
eight conformed and validated tables, and the keyed timetable tables.
"""

from __future__ import annotations

import math
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.timeparse import gtfs_time_seconds
from farebox.operators import static as ST
from farebox.session import new_run_dir
from farebox.sources.archive import open_archive


class StaticLoad:
    """The static load of every archive in ``data_dir`` as lazy DataFrames."""

    _shared: dict[tuple[int, str], tuple[frozenset, "StaticLoad"]] = {}

    def __init__(self, spark: SparkSession, data_dir: str):
        self.archive = open_archive(spark, data_dir)
        self._tables: dict[tuple[str, bool], DataFrame] = {}
        self._loaded: dict[str, ST.LoadedTable] = {}

    @classmethod
    def from_frames(cls, rows: DataFrame, sources: DataFrame) -> "StaticLoad":
        """A load over given archive rows and source catalog (for example, rows landed so far)."""
        load = cls.__new__(cls)
        load.archive = None
        load._tables = {}
        load._loaded = {}
        load.__dict__.update(rows=rows, sources=sources)
        return load

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "StaticLoad":
        """The load of ``data_dir`` shared by all jobs of this session.

        Jobs that need the timetable reuse one plan (and its persisted
        tables) as long as the landed files are the same.  Once a file is
        added, replaced or removed, the old load is released and a new one built.
        """
        key = (id(spark._jsparkSession), data_dir)
        fresh = cls(spark, data_dir)
        files = frozenset(
            tuple(r) for table in (fresh.rows, fresh.sources)
            for r in table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
            .distinct().collect())
        known = cls._shared.get(key)
        if known is None or known[0] != files:
            if known:
                known[1].release()
            cls._shared[key] = (files, fresh)
        return cls._shared[key][1]

    @classmethod
    def forget(cls) -> None:
        """Release every shared load."""
        for _, load in cls._shared.values():
            load.release()
        cls._shared.clear()

    def release(self) -> None:
        """Free the tables this load has persisted; they are computed anew if used again."""
        for df in self._tables.values():
            df.unpersist()
        for loaded in self._loaded.values():
            loaded.release()
        for held in ("members", "small_rows"):
            if held in self.__dict__:
                self.__dict__[held].unpersist()

    @cached_property
    def rows(self) -> DataFrame:
        return self.archive.gtfs_feed_rows

    @cached_property
    def sources(self) -> DataFrame:
        return self.archive.feed_sources

    @cached_property
    def members(self) -> DataFrame:
        """Which copy of each member is read; persisted, as every table needs it."""
        return ST.chosen_members(self.rows).persist()

    @cached_property
    def chosen(self) -> DataFrame:
        return ST.chosen_rows(self.rows, self.members)

    @cached_property
    def small_rows(self) -> DataFrame:
        """The rows of all tables but the large ones; persisted, so that the archives are read once for all of these tables."""
        return self.chosen.filter(~F.col("table_name").isin(*ST.LARGE)).select(*ST.ROW_ID, "fetched_at", "fields").persist()

    def rows_with(self, table: str) -> DataFrame:
        """Rows among which are all those of ``table``."""
        return self.chosen if table in ST.LARGE else self.small_rows

    def conformed(self, table: str) -> DataFrame:
        return ST.conform(self.rows_with(table), ST.SPECS[table], self.sources)

    def loaded(self, name: str) -> ST.LoadedTable:
        """A table with its rows checked, after those it refers to."""
        if name not in self._loaded:
            spec = ST.SPECS[name]
            parents = {r.parent: self.loaded(r.parent).valid for r in spec.references}
            self._loaded[name] = ST.validate(self.rows_with(name), self.sources, spec, parents)
        return self._loaded[name]

    @property
    def validated(self) -> dict[str, ST.LoadedTable]:
        return {spec.name: self.loaded(spec.name) for spec in ST.TABLES}

    def table(self, name: str, provenance: bool = False) -> DataFrame:
        """The loaded ``timetable_<name>`` table after all archives."""
        key = (name, provenance)
        if key not in self._tables:
            spec = ST.SPECS[name]
            self._tables[key] = ST.replace_by_key(self.loaded(name).valid, spec, provenance=provenance).persist()
        return self._tables[key]

    def rejected(self) -> DataFrame:
        """Quarantined rows of every table with their reasons."""
        parts = []
        for name, loaded in self.validated.items():
            parts.append(loaded.rejected.select(
                "feed_id", "archive", "table_name", "row_pos",
                F.array_sort(F.concat("reasons", F.transform("missing", lambda m: F.concat(F.lit("missing:"), m))))
                .alias("reasons"),
            ))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        members = self.chosen.select("feed_id", "archive", "table_name", "member").distinct()
        return out.join(members, ["feed_id", "archive", "table_name"], "left")

    def row_counts(self) -> DataFrame:
        return self.chosen.groupBy("feed_id", "archive", "table_name").agg(F.count("*").alias("rows"))

    def load_report(self) -> DataFrame:
        """Rows read and rejected per archive and known member present."""
        rejected = None
        for loaded in self.validated.values():
            part = loaded.rejected.select("feed_id", "archive", "table_name", "row_pos").distinct()
            rejected = part if rejected is None else rejected.unionByName(part)
        rej = rejected.groupBy("feed_id", "archive", "table_name").agg(F.count("*").alias("rows_rejected"))
        return (
            self.row_counts().withColumnRenamed("rows", "rows_read")
            .join(rej, ["feed_id", "archive", "table_name"], "left")
            .select("feed_id", "archive", "table_name", "rows_read",
                    F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"))
        )

    def fetch_audit(self) -> DataFrame:
        """One audit row per landed archive: per-member counts and load status."""
        archives = self.rows.groupBy("feed_id", "archive").agg(F.min("fetched_at").alias("fetched_at"))
        report = self.load_report()
        per_archive = report.groupBy("feed_id", "archive").agg(
            F.map_from_entries(F.array_sort(F.collect_list(
                F.struct(F.concat("table_name", F.lit(".txt")), "rows_read")))).alias("row_counts"),
            F.sum("rows_rejected").alias("rejected"),
        )
        authority = self.sources.select(F.col("source_id").alias("feed_id"), "authority")
        return (
            archives.join(per_archive, ["feed_id", "archive"], "left")
            .join(authority, "feed_id", "left")
            .select(
                "authority",
                F.col("archive").alias("file"),
                "fetched_at",
                F.coalesce("row_counts", F.create_map().cast("map<string,bigint>")).alias("row_counts"),
                F.when(F.coalesce("rejected", F.lit(0)) == 0, 1).otherwise(0).cast("int").alias("status"),
            )
        )

    def write(self, out_dir: str) -> None:
        """Write the eight tables, the quarantine and the audit below ``out_dir``.

        Every output is overwritten as a whole, so a rerun over the same input
        gives the same tables.
        """
        for spec in ST.TABLES:
            self.table(spec.name).write.mode("overwrite").parquet(f"{out_dir}/timetable_{spec.name}")
        self.rejected().write.mode("overwrite").parquet(f"{out_dir}/rejected_rows")
        self.fetch_audit().write.mode("overwrite").parquet(f"{out_dir}/gtfs_fetches")
        self.load_report().write.mode("overwrite").parquet(f"{out_dir}/load_report")


# --- member and scan jobs --------------------------------------------------

def static_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.archive_members(open_archive(spark, data_dir).gtfs_feed_rows)


def static_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.csv_cells(StaticLoad.of(spark, data_dir).chosen)


def static_conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = StaticLoad.of(spark, data_dir).conformed("stop_times")
    return rows.select("feed_id", "archive", "row_pos", *ST.STOP_TIMES.column_names)


def static_inject_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    load = StaticLoad.of(spark, data_dir)
    parts = [load.conformed(t).select("feed_id", "archive", "table_name", "row_pos", "file_agency_id", "agency_id")
             for t in ("stops", "trips", "shapes")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def static_typed_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    load = StaticLoad.of(spark, data_dir)
    parts = [ST.type_failures(load.conformed(s.name), s) for s in ST.TABLES]
    parts = [p for p in parts if p is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def static_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    load = StaticLoad.of(spark, data_dir)
    parts = [ST.checked(load.conformed(s.name), s).filter(F.size("reasons") > 0)
             .select(*ST.ROW_ID, "reasons") for s in ST.TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def static_foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    load = StaticLoad.of(spark, data_dir)
    parts = [t.rejected.select(*ST.ROW_ID, F.explode("missing").alias("missing"))
             for t in load.validated.values() if t.spec.references]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def static_replace_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    stops = StaticLoad.of(spark, data_dir).table("stops", provenance=True)
    return stops.select("stop_id", "agency_id", "stop_name", "feed_id", "archive", "row_pos")


def static_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return StaticLoad.of(spark, data_dir).row_counts()


def static_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return StaticLoad.of(spark, data_dir).fetch_audit()


def static_feed_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every archive and write the tables, quarantine and audit below ``out_dir``.

    Without ``out_dir`` they go to a new run folder.  Returns the load report.
    """
    out_dir = out_dir or new_run_dir(spark, "static_feed_load")
    StaticLoad.of(spark, data_dir).write(out_dir)
    return spark.read.parquet(f"{out_dir}/load_report")


def primary_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first agency id listed in each archive's agency file (NULL without one)."""
    load = StaticLoad.of(spark, data_dir)
    archives = load.rows.select("feed_id", "archive").distinct()
    first = (
        load.chosen.filter(F.col("table_name") == "agency")
        .groupBy("feed_id", "archive")
        .agg(F.min_by(F.nullif(ST.cell("agency_id"), F.lit("")), "row_pos").alias("agency_id"))
    )
    return archives.join(first, ["feed_id", "archive"], "left")


# --- loaded tables ---------------------------------------------------------

def timetable_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    return StaticLoad.of(spark, data_dir).table("agency")


def timetable_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return StaticLoad.of(spark, data_dir).table("stops")


def timetable_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return StaticLoad.of(spark, data_dir).table("routes")


def timetable_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return StaticLoad.of(spark, data_dir).table("calendar")


def timetable_calendar_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return StaticLoad.of(spark, data_dir).table("calendar_dates")


def timetable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return StaticLoad.of(spark, data_dir).table("trips")


def timetable_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return StaticLoad.of(spark, data_dir).table("stop_times")


def timetable_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return StaticLoad.of(spark, data_dir).table("shapes")


def load_zip_archives(spark: SparkSession, landing_dir: str, sources: DataFrame, out_dir: str) -> DataFrame:
    """Load landed zip archives: rows read in the tasks, validated, written below ``out_dir``.

    Unreadable archives are written to ``out_dir/unreadable_archives``; the
    other archives load as ``static_feed_load`` does.  Returns the load report.
    """
    from farebox.sources import zip_feed

    rows, errors = zip_feed.archive_feed_rows(zip_feed.read_archives(spark, landing_dir), sources)
    errors.write.mode("overwrite").parquet(f"{out_dir}/unreadable_archives")
    load = StaticLoad.from_frames(rows, sources)
    load.write(out_dir)
    return spark.read.parquet(f"{out_dir}/load_report")
