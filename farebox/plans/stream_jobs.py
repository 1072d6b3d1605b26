"""Continuous jobs and the realtime batch ingest: each takes ``(spark, data_dir)``.

Each streaming job reads the archive's landed files as a file stream, runs
until everything available is processed (``availableNow``) and returns the
resulting table. Its checkpoint and tables go to a fresh folder, or to a
lasting one if ``spark.farebox.streamDir`` is set, from which it resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import analytics as A
from farebox.operators import realtime as R
from farebox.operators import state as S
from farebox.plans.eta_jobs import timetable
from farebox.plans.static_jobs import StaticLoad
from farebox.plans.timetable_store import TimetableStore
from farebox.session import new_run_dir, session_time_zone, stream_dir
from farebox.sources import realtime_feed as RF
from farebox.sources.archive import open_archive
from farebox.sources.sinks import write_table
from farebox.streaming import poll_cycle as PC


def landed_files(data_dir: str, table: str) -> str:
    """A pattern for a file stream that matches a table stored as one file as well as a folder of part files."""
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"


def run_poll_cycle(spark: SparkSession, data_dir: str, job: str = "rt_poll_cycle", kinds: tuple[str, ...] = tuple(PC.STATES),
                   with_eta: bool = True, out_dir: str | None = None, files_per_batch: int = 256) -> PC.PollCycle:
    """Stream landed snapshots and entities through the poll cycle; returns the finished cycle.

    ``job`` names the folder of a run without ``out_dir``. A later call with the
    same folder goes on where this one stopped.
    """
    a = open_archive(spark, data_dir)
    out_dir = out_dir or stream_dir(spark, job, data_dir)
    cycle = PC.PollCycle(
        spark=spark, out_dir=out_dir, sources=a.feed_sources, kinds=kinds,
        timetable=timetable(StaticLoad.of(spark, data_dir)) if with_eta else None,
        session_tz=session_time_zone(spark),
    )
    snapshots, entities = ((landed_files(data_dir, name), a.table(name).schema) for name in ("rt_snapshots", "rt_entities"))
    PC.run(cycle, PC.landing_stream(spark, snapshots, entities, files_per_batch), f"{out_dir}/_checkpoint")
    return cycle


def rt_poll_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ETA table after continuously ingesting every landed snapshot."""
    return run_poll_cycle(spark, data_dir).latest("eta")


def _streamed_state(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return run_poll_cycle(spark, data_dir, f"{kind}_state_stream", (kind,), with_eta=False).latest(PC.STATES[kind][0])


def vehicle_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest state of every vehicle, kept while snapshots land."""
    return _streamed_state(spark, data_dir, "vehicle").select(
        "authority_id", "entity_id", "vehicle_id", "trip_id", "latitude", "longitude",
        "current_status", "timestamp", "last_snapshot_id", "updated_at")


def trip_update_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest state of every trip update, kept while snapshots land."""
    return _streamed_state(spark, data_dir, "trip_update").select(
        "authority_id", "entity_id", "trip_id", "schedule_relationship", "delay", "timestamp",
        "last_snapshot_id", "updated_at")


def alert_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest state of every alert, kept while snapshots land."""
    return _streamed_state(spark, data_dir, "alert").select(
        "authority_id", "entity_id", "cause", "effect", "severity_level", "header_text",
        "last_snapshot_id", "updated_at")


def feed_fetch_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed snapshot, whose entity count grows while its entities land."""
    log = run_poll_cycle(spark, data_dir, "feed_fetch_log_stream", (), with_eta=False).fetch_log()
    return log.select("snapshot_id", "authority_id", "endpoint", "fetched_at", "feed_timestamp",
                      "entity_count", "status")


PAYLOAD_DDL = "payload_id bigint, source_id bigint, endpoint string, landed_path string, landed_at timestamp, content binary"


def payload_decode_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode raw payloads as they land; decoded entities and summaries go to file sinks."""
    out_dir = out_dir or stream_dir(spark, "payload_decode_stream", data_dir)
    landed = spark.readStream.schema(PAYLOAD_DDL).parquet(landed_files(data_dir, "rt_payloads"))
    stored = _append_landed(RF.decode_payloads(landed), f"{out_dir}/decoded", f"{out_dir}/_checkpoint")
    return RF.decode_summary(stored).select("payload_id", "error", "feed_timestamp", "entity_count")


def _append_landed(stream: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Append everything a stream has available to a Parquet table, each row once, and return the table."""
    stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


ROWS_DDL = ("feed_id bigint, archive string, fetched_at timestamp, member string, member_pos int, "
            "row_pos bigint, fields map<string,string>")


def static_feed_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load static archives as their rows land.

    The stream only collects rows. Once it has taken in everything available, the
    archives that are new are merged into the stored tables in the order they were
    fetched (see ``TimetableStore``); one that has gained rows since is loaded anew
    with all others. Returns the load report.
    """
    out_dir = out_dir or stream_dir(spark, "static_feed_stream", data_dir)
    landed = spark.readStream.schema(ROWS_DDL).parquet(landed_files(data_dir, "gtfs_feed_rows"))
    rows = _append_landed(landed, f"{out_dir}/landed", f"{out_dir}/_checkpoint")
    return TimetableStore(spark, f"{out_dir}/timetable").load(rows, open_archive(spark, data_dir).feed_sources)


def ingest_realtime(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Replay the whole archive into the eight current-state tables and the fetch log.

    Tables are overwritten whole, so a rerun over the same input changes
    nothing.  Returns rows per authority and written table.
    """
    a = open_archive(spark, data_dir)
    log = R.entity_log(a.rt_snapshots, a.rt_entities, distinct=False)
    vehicles = S.vehicle_state(log).persist()
    trips = S.trip_update_state(log).persist()
    alerts = S.alert_state(log).persist()
    tables = {
        "vehicle_positions": S.vehicle_positions_current(vehicles),
        "vehicle_carriage_details": S.carriage_details_current(vehicles),
        "trip_updates": S.trip_updates_current(trips),
        "stop_time_updates": S.stop_time_updates_current(trips),
        "alerts": S.alerts_current(alerts),
        "alert_active_periods": S.alert_periods_current(alerts),
        "alert_informed_entities": S.alert_selectors_current(alerts),
        "alert_translations": S.alert_translations_current(alerts),
        "feed_fetches": A.feed_fetch_log(a.rt_snapshots, a.rt_entities, a.feed_sources),
    }
    counts = None
    for name, df in tables.items():
        write_table(df, f"{out_dir}/{name}", partition_by=["authority_id"])
        part = spark.read.schema(df.schema).parquet(f"{out_dir}/{name}").groupBy("authority_id").agg(
            F.count("*").alias("rows")).select("authority_id", F.lit(name).alias("table_name"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    for df in (vehicles, trips, alerts):
        df.unpersist()
    return counts


def rt_ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_realtime(spark, data_dir, new_run_dir(spark, "rt_ingest_batch"))
