"""Archive analytics over the realtime entity log and snapshot log.

Delay observations: every distinct trip-update entity of a decoded snapshot
whose stop list has an arrival with a delay set on the wire gives one
observation, the first such delay in list order.  The route is the realtime
route id, else the timetable trip's route.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import timeparse as T
from farebox.operators import ordered as O
from farebox.operators import realtime as R


def delay_observations(log: DataFrame, trips: DataFrame) -> DataFrame:
    """One row per trip-update occurrence with a reported arrival delay."""
    tu = R.of_kind(log.filter(F.col("decoded")), "trip_update")
    first_delay = F.get(
        F.filter(
            F.transform(F.col("trip_update.stop_time_update"), lambda u: u.getField("arrival").getField("delay")),
            lambda d: d.isNotNull(),
        ),
        0,
    )
    obs = tu.select(
        "authority_id", "snapshot_id", "entity_pos", "landed_at",
        F.col("trip_update.trip.trip_id").alias("trip_id"),
        F.col("trip_update.trip.route_id").alias("rt_route_id"),
        first_delay.cast("int").alias("delay"),
    ).filter(F.col("delay").isNotNull())
    routes = trips.select(F.col("trip_id").alias("_t_trip_id"), F.col("route_id").alias("_t_route_id"))
    return obs.join(routes, F.col("trip_id") == F.col("_t_trip_id"), "left").select(
        "authority_id", "snapshot_id", "entity_pos", "landed_at", "trip_id",
        F.coalesce("rt_route_id", "_t_route_id").alias("route_id"), "delay",
    )


def delay_by_route_hour(obs: DataFrame) -> DataFrame:
    return obs.groupBy("authority_id", "route_id", T.utc_hour(F.col("landed_at")).alias("hour")).agg(
        F.count("*").alias("observations"),
        F.avg("delay").alias("avg_delay"),
        F.min("delay").alias("min_delay"),
        F.max("delay").alias("max_delay"),
    )


def on_time_share(obs: DataFrame, early: int = -60, late: int = 300) -> DataFrame:
    """Share of observations with ``early <= delay <= late`` seconds."""
    agg = obs.groupBy("authority_id", "route_id").agg(
        F.count("*").alias("observations"),
        F.count_if(F.col("delay").between(early, late)).alias("on_time"),
    )
    return agg.withColumn("on_time_share", F.col("on_time") / F.col("observations"))


def delay_percentiles(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile; each is an observed delay.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error about ``1/accuracy``) and merges partial sketches across tasks, so
    a hot route is never gathered into one list.
    """
    pct = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    agg = obs.groupBy("authority_id", "route_id").agg(F.count("*").alias("observations"), pct.alias("p"))
    return agg.select(
        "authority_id", "route_id", "observations",
        F.col("p")[0].cast("int").alias("p50"),
        F.col("p")[1].cast("int").alias("p90"),
        F.col("p")[2].cast("int").alias("p99"),
    )


def distinct_vehicles_approx(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ count of distinct vehicles per authority and UTC hour."""
    v = R.of_kind(log.filter(F.col("decoded")), "vehicle")
    vehicle = F.coalesce(F.col("vehicle.vehicle.id"), F.col("entity_id"))
    return v.groupBy("authority_id", T.utc_hour(F.col("landed_at")).alias("hour")).agg(
        F.approx_count_distinct(vehicle, rsd).alias("vehicles")
    )


def headway_regularity(log: DataFrame) -> DataFrame:
    """Headways between successive trips of a route at a stop, from stopped vehicles."""
    v = R.of_kind(log, "vehicle").select(
        "authority_id",
        F.col("vehicle.trip.route_id").alias("route_id"),
        F.col("vehicle.stop_id").alias("stop_id"),
        F.col("vehicle.trip.trip_id").alias("trip_id"),
        F.col("vehicle.timestamp").alias("timestamp"),
        F.col("vehicle.current_status").alias("current_status"),
    ).filter(
        (F.col("current_status") == 1) & F.col("stop_id").isNotNull() & F.col("trip_id").isNotNull()
        & F.col("route_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    arrivals = v.groupBy("authority_id", "route_id", "stop_id", "trip_id").agg(F.min("timestamp").alias("arrival"))
    w = Window.partitionBy("authority_id", "route_id", "stop_id").orderBy("arrival", "trip_id")
    gaps = arrivals.withColumn("headway", F.col("arrival") - F.lag("arrival").over(w)).filter(F.col("headway").isNotNull())
    return gaps.groupBy("authority_id", "route_id", "stop_id").agg(
        F.count("*").alias("headways"),
        F.avg("headway").alias("mean_headway"),
        F.stddev_pop("headway").alias("stddev_headway"),
    )


def feed_health(snapshots: DataFrame, late_after: int = 30) -> DataFrame:
    """Failed, stale and late snapshots and the longest landing gap per feed.

    Snapshots are ordered per (source, endpoint) by landing time and path.  The
    running maximum of header times and the previous landing come from hourly
    buckets of each feed, so a feed with most of the polls is not sorted in one
    task.
    """
    ts = F.when(F.col("header").isNotNull(), F.col("header.timestamp"))
    x = snapshots.select(
        "source_id", "endpoint", "landed_at", "landed_path",
        F.col("header").isNull().alias("failed"),
        ts.alias("ts"),
        F.unix_micros("landed_at").alias("landed_us"),
    )
    x = O.with_running(x, ["source_id", "endpoint"], ["landed_at", "landed_path"], O.hour_bucket("landed_at"),
                       prior_max={"prev_max_ts": "ts"}, previous={"prev_landed_us": "landed_us"})
    x = x.withColumn("gap", F.col("landed_us") - F.col("prev_landed_us"))
    return x.groupBy("source_id", "endpoint").agg(
        F.count("*").alias("snapshots"),
        F.count_if("failed").alias("failed"),
        F.count_if(~F.col("failed") & (F.col("ts") <= F.col("prev_max_ts"))).alias("stale"),
        F.count_if(~F.col("failed") & (F.unix_micros("landed_at") > (F.col("ts") + late_after) * 1_000_000)).alias("late"),
        F.coalesce(F.max("gap") / 1e6, F.lit(0.0)).cast("double").alias("max_gap_seconds"),
    )


def occupancy_by_route(log: DataFrame) -> DataFrame:
    v = R.of_kind(log, "vehicle").select(
        "authority_id",
        F.col("vehicle.trip.route_id").alias("route_id"),
        F.col("vehicle.occupancy_status").cast("int").alias("occupancy_status"),
    ).filter(F.col("occupancy_status").isNotNull())
    agg = v.groupBy("authority_id", "route_id", "occupancy_status").agg(F.count("*").alias("reports"))
    total = F.sum("reports").over(Window.partitionBy("authority_id", "route_id"))
    return agg.withColumn("share", F.col("reports") / total)


def vehicle_sessions(log: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Reports of each vehicle split into sessions at silences over ``gap_seconds``.

    Timestamps are first reduced to distinct values with their report counts,
    so the per-vehicle window holds one row per reported second.
    """
    v = R.of_kind(log, "vehicle").select(
        "authority_id",
        F.coalesce(F.col("vehicle.vehicle.id"), F.col("entity_id")).alias("vehicle"),
        F.col("vehicle.timestamp").alias("ts"),
    ).filter(F.col("ts").isNotNull())
    per_ts = v.groupBy("authority_id", "vehicle", "ts").agg(F.count("*").alias("n"))
    w = Window.partitionBy("authority_id", "vehicle").orderBy("ts")
    starts = per_ts.withColumn(
        "new_session",
        F.coalesce((F.col("ts") - F.lag("ts").over(w)) > gap_seconds, F.lit(True)).cast("int"),
    ).withColumn("session", F.sum("new_session").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy("authority_id", "vehicle", "session").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.sum("n").alias("reports"),
    ).drop("session")


def trip_delay_trajectory(log: DataFrame) -> DataFrame:
    """Per trip and service date, the polls where the trip-level delay changed."""
    tu = R.of_kind(log, "trip_update").select(
        "authority_id", "snapshot_id", "entity_pos", "landed_at", "landed_path",
        F.col("trip_update.trip.trip_id").alias("trip_id"),
        F.col("trip_update.trip.start_date").alias("start_date"),
        F.col("trip_update.delay").alias("delay"),
    ).filter(F.col("trip_id").isNotNull() & F.col("delay").isNotNull())
    w = Window.partitionBy("authority_id", "trip_id", "start_date").orderBy("landed_at", "landed_path", "entity_pos")
    prev = F.lag("delay").over(w)
    return tu.withColumn("_prev", prev).filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("delay"))).select(
        "authority_id", "trip_id", "start_date", "snapshot_id", "entity_pos", "landed_at",
        F.col("delay").cast("int").alias("delay"),
    )


def entity_field_profile(log: DataFrame) -> DataFrame:
    """How many entities populate each top-level field, per authority and endpoint."""
    other = F.coalesce(F.col("other_payloads"), F.array().cast("array<string>"))
    present = F.array_compact(F.array(
        F.when(F.col("entity_id").isNotNull(), F.lit("id")),
        F.when(F.col("is_deleted").isNotNull(), F.lit("is_deleted")),
        F.when(F.col("trip_update").isNotNull(), F.lit("trip_update")),
        F.when(F.col("vehicle").isNotNull(), F.lit("vehicle")),
        F.when(F.col("alert").isNotNull(), F.lit("alert")),
        F.when(F.array_contains(other, "shape"), F.lit("shape")),
        F.when(F.array_contains(other, "stop"), F.lit("stop")),
        F.when(F.array_contains(other, "trip_modifications"), F.lit("trip_modifications")),
    ))
    return log.select("authority_id", "endpoint", F.explode(present).alias("field_name")).groupBy(
        "authority_id", "endpoint", "field_name").agg(F.count("*").alias("entities"))


def feed_fetch_log(snapshots: DataFrame, entities: DataFrame, sources: DataFrame) -> DataFrame:
    """One audit row per landed snapshot; failed decodes are logged with status 0.

    Entity counts are aggregated per snapshot before the join, so the join
    sees one row per snapshot on both sides.
    """
    counts = entities.groupBy("snapshot_id").agg(F.count_distinct("entity_pos").alias("_n"))
    endpoint_entity = sources.select(
        F.col("source_id"), F.explode("endpoints").alias("e")
    ).select("source_id", F.col("e.endpoint").alias("endpoint"), F.col("e.entity").alias("entity_type"))
    endpoint_entity = endpoint_entity.groupBy("source_id", "endpoint").agg(F.first("entity_type").alias("entity_type"))
    decoded = F.col("header").isNotNull()
    return (
        snapshots.join(counts, "snapshot_id", "left")
        .join(endpoint_entity, ["source_id", "endpoint"], "left")
        .select(
            "snapshot_id",
            F.col("source_id").alias("authority_id"),
            "endpoint",
            "entity_type",
            F.col("landed_at").alias("fetched_at"),
            F.when(decoded, F.nullif(F.col("header.timestamp"), F.lit(0))).cast("bigint").alias("feed_timestamp"),
            F.when(decoded, F.nullif(F.col("header.gtfs_realtime_version"), F.lit(""))).alias("feed_version"),
            F.when(decoded, F.coalesce(F.col("_n"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("entity_count"),
            F.when(decoded, 1).otherwise(0).cast("int").alias("status"),
        )
    )


def source_tagging(snapshots: DataFrame, payloads: DataFrame, sources: DataFrame) -> DataFrame:
    """Authority, URL and configured entity type for every landed realtime file."""
    landed = snapshots.select("landed_path", "source_id", "endpoint").unionByName(
        payloads.select("landed_path", "source_id", "endpoint"))
    catalog = sources.select("source_id", "authority", "url", "endpoints")
    x = landed.join(catalog, "source_id", "left")
    match = F.get(F.filter(F.coalesce("endpoints", F.array()), lambda e: e.getField("endpoint") == F.col("endpoint")), 0)
    return x.select(
        "landed_path", "source_id", "endpoint", "authority", "url",
        match.getField("entity").alias("entity_type"),
        match.getField("format").alias("format"),
    )


def authority_registry(sources: DataFrame) -> DataFrame:
    """One stable id per realtime authority name: its lowest source id and that URL."""
    rt = sources.filter(F.col("kind") == "realtime")
    return rt.groupBy("authority").agg(F.min_by(F.struct("source_id", "url"), "source_id").alias("r")).select(
        F.col("r.source_id").alias("authority_id"), "authority", F.col("r.url").alias("url"))


def delay_propagation(trip_updates: DataFrame, stop_updates: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Carry reported delays forward to scheduled stops without an update of their own.

    Each timetable stop of an active trip, from the lowest updated sequence
    on, takes the delay of the update with the greatest sequence at or before
    it.  A skipped update passes on its predecessor's delay; a no-data update,
    or one without any delay, gives NULL until the next update.  Updates and
    stop times are merged into one per-trip sequence and resolved by a
    windowed last-value, so no pairs are formed.
    """
    active = trip_updates.filter(~F.col("schedule_relationship").isin(3, 7)).select(
        "authority_id", "entity_id", "trip_id")
    su = stop_updates.filter(F.col("stop_sequence").isNotNull()).join(active, ["authority_id", "entity_id"], "inner")
    delay = F.when(F.col("schedule_relationship") == 2, F.lit(None).cast("int")).otherwise(
        F.coalesce("arrival_delay", "departure_delay"))
    updates = su.select(
        "authority_id", "entity_id", "trip_id",
        F.col("stop_sequence").alias("seq"), F.lit(0).alias("kind"), F.col("update_pos").alias("pos"),
        F.when(~F.col("schedule_relationship").eqNullSafe(1),
               F.struct(delay.cast("int").alias("delay"), F.col("stop_sequence").alias("source"))).alias("eff"),
        F.lit(None).cast("string").alias("stop_id"),
        F.lit(None).cast("int").alias("st_seq"),
    )
    sched = stop_times.select(F.col("trip_id"), F.col("stop_sequence").alias("st_seq"), "stop_id")
    stops = active.join(sched, "trip_id", "inner").select(
        "authority_id", "entity_id", "trip_id",
        F.col("st_seq").cast("bigint").alias("seq"), F.lit(1).alias("kind"), F.lit(0).alias("pos"),
        F.lit(None).cast("struct<delay:int,source:bigint>").alias("eff"),
        "stop_id", "st_seq",
    )
    w = Window.partitionBy("authority_id", "entity_id").orderBy("seq", "kind", "pos")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    merged = updates.unionByName(stops)
    merged = merged.withColumn("gov", F.last("eff", ignorenulls=True).over(running)).withColumn(
        "first_update", F.min(F.when(F.col("kind") == 0, F.col("seq"))).over(Window.partitionBy("authority_id", "entity_id")))
    out = merged.filter((F.col("kind") == 1) & (F.col("seq") >= F.col("first_update")))
    return out.select(
        "authority_id", "entity_id", "trip_id", F.col("st_seq").alias("stop_sequence"), "stop_id",
        F.col("gov.delay").alias("propagated_delay"), F.when(F.col("gov.delay").isNotNull(), F.col("gov.source")).cast("bigint").alias("source_sequence"),
    )


# Reference SQL (DuckDB dialect, archive tables registered as views) stating
# what the fetch-log, feed-health and registry jobs return.

FEED_FETCH_LOG_SQL = """
WITH counts AS (
    SELECT snapshot_id, count(DISTINCT entity_pos) AS n FROM rt_entities GROUP BY snapshot_id
), endpoint_rows AS (
    SELECT source_id, unnest(endpoints) AS e FROM feed_sources WHERE endpoints IS NOT NULL
), endpoint_entity AS (
    SELECT source_id, e.endpoint AS endpoint, min(e.entity) AS entity_type FROM endpoint_rows GROUP BY ALL
)
SELECT s.snapshot_id, s.source_id AS authority_id, s.endpoint, ee.entity_type, s.landed_at AS fetched_at,
       CASE WHEN s.header IS NOT NULL THEN nullif(struct_extract(s.header, 'timestamp'), 0) END AS feed_timestamp,
       CASE WHEN s.header IS NOT NULL THEN nullif(struct_extract(s.header, 'gtfs_realtime_version'), '') END
           AS feed_version,
       CASE WHEN s.header IS NOT NULL THEN coalesce(c.n, 0) ELSE 0 END AS entity_count,
       CASE WHEN s.header IS NOT NULL THEN 1 ELSE 0 END AS status
FROM rt_snapshots s
LEFT JOIN counts c USING (snapshot_id)
LEFT JOIN endpoint_entity ee ON ee.source_id = s.source_id AND ee.endpoint = s.endpoint
"""

FEED_HEALTH_SQL = """
WITH s AS (
    SELECT source_id, endpoint, landed_at, landed_path, header IS NULL AS failed,
           CASE WHEN header IS NOT NULL THEN struct_extract(header, 'timestamp') END AS ts
    FROM rt_snapshots
), w AS (
    SELECT *,
           max(ts) OVER (PARTITION BY source_id, endpoint ORDER BY landed_at, landed_path
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
           epoch_us(landed_at) - lag(epoch_us(landed_at)) OVER (PARTITION BY source_id, endpoint
                                                                ORDER BY landed_at, landed_path) AS gap
    FROM s
)
SELECT source_id, endpoint, count(*) AS snapshots,
       count(*) FILTER (WHERE failed) AS failed,
       count(*) FILTER (WHERE NOT failed AND ts <= prev_max) AS stale,
       count(*) FILTER (WHERE NOT failed AND epoch_us(landed_at) > (ts + 30) * 1000000) AS late,
       coalesce(max(gap) / 1e6, 0.0) AS max_gap_seconds
FROM w GROUP BY source_id, endpoint
"""

AUTHORITY_REGISTRY_SQL = """
SELECT min(source_id) AS authority_id, authority, arg_min(url, source_id) AS url
FROM feed_sources WHERE kind = 'realtime' GROUP BY authority
"""


def schedule_coverage(log: DataFrame, trips: DataFrame, services: DataFrame, tz: str = "UTC") -> DataFrame:
    """Scheduled trips per agency, route and service date, and how many of them
    received at least one realtime trip update.

    A trip update names its service date by ``start_date``; without one it
    counts for the landing date in ``tz``.  Realtime matches the timetable by
    ``trip_id``, as the ETA does.  Only service dates the realtime archive
    reports on are listed, so days before or after the archive do not show as
    uncovered.  The observed side is reduced to distinct (trip, date) pairs
    before the join; the scheduled side is trips times running dates.
    """
    tu = R.of_kind(log, "trip_update")
    observed = tu.select(
        F.col("trip_update.trip.trip_id").alias("trip_id"),
        F.coalesce(
            F.try_to_date(F.col("trip_update.trip.start_date"), "yyyyMMdd"),
            F.to_date(F.convert_timezone(None, F.lit(tz), F.col("landed_at").cast("timestamp_ntz"))),
        ).alias("service_date"),
    ).filter(F.col("trip_id").isNotNull() & F.col("service_date").isNotNull()).distinct()
    reported_dates = observed.select("service_date").distinct()
    scheduled = (
        trips.select("agency_id", "route_id", "service_id", "trip_id")
        .join(services.select("service_id", "service_date").join(reported_dates, "service_date", "left_semi"),
              "service_id")
        .select("agency_id", "route_id", "trip_id", "service_date")
        .distinct()
    )
    seen = observed.withColumn("seen", F.lit(True))
    return (
        scheduled.join(seen, ["trip_id", "service_date"], "left")
        .groupBy("agency_id", "route_id", "service_date")
        .agg(F.count("*").alias("scheduled_trips"), F.count_if(F.col("seen")).alias("covered_trips"))
        .withColumn("coverage", F.col("covered_trips") / F.col("scheduled_trips"))
    )
