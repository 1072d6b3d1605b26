"""Read-side views over current state and the loaded timetable.

These are the reads the ETA and state tables are indexed for: alerts by what
they name, vehicles and trip updates by route, stop updates and stop times
by stop, trips by route and service, shapes by agency, service days and a
timetable departures board.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import labels as L
from farebox.functions import timeparse as T


def alerts_by_selector(alerts: DataFrame, selectors: DataFrame) -> DataFrame:
    """One row per (selector type, value, alert) for every agency, route, stop and trip named."""
    named = selectors.select(
        "authority_id", "entity_id",
        F.explode(F.array(
            F.struct(F.lit("agency").alias("selector_type"), F.col("agency_selector").alias("selector_value")),
            F.struct(F.lit("route").alias("selector_type"), F.col("route_id").alias("selector_value")),
            F.struct(F.lit("stop").alias("selector_type"), F.col("stop_id").alias("selector_value")),
            F.struct(F.lit("trip").alias("selector_type"), F.col("trip_id").alias("selector_value")),
        )).alias("s"),
    ).select("s.*", "authority_id", "entity_id").filter(F.col("selector_value").isNotNull()).distinct()
    return named.join(alerts.select("authority_id", "entity_id", "header_text", "effect"),
                      ["authority_id", "entity_id"], "inner").select(
        "selector_type", "selector_value", "authority_id", "entity_id", "header_text", "effect")


def active_alerts_at(alerts: DataFrame, periods: DataFrame, instant: int) -> DataFrame:
    """Alerts active at epoch second ``instant``; an alert without periods is always active."""
    t = F.lit(instant)
    per_alert = periods.groupBy("authority_id", "entity_id").agg(
        F.count("*").cast("int").alias("periods"),
        F.bool_or(
            (F.col("start_time").isNull() | (F.col("start_time") <= t))
            & (F.col("end_time").isNull() | (t < F.col("end_time")))
        ).alias("hit"),
    )
    x = alerts.join(per_alert, ["authority_id", "entity_id"], "left")
    return x.filter(F.col("periods").isNull() | F.col("hit")).select(
        "authority_id", "entity_id", "cause", "effect", "header_text",
        F.coalesce("periods", F.lit(0)).cast("int").alias("periods"),
    )


def alert_language_select(translations: DataFrame, language: str = "es", default_language: str = "en") -> DataFrame:
    """The translation to show per alert text field for a requested language.

    Order: the first whose language equals the requested one, else the first
    in the default language, else the first without a language, else the
    first.  Codes compare case-insensitively after trimming.
    """
    lang = F.lower(F.trim(F.col("language")))
    tier = (
        F.when(lang == language.strip().lower(), 0)
        .when(lang == default_language.strip().lower(), 1)
        .when(F.col("language").isNull(), 2)
        .otherwise(3)
    )
    return translations.groupBy("authority_id", "entity_id", "field_name").agg(
        F.min_by(F.struct("translation_pos", F.col("language").alias("chosen_language"), "text_value"),
                 F.struct(tier, F.col("translation_pos"))).alias("c")
    ).select("authority_id", "entity_id", "field_name", "c.*")


def vehicles_by_route(vehicles: DataFrame, trip_updates: DataFrame) -> DataFrame:
    cols = ["authority_id", "entity_id", "route_id", "trip_id", "updated_at"]
    v = vehicles.select(F.lit("vehicle").alias("kind"), *cols)
    t = trip_updates.select(F.lit("trip_update").alias("kind"), *cols)
    return v.unionByName(t).filter(F.col("route_id").isNotNull() | F.col("trip_id").isNotNull())


def stop_updates_by_stop(stop_updates: DataFrame) -> DataFrame:
    return stop_updates.filter(F.col("stop_id").isNotNull()).groupBy("authority_id", "stop_id").agg(
        F.count("*").alias("updates"),
        F.count_distinct("entity_id").alias("trips"),
        F.min(F.nullif(F.col("arrival_time"), F.lit(0))).alias("earliest_arrival_time"),
    )


def code_labels(vehicles: DataFrame) -> DataFrame:
    """Current vehicles per status, congestion and occupancy code, with code names."""
    rows = vehicles.select(F.explode(F.array(
        F.struct(F.lit("current_status").alias("code_type"), F.col("current_status").alias("code")),
        F.struct(F.lit("congestion_level").alias("code_type"), F.col("congestion_level").alias("code")),
        F.struct(F.lit("occupancy_status").alias("code_type"), F.col("occupancy_status").alias("code")),
    )).alias("c")).select("c.*").filter(F.col("code").isNotNull())
    counts = rows.groupBy("code_type", "code").agg(F.count("*").alias("vehicles"))
    label = (
        F.when(F.col("code_type") == "current_status", L.label("current_status", F.col("code")))
        .when(F.col("code_type") == "congestion_level", L.label("congestion_level", F.col("code")))
        .otherwise(L.label("occupancy_status", F.col("code")))
    )
    return counts.select("code_type", F.col("code").cast("int").alias("code"), label.alias("label"), "vehicles")


def stop_time_seconds(stop_times: DataFrame) -> DataFrame:
    return stop_times.select(
        "trip_id", "stop_sequence",
        T.gtfs_time_seconds(F.col("arrival_time")).alias("arrival_seconds"),
        T.gtfs_time_seconds(F.col("departure_time")).alias("departure_seconds"),
    )


def timetable_by_stop(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    st = stop_times.select("stop_id", "trip_id", T.gtfs_time_seconds(F.col("arrival_time")).alias("arr"))
    tr = trips.select(F.col("trip_id").alias("_trip_id"), "route_id", "agency_id")
    x = st.join(tr, F.col("trip_id") == F.col("_trip_id"), "left")
    route = F.when(F.col("_trip_id").isNotNull(), F.struct("route_id", "agency_id"))
    return x.groupBy("stop_id").agg(
        F.count("*").alias("stop_times"),
        F.count_distinct("trip_id").alias("trips"),
        F.count_distinct(route).alias("routes"),
        F.min("arr").alias("first_arrival"),
    )


def trips_by_route_service(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Trips per route and service, with the stop times they schedule.

    Stop times are counted per trip before the join, so the join is one row
    per trip on both sides.
    """
    per_trip = stop_times.groupBy("trip_id").agg(F.count("*").alias("n"))
    x = trips.join(per_trip, "trip_id", "left")
    return x.groupBy("agency_id", "route_id", "service_id").agg(
        F.count("*").alias("trips"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("stop_times"),
    )


EARTH_RADIUS_M = 6_371_000.0


def shape_lengths(shapes: DataFrame) -> DataFrame:
    """Point count and haversine length along each shape's points in sequence order."""
    w = Window.partitionBy("agency_id", "shape_id").orderBy("shape_pt_sequence")
    lat = F.radians(F.col("shape_pt_lat").cast("double"))
    lon = F.radians(F.col("shape_pt_lon").cast("double"))
    x = shapes.select("agency_id", "shape_id", "shape_pt_sequence", "shape_dist_traveled",
                      lat.alias("lat"), lon.alias("lon"))
    x = x.withColumn("plat", F.lag("lat").over(w)).withColumn("plon", F.lag("lon").over(w))
    a = (F.pow(F.sin((F.col("lat") - F.col("plat")) / 2), 2)
         + F.cos("plat") * F.cos("lat") * F.pow(F.sin((F.col("lon") - F.col("plon")) / 2), 2))
    seg = 2 * EARTH_RADIUS_M * F.asin(F.sqrt(a))
    return x.withColumn("seg", seg).groupBy("agency_id", "shape_id").agg(
        F.count("*").alias("points"),
        F.coalesce(F.sum("seg"), F.lit(0.0)).alias("length_m"),
        F.max("shape_dist_traveled").alias("max_dist_traveled"),
    )


_WEEKDAY_FLAGS = ["sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday"]


def service_days(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Every date each service runs: calendar range and weekday flags, plus added
    dates, minus removed dates."""
    # A range that ends before it starts has no days (sequence would count down).
    days = calendar.filter(F.col("start_date") <= F.col("end_date")).select(
        "service_id", F.explode(F.sequence("start_date", "end_date")).alias("service_date"),
        F.array(*[F.col(d) for d in _WEEKDAY_FLAGS]).alias("flags"),
    )
    regular = days.filter(F.element_at("flags", F.dayofweek("service_date")) == 1).select("service_id", "service_date")
    removed = calendar_dates.filter(F.col("exception_type") == 2).select("service_id", F.col("date").alias("service_date"))
    added = calendar_dates.filter(F.col("exception_type") == 1).select("service_id", F.col("date").alias("service_date"))
    return regular.join(removed, ["service_id", "service_date"], "left_anti").unionByName(added).distinct()


def stop_departures_window(stop_times: DataFrame, trips: DataFrame, routes: DataFrame, services: DataFrame,
                           service_date: date, start: datetime, end: datetime) -> DataFrame:
    """Scheduled departures on ``service_date`` within ``[start, end)`` wall-clock time."""
    running = services.filter(F.col("service_date") == F.lit(service_date)).select("service_id").distinct()
    tr = trips.join(running, "service_id", "left_semi").select(
        F.col("trip_id").alias("_trip_id"), "route_id", "agency_id", "trip_headsign")
    midnight = F.lit(service_date).cast("timestamp_ntz")
    st = stop_times.filter(~F.col("pickup_type").eqNullSafe(1)).select(
        "trip_id", "stop_sequence", "stop_id",
        T.add_seconds(midnight, T.gtfs_time_seconds(F.col("departure_time"))).alias("departure"),
    ).filter(F.col("departure").isNotNull())
    st = st.filter((F.col("departure") >= F.lit(start).cast("timestamp_ntz"))
                   & (F.col("departure") < F.lit(end).cast("timestamp_ntz")))
    x = st.join(tr, F.col("trip_id") == F.col("_trip_id"), "inner")
    r = routes.select(F.col("route_id").alias("_r_route_id"), F.col("agency_id").alias("_r_agency_id"),
                      "route_short_name")
    x = x.join(r, (F.col("route_id") == F.col("_r_route_id")) & (F.col("agency_id") == F.col("_r_agency_id")), "left")
    return x.select("stop_id", "departure", "trip_id", "stop_sequence", "route_id", "route_short_name",
                    "trip_headsign")


def realtime_by_authority(sources: DataFrame, vehicles: DataFrame, trip_updates: DataFrame,
                          stop_updates: DataFrame, alerts: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Counts of current state per realtime authority and its latest successful fetch."""
    base = sources.filter(F.col("kind") == "realtime").select(F.col("source_id").alias("authority_id"), "authority")

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("authority_id").agg(F.count("*").alias(name))

    x = base
    for df, name in ((vehicles, "vehicles"), (trip_updates, "trip_updates"),
                     (stop_updates, "stop_updates"), (alerts, "alerts")):
        x = x.join(count(df, name), "authority_id", "left")
    last = fetch_log.filter(F.col("status") == 1).groupBy("authority_id").agg(F.max("fetched_at").alias("last_fetch"))
    x = x.join(last, "authority_id", "left")
    return x.select(
        "authority_id", "authority",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("vehicles", "trip_updates", "stop_updates", "alerts")],
        "last_fetch",
    )
