"""Trips of a timetable that can't run as written, through errors that no single row shows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import timeparse as T
from farebox.operators.off_route import distance_to_line, shape_segments


def timetable_audit(trips: DataFrame, stop_times: DataFrame, stops: DataFrame, shapes: DataFrame, services: DataFrame,
                    limit_m: float = 100.0) -> DataFrame:
    """One row per trip and finding, with the lowest stop sequence at fault where a stop is.

    * ``few_stops``: fewer than two stop times; ``no_service``: the service runs on no date;
    * ``untimed_end``: the first or last stop time has no time;
    * ``backwards``: a time is lower than the one before it, read in stop order, arrival before departure;
    * ``off_shape``: a stop lies over ``limit_m`` metres from the trip's shape;
    * ``block_overlap``: another trip of the block is under way at the same time on a common date.
    """
    calls = stop_times.select("trip_id", "stop_sequence", "stop_id", T.gtfs_time_seconds(F.col("arrival_time")).alias("arrival"),
                              T.gtfs_time_seconds(F.col("departure_time")).alias("departure")).join(trips.select("trip_id"), "trip_id", "left_semi")
    order = Window.partitionBy("trip_id").orderBy("stop_sequence")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    before = F.last(F.coalesce("departure", "arrival"), ignorenulls=True).over(earlier)
    at_end = F.lag("stop_sequence").over(order).isNull() | F.lead("stop_sequence").over(order).isNull()
    marked = calls.select("*", at_end.alias("at_end"), before.alias("before"))
    untimed = F.col("at_end") & F.coalesce("arrival", "departure").isNull()
    backwards = (F.col("arrival") < F.col("before")) | (F.col("departure") < F.coalesce("arrival", "before"))
    per_trip = marked.groupBy("trip_id").agg(
        F.count("*").alias("calls"), F.min(F.when(untimed, F.col("stop_sequence"))).alias("untimed_end"),
        F.min(F.when(backwards, F.col("stop_sequence"))).alias("backwards"),
        F.min(F.least("arrival", "departure")).alias("start"), F.max(F.greatest("arrival", "departure")).alias("end"))

    def found(rows: DataFrame, finding: str, sequence=None) -> DataFrame:
        at = F.lit(None) if sequence is None else F.col(sequence)
        return rows.select("trip_id", F.lit(finding).alias("finding"), at.cast("int").alias("stop_sequence"))

    few = trips.join(per_trip, "trip_id", "left").where("coalesce(calls, 0) < 2")
    idle = trips.join(services, "service_id", "left_anti")
    out = found(few, "few_stops").unionByName(found(idle, "no_service"))
    for finding in ("untimed_end", "backwards"):
        out = out.unionByName(found(per_trip.where(F.col(finding).isNotNull()), finding, finding))
    return out.unionByName(found(_off_shape(trips, calls, stops, shapes, limit_m), "off_shape", "stop_sequence")).unionByName(
        found(_block_overlaps(trips, per_trip, services), "block_overlap"))


def _off_shape(trips: DataFrame, calls: DataFrame, stops: DataFrame, shapes: DataFrame, limit_m: float) -> DataFrame:
    """The first stop of each trip that is away from its shape; trips that share a shape share the measuring."""
    shape = ["agency_id", "shape_id"]
    served = calls.join(trips.select("trip_id", *shape).dropna(), "trip_id")
    away = served.select(*shape, "stop_id").distinct().join(stops.select("stop_id", "stop_lat", "stop_lon"), "stop_id").join(shape_segments(shapes), shape)
    away = away.where(distance_to_line(F.col("stop_lat").cast("double"), F.col("stop_lon").cast("double"), F.col("segments")) > limit_m)
    return served.join(away.select(*shape, "stop_id"), [*shape, "stop_id"], "left_semi").groupBy("trip_id").agg(F.min("stop_sequence").alias("stop_sequence"))


def _block_overlaps(trips: DataFrame, spans: DataFrame, services: DataFrame) -> DataFrame:
    """Trips under way at the same time as another one of their block.

    Dates on which a block's same services run need to be looked at only once.
    """
    block = ["agency_id", "block_id"]
    timed = trips.select("trip_id", *block, "service_id").dropna().join(spans.where("start < end").select("trip_id", "start", "end"), "trip_id")
    days = timed.select(*block, "service_id").distinct().join(services, "service_id").groupBy(*block, "service_date").agg(
        F.array_sort(F.collect_set("service_id")).alias("running")).select(*block, "running").distinct()
    x = days.select("*", F.explode("running").alias("service_id")).join(timed, [*block, "service_id"])
    order = Window.partitionBy(*block, "running").orderBy("start", "trip_id")
    earlier = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    x = x.select("trip_id", "start", "end", earlier.alias("earlier"), F.lead("start").over(order).alias("next"))
    return x.where("earlier > start OR next < end").select("trip_id").distinct()
