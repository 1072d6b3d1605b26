"""Earliest arrivals by timetable from a stop, changing trips as needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import timeparse as T
from farebox.sources.sinks import stored

STOP = ["agency_id", "stop_id"]


def busiest_stops(calls: DataFrame) -> DataFrame:
    """Each agency's stop with the most calls; of equal ones the first by id."""
    counted = calls.groupBy(*STOP).agg(F.count("*").alias("n"))
    return counted.groupBy("agency_id").agg(F.min_by("stop_id", F.struct(-F.col("n"), "stop_id")).alias("origin_stop_id"))


def earliest_arrivals(trips: DataFrame, stop_times: DataFrame, start_seconds: int, work_dir: str) -> DataFrame:
    """How early every stop can be reached from the busiest stop of its agency.

    Each round lets travellers ride one more trip: a trip can be left at a stop
    if an earlier stop of it could be boarded in time, which a running minimum
    along the trip tells. Rounds end when no stop is reached earlier, so their
    number is that of the changes needed and not of the stops passed. The calls
    and the times of each round are stored below ``work_dir``.
    """
    calls = stored(stop_times.join(trips.select("trip_id", "agency_id"), "trip_id").select(
        "agency_id", "trip_id", "stop_sequence", "stop_id",
        F.when(~F.col("pickup_type").eqNullSafe(1), T.gtfs_time_seconds(F.col("departure_time"))).alias("departs"),
        F.when(~F.col("drop_off_type").eqNullSafe(1), T.gtfs_time_seconds(F.col("arrival_time"))).alias("arrives")), f"{work_dir}/calls")
    origins = stored(busiest_stops(calls), f"{work_dir}/origins")
    reached = origins.select("agency_id", F.col("origin_stop_id").alias("stop_id"), F.lit(start_seconds).cast("bigint").alias("at"))
    before = Window.partitionBy("trip_id").orderBy("stop_sequence").rowsBetween(Window.unboundedPreceding, -1)
    state, rounds = None, 0
    while True:
        boarded = F.min(F.when(F.col("departs") >= F.col("at"), F.col("departs"))).over(before)
        rides = calls.join(reached, STOP, "left").withColumn("boarded", boarded).filter("arrives >= boarded").select(
            *STOP, F.col("arrives").alias("at"))
        reached = stored(reached.unionByName(rides).groupBy(*STOP).agg(F.min("at").alias("at")), f"{work_dir}/round_{rounds}")
        # times only ever fall and stops are only ever added, so equal totals mean equal tables
        now = reached.agg(F.count("*"), F.sum("at")).first()
        if now == state:
            return reached.join(origins, "agency_id").select(
                "agency_id", "origin_stop_id", "stop_id", F.col("at").alias("arrival_seconds"))
        state, rounds = now, rounds + 1
