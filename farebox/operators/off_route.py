"""Vehicles that leave the planned path of their trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.lookups import EARTH_RADIUS_M


def shape_segments(shapes: DataFrame) -> DataFrame:
    """One row per shape with its line as an array of segments: a start and the way to the next point, in radians.

    The last point is a segment of no length, so a shape of one point has a line too.
    """
    points = shapes.groupBy("agency_id", "shape_id").agg(F.sort_array(F.collect_list(F.struct(
        "shape_pt_sequence", F.radians(F.col("shape_pt_lat").cast("double")).alias("lat"),
        F.radians(F.col("shape_pt_lon").cast("double")).alias("lon")))).alias("points"))

    def segment(point: Column, i: Column) -> Column:
        after = F.coalesce(F.get("points", i + 1), point)
        return F.struct(point["lat"].alias("lat"), point["lon"].alias("lon"),
                        (after["lat"] - point["lat"]).alias("dlat"), (after["lon"] - point["lon"]).alias("dlon"))

    return points.select("agency_id", "shape_id", F.transform("points", segment).alias("segments"))


def distance_to_line(latitude: Column, longitude: Column, segments: Column) -> Column:
    """Metres from a position to the nearest point of a line, on a plane centred on the position."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    east = EARTH_RADIUS_M * F.cos(lat)
    plane = F.transform(segments, lambda s: F.struct(
        (east * (s["lon"] - lon)).alias("x"), (EARTH_RADIUS_M * (s["lat"] - lat)).alias("y"),
        (east * s["dlon"]).alias("dx"), (EARTH_RADIUS_M * s["dlat"]).alias("dy")))

    def nearest(s: Column) -> Column:
        length2 = s["dx"] * s["dx"] + s["dy"] * s["dy"]
        along = F.when(length2 > 0, -(s["x"] * s["dx"] + s["y"] * s["dy"]) / length2).otherwise(0.0)
        return F.struct(s.alias("s"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), along)).alias("t"))

    return F.array_min(F.transform(F.transform(plane, nearest), lambda n: F.hypot(
        n["s"]["x"] + n["t"] * n["s"]["dx"], n["s"]["y"] + n["t"] * n["s"]["dy"])))


def vehicle_off_route(log: DataFrame, trips: DataFrame, shapes: DataFrame, limit_m: float = 100.0) -> DataFrame:
    """Per trip and start date: position reports, how many lay over ``limit_m`` from the trip's shape, how far and when."""
    v = F.col("vehicle")
    reports = log.select(
        "authority_id", v["trip"]["trip_id"].alias("trip_id"), v["trip"]["start_date"].alias("start_date"),
        v["position"]["latitude"].cast("double").alias("latitude"), v["position"]["longitude"].cast("double").alias("longitude"),
        v["timestamp"].alias("timestamp")).dropna(subset=["trip_id", "latitude", "longitude"])
    lines = trips.select("trip_id", "agency_id", "shape_id").dropna()
    measured = reports.join(lines, "trip_id").join(shape_segments(shapes), ["agency_id", "shape_id"]).select(
        "authority_id", "trip_id", "start_date", "timestamp",
        distance_to_line(F.col("latitude"), F.col("longitude"), F.col("segments")).alias("distance"))
    off = F.col("distance") > limit_m
    return measured.groupBy("authority_id", "trip_id", "start_date").agg(
        F.count("*").alias("reports"), F.count_if(off).alias("off_route"), F.max("distance").alias("max_distance_m"),
        F.min(F.when(off, F.col("timestamp"))).alias("off_from"), F.max(F.when(off, F.col("timestamp"))).alias("off_until"))
