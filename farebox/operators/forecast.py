"""Forecast how late each call of the next day will be, from reported calls of earlier days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import timeparse as T

CALL = ["authority_id", "trip_id", "start_date", "stop_sequence"]


def made_calls(payloads: DataFrame, decoded: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Calls that decoded payloads report as made, with ``delay`` in seconds; of several reports of a call the latest counts.

    A stop update reports a call if its time has passed when the payload was made. Without a delay of its own, the
    schedule gives it; calls with neither are left out.
    """
    u = F.col("u")
    updates = decoded.join(payloads.select("payload_id", F.col("source_id").alias("authority_id")), "payload_id").select(
        "authority_id", "payload_id", F.col("header.timestamp").alias("made"), F.posexplode("entities").alias("entity_pos", "e")).select(
        "authority_id", "payload_id", "made", "entity_pos", F.col("e.trip_update.trip.trip_id").alias("trip_id"),
        F.col("e.trip_update.trip.start_date").alias("start_date"), F.posexplode("e.trip_update.stop_time_update").alias("update_pos", "u"))
    calls = updates.select("*", u["stop_sequence"].alias("stop_sequence"), u["arrival"]["time"].alias("time"), u["arrival"]["delay"].alias("delay")).where(
        "time != 0 AND time <= made AND trip_id IS NOT NULL AND stop_sequence IS NOT NULL").where(
        F.col("start_date").rlike("^[0-9]{8}$") & F.try_to_date("start_date", "yyyyMMdd").isNotNull())
    latest = calls.groupBy(*CALL).agg(F.max_by(F.struct("time", "delay"), F.struct("made", "payload_id", "entity_pos", "update_pos")).alias("r"))
    planned = stop_times.select("trip_id", F.col("stop_sequence").cast("bigint").alias("stop_sequence"), T.gtfs_time_seconds(F.col("arrival_time")).alias("planned"))
    midnight = F.unix_date(F.try_to_date("start_date", "yyyyMMdd")).cast("bigint") * 86400
    return latest.join(planned, ["trip_id", "stop_sequence"], "left").select(
        *CALL, F.coalesce(F.col("r.delay").cast("bigint"), F.col("r.time") - midnight - F.col("planned")).alias("delay")).dropna(subset=["delay"])


def arrival_forecast(calls: DataFrame) -> DataFrame:
    """The calls of the latest date with their actual delay and the one that earlier dates lead to expect.

    That is the median delay of the same call; for calls not seen before that of the trip, of the authority, or of all.
    Without an earlier date there is nothing to learn from, and no row. ``calls`` is read several times, so store it first.
    """
    latest = calls.agg(F.max("start_date")).first()[0]
    past, today = calls.where(F.col("start_date") < latest), calls.where(F.col("start_date") == latest)
    median = F.percentile_approx("delay", 0.5, 1000).cast("double")
    overall = past.agg(median).first()[0]
    out = today.withColumnRenamed("delay", "actual_delay")
    levels = (CALL[:2] + CALL[3:], CALL[:2], CALL[:1])
    for i, level in enumerate(levels):
        out = out.join(past.groupBy(*level).agg(median.alias(f"expected_{i}")), level, "left")
    expected = F.coalesce(*[f"expected_{i}" for i in range(len(levels))], F.lit(overall).cast("double"))
    return out.select(*CALL, "actual_delay", expected.alias("predicted_delay")).where(F.lit(overall is not None))
