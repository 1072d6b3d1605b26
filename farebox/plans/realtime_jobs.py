"""Realtime jobs over a landed archive: each takes ``(spark, data_dir)``.

They read ``rt_snapshots`` and ``rt_entities`` (plus ``feed_sources`` where
the source catalog is needed) and return a DataFrame; nothing is collected.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import analytics as A
from farebox.operators import realtime as R
from farebox.operators import state as S
from farebox.session import new_run_dir
from farebox.sources.archive import open_archive
from farebox.sources.sinks import stored


def _log(spark: SparkSession, data_dir: str, distinct: bool = True, kind: str | None = None) -> DataFrame:
    a = open_archive(spark, data_dir)
    return R.entity_log(a.rt_snapshots, a.rt_entities, distinct=distinct, kind=kind)


def rt_entity_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.dispatch(_log(spark, data_dir)).select(*R.ID_COLUMNS, "kind")


def vehicle_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.vehicle_flatten(_log(spark, data_dir, kind="vehicle"))


def trip_update_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.trip_update_flatten(_log(spark, data_dir, kind="trip_update"))


def alert_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.alert_flatten(_log(spark, data_dir, kind="alert"))


def carriage_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.carriage_explode(_log(spark, data_dir, kind="vehicle"))


def stop_time_update_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.stop_time_update_explode(_log(spark, data_dir, kind="trip_update"))


def alert_period_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.alert_period_explode(_log(spark, data_dir, kind="alert"))


def alert_entity_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.alert_entity_explode(_log(spark, data_dir, kind="alert"))


def alert_translation_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.alert_translation_unpivot(_log(spark, data_dir, kind="alert"))


# --- current state ---------------------------------------------------------

def vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.vehicle_state(_log(spark, data_dir, distinct=False))


def trip_update_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.trip_update_state(_log(spark, data_dir, distinct=False))


def alert_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.alert_state(_log(spark, data_dir, distinct=False))


def vehicle_positions_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.vehicle_positions_current(vehicle_state(spark, data_dir))


def carriage_details_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.carriage_details_current(vehicle_state(spark, data_dir))


def trip_updates_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.trip_updates_current(trip_update_state(spark, data_dir))


def stop_time_updates_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stop_time_updates_current(trip_update_state(spark, data_dir))


def alerts_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.alerts_current(alert_state(spark, data_dir))


def alert_periods_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.alert_periods_current(alert_state(spark, data_dir))


def alert_selectors_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.alert_selectors_current(alert_state(spark, data_dir))


def alert_translations_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.alert_translations_current(alert_state(spark, data_dir))


def state_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.state_lineage(_log(spark, data_dir, distinct=False))


def tombstone_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.tombstone_state(_log(spark, data_dir, distinct=False))


def vehicles_in_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    a = open_archive(spark, data_dir)
    return S.vehicles_in_latest_snapshot(a.rt_snapshots, a.rt_entities)


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply deletions to current state: tombstoned keys lose their rows, children and ETAs,
    and references to snapshots that failed to decode are nulled.  Returns rows kept per
    authority and table."""
    from farebox.plans.eta_jobs import compute_live_eta

    a = open_archive(spark, data_dir)
    log = R.entity_log(a.rt_snapshots, a.rt_entities, distinct=False)
    vehicles, trips, alerts = S.vehicle_state(log), S.trip_update_state(log), S.alert_state(log)
    tables = {
        "vehicle_positions": S.vehicle_positions_current(vehicles),
        "vehicle_carriage_details": S.carriage_details_current(vehicles),
        "trip_updates": S.trip_updates_current(trips),
        "stop_time_updates": S.stop_time_updates_current(trips),
        "alerts": S.alerts_current(alerts),
        "alert_active_periods": S.alert_periods_current(alerts),
        "alert_informed_entities": S.alert_selectors_current(alerts),
        "alert_translations": S.alert_translations_current(alerts),
        "live_eta": compute_live_eta(spark, data_dir),
    }
    failed = a.rt_snapshots.filter(F.col("header").isNull()).select("snapshot_id")
    kept = S.cascade_delete(tables, S.deleted_keys(log), failed)
    parts = [df.groupBy("authority_id").agg(F.count("*").alias("rows")).select(
        "authority_id", F.lit(name).alias("table_name"), "rows") for name, df in kept.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_deletion(spark: SparkSession, data_dir: str, before: datetime = datetime(2024, 3, 4, 9, 30, tzinfo=timezone.utc),
                  out_dir: str | None = None) -> DataFrame:
    """Delete the fetches that landed before an instant, but not what they brought.

    Writes the fetch log without them and the three current-state tables, whose references to them become null,
    below ``out_dir``. Returns the reference of every row of these tables.
    """
    a = open_archive(spark, data_dir)
    out_dir = out_dir or new_run_dir(spark, "feed_deletion")
    fetches = A.feed_fetch_log(a.rt_snapshots, a.rt_entities, a.feed_sources)
    old = F.col("fetched_at") < F.timestamp_seconds(F.lit(int(before.timestamp())))
    stored(fetches.where(~F.coalesce(old, F.lit(False))), f"{out_dir}/feed_fetches")
    deleted = a.rt_snapshots.withColumnRenamed("landed_at", "fetched_at").where(old).select("snapshot_id")
    log = R.entity_log(a.rt_snapshots, a.rt_entities, distinct=False)
    tables = {"vehicle": ("vehicle_positions", S.vehicle_positions_current(S.vehicle_state(log))),
              "trip_update": ("trip_updates", S.trip_updates_current(S.trip_update_state(log))),
              "alert": ("alerts", S.alerts_current(S.alert_state(log)))}
    kept = [stored(S.without_fetches(table, deleted), f"{out_dir}/{name}").select(F.lit(kind).alias("kind"), *S.KEY, "last_snapshot_id")
            for kind, (name, table) in tables.items()]
    return kept[0].unionByName(kept[1]).unionByName(kept[2])
