"""Current state of realtime entities, derived from the append-only entity log.

A key is ``(authority_id, entity_id)`` per entity kind.  The occurrence latest
in arrival order wins and supplies every column, NULLs included; feed and
entity timestamps are not compared, deletion flags are ignored and keys that
leave the feed stay.  This is one ``groupBy(key).agg(max_by(..., ord))``:
partial aggregation runs before the shuffle, so a key that occurs in every
poll costs one row per map task, not one per occurrence.

Child lists stay arrays on the winning row and are exploded after the
aggregation:

* carriages and stop-time updates are replaced only by a newer non-empty
  list (the latest occurrence whose list is non-empty wins);
* alert periods, selectors and translations always come from the latest
  occurrence, so an empty list clears them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators import realtime as R

KEY = ["authority_id", "entity_id"]


def _latest(cols: list[Column], name: str, order: Column | None = None) -> Column:
    return F.max_by(F.struct(*cols), order if order is not None else F.col("ord")).alias(name)


def _latest_nonempty(list_col: Column, name: str) -> Column:
    payload = F.struct(list_col.alias("items"), F.col("snapshot_id").alias("snapshot_id"), F.col("ord").alias("ord"))
    return F.max_by(payload, F.when(F.size(list_col) > 0, F.col("ord"))).alias(name)


def _lineage() -> list[Column]:
    return [
        F.col("snapshot_id").alias("last_snapshot_id"),
        F.col("landed_at").alias("updated_at"),
        F.col("ord").alias("last_ord"),
    ]


VEHICLE_COLUMNS = [
    "vehicle_id", "vehicle_label", "trip_id", "route_id", "direction_id", "start_time", "start_date",
    "schedule_relationship", "latitude", "longitude", "bearing", "speed", "odometer",
    "current_stop_sequence", "stop_id", "current_status", "congestion_level", "occupancy_status",
    "occupancy_percentage", "timestamp",
]

TRIP_UPDATE_COLUMNS = [
    "trip_id", "route_id", "direction_id", "start_time", "start_date", "schedule_relationship",
    "vehicle_id", "vehicle_label", "timestamp", "delay",
]

ALERT_COLUMNS = ["cause", "effect", "severity_level", *R.TEXT_FIELDS]


def vehicle_state(log: DataFrame, presence: str = R.LOADER) -> DataFrame:
    """Latest vehicle row per key plus the latest non-empty carriage list."""
    vehicles = R.of_kind(log, "vehicle")
    agg = vehicles.groupBy(*KEY).agg(
        _latest([*R.vehicle_columns(presence), *_lineage()], "v"),
        _latest_nonempty(F.col("vehicle.multi_carriage_details"), "c"),
    )
    return agg.select(
        *KEY, "v.*",
        F.col("c.items").alias("carriages"),
        F.col("c.snapshot_id").alias("carriages_snapshot_id"),
        F.col("c.ord").alias("carriages_ord"),
    )


def trip_update_state(log: DataFrame, presence: str = R.LOADER) -> DataFrame:
    """Latest trip-update row per key plus the latest non-empty stop list."""
    trips = R.of_kind(log, "trip_update")
    agg = trips.groupBy(*KEY).agg(
        _latest([*R.trip_update_columns(presence), *_lineage()], "t"),
        _latest_nonempty(F.col("trip_update.stop_time_update"), "s"),
    )
    return agg.select(
        *KEY, "t.*",
        F.col("s.items").alias("stop_updates"),
        F.col("s.snapshot_id").alias("stop_updates_snapshot_id"),
        F.col("s.ord").alias("stop_updates_ord"),
    )


def alert_state(log: DataFrame) -> DataFrame:
    """Latest alert row per key with that occurrence's child lists."""
    alerts = R.of_kind(log, "alert")
    a = F.col("alert")
    agg = alerts.groupBy(*KEY).agg(
        _latest([
            *R.alert_columns(), *_lineage(),
            a.getField("active_period").alias("periods"),
            a.getField("informed_entity").alias("selectors"),
            R.translations_column(a).alias("translations"),
        ], "a"),
    )
    return agg.select(*KEY, "a.*")


def vehicle_positions_current(state: DataFrame) -> DataFrame:
    return state.select(*KEY, *VEHICLE_COLUMNS, "last_snapshot_id", "updated_at")


def trip_updates_current(state: DataFrame) -> DataFrame:
    return state.select(*KEY, *TRIP_UPDATE_COLUMNS, "last_snapshot_id", "updated_at")


def alerts_current(state: DataFrame) -> DataFrame:
    return state.select(*KEY, *ALERT_COLUMNS, "last_snapshot_id", "updated_at")


def carriage_details_current(state: DataFrame) -> DataFrame:
    keyed = state.select(*KEY, "carriages", F.col("carriages_snapshot_id").alias("source_snapshot_id"))
    return R.explode_carriages(keyed, keys=[*KEY, "source_snapshot_id"]).select(
        *KEY, "carriage_sequence", "carriage_id", "label", "occupancy_status", "occupancy_percentage",
        "source_snapshot_id",
    )


def stop_time_updates_current(state: DataFrame, presence: str = R.LOADER) -> DataFrame:
    keyed = state.select(*KEY, "stop_updates", F.col("stop_updates_snapshot_id").alias("source_snapshot_id"))
    return R.explode_stop_updates(keyed, keys=[*KEY, "source_snapshot_id"], presence=presence).select(
        *KEY, "update_pos", "stop_sequence", "stop_id", "arrival_delay", "arrival_time",
        "arrival_uncertainty", "departure_delay", "departure_time", "departure_uncertainty",
        "schedule_relationship", "stop_headsign", "assigned_stop_id", "source_snapshot_id",
    )


def alert_periods_current(state: DataFrame) -> DataFrame:
    return R.explode_periods(state.select(*KEY, "periods"), keys=KEY)


def alert_selectors_current(state: DataFrame) -> DataFrame:
    return R.explode_selectors(state.select(*KEY, "selectors"), keys=KEY)


def alert_translations_current(state: DataFrame) -> DataFrame:
    return R.explode_translations(state.select(*KEY, "translations"), keys=KEY).select(
        *KEY, "field_name", "translation_pos", "language", "text_value", "image_url", "image_media_type",
    )


def state_lineage(log: DataFrame) -> DataFrame:
    """First and last snapshot of every current key and how often it occurred."""
    dispatched = R.dispatch(log).filter(F.col("kind").isNotNull())
    return dispatched.groupBy("kind", *KEY).agg(
        F.min_by("snapshot_id", "ord").alias("first_snapshot_id"),
        F.max_by("snapshot_id", "ord").alias("last_snapshot_id"),
        F.max_by("landed_at", "ord").alias("updated_at"),
        F.countDistinct("snapshot_id", "entity_pos").alias("occurrences"),
    )


def tombstone_state(log: DataFrame) -> DataFrame:
    """Current vehicle and trip-update keys whose latest occurrence is not a deletion.

    Every occurrence counts for the deletion flag, bare tombstones included;
    a later occurrence without the flag revives the key.
    """
    kind = R.entity_kind()
    agg = log.groupBy(*KEY).agg(
        F.max_by(F.coalesce(F.col("is_deleted"), F.lit(False)), "ord").alias("deleted"),
        F.max_by("snapshot_id", F.when(kind == "vehicle", F.col("ord"))).alias("vehicle_snapshot"),
        F.max_by("snapshot_id", F.when(kind == "trip_update", F.col("ord"))).alias("trip_update_snapshot"),
    ).filter(~F.col("deleted"))
    rows = agg.select(
        *KEY,
        F.explode(F.array(
            F.struct(F.lit("vehicle").alias("kind"), F.col("vehicle_snapshot").alias("last_snapshot_id")),
            F.struct(F.lit("trip_update").alias("kind"), F.col("trip_update_snapshot").alias("last_snapshot_id")),
        )).alias("k"),
    )
    return rows.filter(F.col("k.last_snapshot_id").isNotNull()).select(
        F.col("k.kind").alias("kind"), *KEY, F.col("k.last_snapshot_id").alias("last_snapshot_id"),
    )


def vehicles_in_latest_snapshot(snapshots: DataFrame, entities: DataFrame) -> DataFrame:
    """Vehicles of each authority's latest decoded vehicle-positions snapshot.

    The snapshot is treated as the full data set; a repeated entity id keeps
    its highest position.
    """
    latest = (
        snapshots.filter((F.col("endpoint") == "vehiclepositions") & F.col("header").isNotNull())
        .groupBy("source_id")
        .agg(F.max_by("snapshot_id", R.arrival_order(entity_pos=None)).alias("snapshot_id"))
    )
    chosen = entities.join(latest.select("snapshot_id"), "snapshot_id", "left_semi")
    log = R.entity_log(snapshots, chosen, distinct=False)
    flat = R.vehicle_flatten(log)
    best = flat.groupBy("authority_id", "entity_id").agg(
        F.max_by(F.struct("snapshot_id", "vehicle_id", "trip_id", "latitude", "longitude",
                          "current_status", "timestamp"), "entity_pos").alias("v"),
    )
    return best.select("authority_id", "entity_id", "v.*")


def _merge(prev: DataFrame, batch: DataFrame, list_prefix: str | None) -> DataFrame:
    """Combine two state tables of the same kind as if built from both logs.

    The main row follows ``last_ord``; a kept-if-non-empty child list follows
    its own order column, so merging is independent of which side came first.
    """
    both = prev.unionByName(batch.select(*prev.columns))
    list_cols = [f"{list_prefix}", f"{list_prefix}_snapshot_id", f"{list_prefix}_ord"] if list_prefix else []
    main = [c for c in prev.columns if c not in KEY + list_cols]
    aggs = [F.max_by(F.struct(*main), "last_ord").alias("m")]
    if list_prefix:
        aggs.append(F.max_by(F.struct(*list_cols), F.col(f"{list_prefix}_ord")).alias("c"))
    merged = both.groupBy(*KEY).agg(*aggs)
    return merged.select(*KEY, "m.*", *(["c.*"] if list_prefix else [])).select(*prev.columns)


def merge_vehicle_state(prev: DataFrame, batch: DataFrame) -> DataFrame:
    return _merge(prev, batch, "carriages")


def merge_trip_update_state(prev: DataFrame, batch: DataFrame) -> DataFrame:
    return _merge(prev, batch, "stop_updates")


def merge_alert_state(prev: DataFrame, batch: DataFrame) -> DataFrame:
    return _merge(prev, batch, None)


def deleted_keys(log: DataFrame) -> DataFrame:
    """Keys whose latest occurrence in arrival order carries the deletion flag."""
    return log.groupBy(*KEY).agg(
        F.max_by(F.coalesce(F.col("is_deleted"), F.lit(False)), "ord").alias("deleted")
    ).filter("deleted").select(*KEY)


def cascade_delete(tables: dict[str, DataFrame], parents: DataFrame, snapshots: DataFrame) -> dict[str, DataFrame]:
    """Remove deleted parents with their children and ETA rows; null references to deleted snapshots.

    ``tables`` maps names to current-state tables keyed by (authority_id,
    entity_id) (vehicle, trip-update and alert parents with their child
    tables, and ``live_eta``).  ``parents`` lists the deleted keys and
    ``snapshots`` the deleted snapshot ids.  Deletes are ``left_anti``
    joins on the key; nulled references are a left join on the snapshot id.
    """
    return {name: without_fetches(df.join(parents, KEY, "left_anti"), snapshots) for name, df in tables.items()}


def without_fetches(table: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``table`` with every reference to one of ``snapshots`` nulled; its rows stay."""
    gone = snapshots.select(F.col("snapshot_id").alias("_gone")).distinct()
    out = table
    for ref in ("last_snapshot_id", "source_snapshot_id"):
        if ref in table.columns:
            out = out.join(gone, F.col(ref) == F.col("_gone"), "left").withColumn(ref, F.when(F.col("_gone").isNull(), F.col(ref))).drop("_gone")
    return out.select(*table.columns)
