"""Decoded realtime entities: arrival order, dispatch, flattening and un-nesting.

Every landed snapshot is one poll of one endpoint.  Its entities are kept as
an append-only log; arrival order is ``(landed_at, landed_path, entity_pos)``
and is carried as the struct column ``ord`` so that later aggregations can
pick the latest occurrence of a key with ``max_by`` instead of a sort.

``presence`` selects how unset and zero values are read:

* ``"loader"`` (default): unset enum codes take their specification
  defaults, zero numbers and empty texts become NULL, a present arrival or
  departure event fills its unset fields with 0, and stop-update headsigns
  and assigned stops are always NULL.
* ``"explicit"``: what was on the wire is kept; unset stays NULL, zeros stay 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import presence as P

LOADER = "loader"
EXPLICIT = "explicit"

ENTITY_KEY = ["snapshot_id", "entity_pos"]


def _check(presence: str) -> bool:
    if presence not in (LOADER, EXPLICIT):
        raise ValueError(f"presence must be {LOADER!r} or {EXPLICIT!r}, not {presence!r}")
    return presence == LOADER


def arrival_order(landed_at: str = "landed_at", landed_path: str = "landed_path",
                  entity_pos: str | None = "entity_pos") -> Column:
    parts = [F.col(landed_at), F.col(landed_path)]
    if entity_pos:
        parts.append(F.col(entity_pos))
    return F.struct(*parts)


def snapshot_meta(snapshots: DataFrame) -> DataFrame:
    """The per-snapshot columns entity jobs need; authority is the source id."""
    return snapshots.select(
        "snapshot_id",
        F.col("source_id").alias("authority_id"),
        "endpoint",
        "landed_at",
        "landed_path",
        (F.col("header").isNotNull()).alias("decoded"),
    )


PAYLOADS = ("vehicle", "trip_update", "alert")


def entity_log(snapshots: DataFrame, entities: DataFrame, distinct: bool = True, kind: str | None = None) -> DataFrame:
    """Entities tagged with their snapshot's authority, landing and arrival order.

    ``distinct`` collapses exact copies, which share ``(snapshot_id,
    entity_pos)``.  Jobs that keep only the latest occurrence of a key can
    skip it: copies carry the same order and values, so ``max_by`` is
    unaffected and the extra shuffle is saved.  With ``kind`` only entities of
    that kind stay, and their other payloads are null, before any shuffle.
    """
    if kind:
        types = {f.name: f.dataType for f in entities.schema}
        entities = of_kind(entities, kind).drop("kind").withColumns(
            {p: F.lit(None).cast(types[p]) for p in PAYLOADS if p != kind})
    if distinct:
        # Few are copies: dealt by key at once, entities are not sorted and combined before that too.
        entities = entities.repartition(*ENTITY_KEY).dropDuplicates(ENTITY_KEY)
    return (
        entities.join(snapshot_meta(snapshots), "snapshot_id")
        .withColumn("ord", arrival_order())
    )


def entity_kind() -> Column:
    """The handler an entity is routed to: the first payload present.

    Vehicle, then trip update, then alert; NULL for anything else (shapes,
    stops, trip modifications, bare deletions).  Endpoint labels and deletion
    flags are not consulted.
    """
    return (
        F.when(F.col("vehicle").isNotNull(), F.lit("vehicle"))
        .when(F.col("trip_update").isNotNull(), F.lit("trip_update"))
        .when(F.col("alert").isNotNull(), F.lit("alert"))
    )


def dispatch(log: DataFrame) -> DataFrame:
    return log.withColumn("kind", entity_kind())


def of_kind(log: DataFrame, kind: str) -> DataFrame:
    return dispatch(log).filter(F.col("kind") == kind)


def _trip_columns(trip: Column, reference: bool) -> list[Column]:
    direction = trip.getField("direction_id").cast("int")
    relationship = trip.getField("schedule_relationship").cast("int")
    if reference:
        return [
            P.text(trip.getField("trip_id")).alias("trip_id"),
            P.text(trip.getField("route_id")).alias("route_id"),
            P.code(direction, 0).alias("direction_id"),
            P.text(trip.getField("start_time")).alias("start_time"),
            P.text(trip.getField("start_date")).alias("start_date"),
            P.code(relationship, 0).alias("schedule_relationship"),
        ]
    return [
        trip.getField("trip_id").alias("trip_id"),
        trip.getField("route_id").alias("route_id"),
        direction.alias("direction_id"),
        trip.getField("start_time").alias("start_time"),
        trip.getField("start_date").alias("start_date"),
        relationship.alias("schedule_relationship"),
    ]


ID_COLUMNS = ["snapshot_id", "entity_pos", "authority_id", "entity_id"]


def vehicle_columns(presence: str = LOADER) -> list[Column]:
    """Flat vehicle-position columns from the ``vehicle`` payload."""
    ref = _check(presence)
    v = F.col("vehicle")
    pos = v.getField("position")
    desc = v.getField("vehicle")
    keep = (lambda c: c) if not ref else P.nonzero
    txt = (lambda c: c) if not ref else P.text
    lat = pos.getField("latitude")
    lon = pos.getField("longitude")
    if ref:
        latitude, longitude = P.coordinate(lat), P.coordinate(lon)
    else:
        latitude = F.round(lat.cast("double").cast("decimal(38,18)"), 7).cast("decimal(10,7)")
        longitude = F.round(lon.cast("double").cast("decimal(38,18)"), 7).cast("decimal(10,7)")
    status = v.getField("current_status").cast("int")
    congestion = v.getField("congestion_level").cast("int")
    occupancy = v.getField("occupancy_status").cast("int")
    return [
        txt(desc.getField("id")).alias("vehicle_id"),
        txt(desc.getField("label")).alias("vehicle_label"),
        *_trip_columns(v.getField("trip"), ref),
        latitude.alias("latitude"),
        longitude.alias("longitude"),
        keep(pos.getField("bearing")).cast("float").alias("bearing"),
        keep(pos.getField("speed")).cast("float").alias("speed"),
        keep(pos.getField("odometer")).cast("double").alias("odometer"),
        keep(v.getField("current_stop_sequence")).cast("bigint").alias("current_stop_sequence"),
        txt(v.getField("stop_id")).alias("stop_id"),
        (P.code(status, 2) if ref else status).alias("current_status"),
        (P.code(congestion, 0) if ref else congestion).alias("congestion_level"),
        (P.code(occupancy, 0) if ref else occupancy).alias("occupancy_status"),
        keep(v.getField("occupancy_percentage")).cast("int").alias("occupancy_percentage"),
        keep(v.getField("timestamp")).cast("bigint").alias("timestamp"),
    ]


def vehicle_flatten(log: DataFrame, presence: str = LOADER, extra: list[str] | None = None) -> DataFrame:
    """One row per vehicle entity with its vehicle, trip, position and status."""
    return of_kind(log, "vehicle").select(*ID_COLUMNS, *(extra or []), *vehicle_columns(presence))


def trip_update_columns(presence: str = LOADER) -> list[Column]:
    ref = _check(presence)
    tu = F.col("trip_update")
    desc = tu.getField("vehicle")
    keep = (lambda c: c) if not ref else P.nonzero
    txt = (lambda c: c) if not ref else P.text
    return [
        *_trip_columns(tu.getField("trip"), ref),
        txt(desc.getField("id")).alias("vehicle_id"),
        txt(desc.getField("label")).alias("vehicle_label"),
        keep(tu.getField("timestamp")).cast("bigint").alias("timestamp"),
        keep(tu.getField("delay")).cast("int").alias("delay"),
    ]


def trip_update_flatten(log: DataFrame, presence: str = LOADER, extra: list[str] | None = None) -> DataFrame:
    """One row per trip-update entity with trip, vehicle, timestamp and delay."""
    return of_kind(log, "trip_update").select(*ID_COLUMNS, *(extra or []), *trip_update_columns(presence))


TEXT_FIELDS = ["url", "header_text", "description_text", "cause_detail", "effect_detail"]


def alert_columns() -> list[Column]:
    a = F.col("alert")
    return [
        P.nonzero(P.code(a.getField("cause").cast("int"), 1)).alias("cause"),
        P.nonzero(P.code(a.getField("effect").cast("int"), 8)).alias("effect"),
        P.nonzero(P.code(a.getField("severity_level").cast("int"), 1)).alias("severity_level"),
        *[P.first_translation(a.getField(f)).alias(f) for f in TEXT_FIELDS],
    ]


def alert_flatten(log: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per alert entity: codes and the first translation of each text."""
    return of_kind(log, "alert").select(*ID_COLUMNS, *(extra or []), *alert_columns())


# ---------------------------------------------------------------------------
# Child lists.  Each explode works on a frame holding the identity columns and
# the raw list column, so it serves both the entity log and the current-state
# tables (which keep the winning list as an array).


def explode_carriages(df: DataFrame, carriages: str = "carriages", keys: list[str] | None = None) -> DataFrame:
    """One row per carriage; ``carriage_sequence`` is the 0-based list position."""
    keys = keys or ID_COLUMNS
    c = F.col("c")
    return df.select(*keys, F.posexplode(carriages).alias("carriage_sequence", "c")).select(
        *keys,
        "carriage_sequence",
        P.text(c.getField("id")).alias("carriage_id"),
        P.text(c.getField("label")).alias("label"),
        P.code(c.getField("occupancy_status").cast("int"), 7).alias("occupancy_status"),
        P.positive(c.getField("occupancy_percentage")).cast("int").alias("occupancy_percentage"),
    )


def carriage_explode(log: DataFrame) -> DataFrame:
    vehicles = of_kind(log, "vehicle").withColumn("carriages", F.col("vehicle.multi_carriage_details"))
    return explode_carriages(vehicles)


def _event(event: Column, name: str, reference: bool) -> list[Column]:
    if reference:
        present = event.isNotNull()
        return [
            F.when(present, F.coalesce(event.getField("delay"), F.lit(0))).cast("int").alias(f"{name}_delay"),
            F.when(present, F.coalesce(event.getField("time"), F.lit(0))).cast("bigint").alias(f"{name}_time"),
            F.when(present, F.coalesce(event.getField("uncertainty"), F.lit(0))).cast("int").alias(f"{name}_uncertainty"),
            F.lit(None).cast("bigint").alias(f"{name}_scheduled_time"),
        ]
    return [
        event.getField("delay").cast("int").alias(f"{name}_delay"),
        event.getField("time").cast("bigint").alias(f"{name}_time"),
        event.getField("uncertainty").cast("int").alias(f"{name}_uncertainty"),
        F.lit(None).cast("bigint").alias(f"{name}_scheduled_time"),
    ]


def explode_stop_updates(df: DataFrame, updates: str = "stop_updates", keys: list[str] | None = None,
                         presence: str = LOADER) -> DataFrame:
    """One row per stop-time update; ``update_pos`` is the 0-based position."""
    ref = _check(presence)
    keys = keys or ID_COLUMNS
    u = F.col("u")
    relationship = u.getField("schedule_relationship").cast("int")
    props = u.getField("stop_time_properties")
    return df.select(*keys, F.posexplode(updates).alias("update_pos", "u")).select(
        *keys,
        "update_pos",
        (P.nonzero(u.getField("stop_sequence")) if ref else u.getField("stop_sequence")).cast("bigint").alias("stop_sequence"),
        (P.text(u.getField("stop_id")) if ref else u.getField("stop_id")).alias("stop_id"),
        *_event(u.getField("arrival"), "arrival", ref),
        *_event(u.getField("departure"), "departure", ref),
        (P.code(relationship, 0) if ref else relationship).alias("schedule_relationship"),
        F.lit(None).cast("string").alias("stop_headsign"),
        (F.lit(None).cast("string") if ref else props.getField("assigned_stop_id")).alias("assigned_stop_id"),
    )


def stop_time_update_explode(log: DataFrame, presence: str = LOADER) -> DataFrame:
    trips = of_kind(log, "trip_update").withColumn("stop_updates", F.col("trip_update.stop_time_update"))
    out = explode_stop_updates(trips, presence=presence)
    return out.select(
        "snapshot_id", "entity_pos", "update_pos", "authority_id", "entity_id",
        *[c for c in out.columns if c not in ID_COLUMNS + ["update_pos"]],
    )


def explode_periods(df: DataFrame, periods: str = "periods", keys: list[str] | None = None) -> DataFrame:
    """One row per active period; a zero or unset bound is open-ended (NULL)."""
    keys = keys or ID_COLUMNS
    p = F.col("p")
    return df.select(*keys, F.posexplode(periods).alias("period_pos", "p")).select(
        *keys,
        "period_pos",
        P.nonzero(p.getField("start")).cast("bigint").alias("start_time"),
        P.nonzero(p.getField("end")).cast("bigint").alias("end_time"),
    )


def alert_period_explode(log: DataFrame) -> DataFrame:
    alerts = of_kind(log, "alert").withColumn("periods", F.col("alert.active_period"))
    out = explode_periods(alerts)
    return out.select("snapshot_id", "entity_pos", "period_pos", "authority_id", "entity_id",
                      "start_time", "end_time")


def explode_selectors(df: DataFrame, selectors: str = "selectors", keys: list[str] | None = None) -> DataFrame:
    """One row per informed-entity selector; zero route types and directions are NULL."""
    keys = keys or ID_COLUMNS
    s = F.col("s")
    return df.select(*keys, F.posexplode(selectors).alias("selector_pos", "s")).select(
        *keys,
        "selector_pos",
        P.text(s.getField("agency_id")).alias("agency_selector"),
        P.text(s.getField("route_id")).alias("route_id"),
        P.nonzero(s.getField("route_type")).cast("int").alias("route_type"),
        P.nonzero(s.getField("direction_id")).cast("int").alias("direction_id"),
        P.text(s.getField("trip").getField("trip_id")).alias("trip_id"),
        P.text(s.getField("stop_id")).alias("stop_id"),
    )


def alert_entity_explode(log: DataFrame) -> DataFrame:
    alerts = of_kind(log, "alert").withColumn("selectors", F.col("alert.informed_entity"))
    out = explode_selectors(alerts)
    return out.select("snapshot_id", "entity_pos", "selector_pos", *[c for c in out.columns
                      if c not in ("snapshot_id", "entity_pos", "selector_pos")])


TRANSLATED_FIELDS = ["url", "header_text", "description_text"]


def translations_column(alert: Column) -> Column:
    """The url, header and description translation lists as one tagged array.

    Each element carries its field name and its 0-based position in that
    field's own list, so one explode yields the unpivoted rows.
    """
    def tag(field: str):
        return lambda t, i: F.struct(
            F.lit(field).alias("field_name"),
            i.alias("translation_pos"),
            t.getField("text").alias("text"),
            t.getField("language").alias("language"),
        )

    parts = [
        F.transform(F.coalesce(alert.getField(f).getField("translation"), F.array()), tag(f))
        for f in TRANSLATED_FIELDS
    ]
    return F.concat(*parts)


def explode_translations(df: DataFrame, translations: str = "translations", keys: list[str] | None = None) -> DataFrame:
    """One row per (field, translation); empty texts and languages are NULL."""
    keys = keys or ID_COLUMNS
    t = F.col("t")
    return df.select(*keys, F.explode(translations).alias("t")).select(
        *keys,
        t.getField("field_name").alias("field_name"),
        t.getField("translation_pos").cast("int").alias("translation_pos"),
        P.text(t.getField("language")).alias("language"),
        P.text(t.getField("text")).alias("text_value"),
        F.lit(None).cast("string").alias("image_url"),
        F.lit(None).cast("string").alias("image_media_type"),
    )


def alert_translation_unpivot(log: DataFrame) -> DataFrame:
    alerts = of_kind(log, "alert").withColumn("translations", translations_column(F.col("alert")))
    out = explode_translations(alerts)
    return out.select("snapshot_id", "entity_pos", "field_name", "translation_pos", "authority_id",
                      "entity_id", "language", "text_value", "image_url", "image_media_type")


# Reference SQL (DuckDB dialect) stating what entity dispatch returns.
ENTITY_DISPATCH_SQL = """
SELECT DISTINCT e.snapshot_id, e.entity_pos, s.source_id AS authority_id, e.entity_id,
       CASE WHEN e.vehicle IS NOT NULL THEN 'vehicle'
            WHEN e.trip_update IS NOT NULL THEN 'trip_update'
            WHEN e.alert IS NOT NULL THEN 'alert' END AS kind
FROM rt_entities e JOIN rt_snapshots s USING (snapshot_id)
"""
