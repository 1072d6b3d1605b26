import os

import pandas as pd
import pyarrow.parquet as pq

from farebox.operators import realtime as R
from farebox.operators import state as S
from farebox.sources.archive import open_archive


def _brute_latest(tiny, kind_col):
    """Latest occurrence per key in arrival order, computed in pandas."""
    snaps = pq.read_table(os.path.join(tiny, "rt_snapshots.parquet"),
                          columns=["snapshot_id", "source_id", "landed_at", "landed_path"]).to_pandas()
    ents = pq.read_table(os.path.join(tiny, "rt_entities.parquet")).to_pandas()
    ents["kind"] = None
    ents.loc[ents.alert.notna(), "kind"] = "alert"
    ents.loc[ents.trip_update.notna(), "kind"] = "trip_update"
    ents.loc[ents.vehicle.notna(), "kind"] = "vehicle"
    x = ents[ents.kind == kind_col].merge(snaps, on="snapshot_id")
    x = x.sort_values(["landed_at", "landed_path", "entity_pos"])
    last = x.groupby(["source_id", "entity_id"]).tail(1)
    return {(int(r.source_id), r.entity_id): int(r.snapshot_id) for r in last.itertuples()}, x


def test_vehicle_state_matches_brute_force(spark, tiny):
    a = open_archive(spark, tiny)
    got = S.vehicle_positions_current(S.vehicle_state(R.entity_log(a.rt_snapshots, a.rt_entities, distinct=False)))
    expect, _ = _brute_latest(tiny, "vehicle")
    assert {(r.authority_id, r.entity_id): r.last_snapshot_id for r in got.collect()} == expect


def test_stop_lists_survive_empty_updates(spark, tiny):
    a = open_archive(spark, tiny)
    state = S.trip_update_state(R.entity_log(a.rt_snapshots, a.rt_entities, distinct=False))
    expect_last, occ = _brute_latest(tiny, "trip_update")
    occ = occ[occ.trip_update.map(lambda t: t["stop_time_update"] is not None and len(t["stop_time_update"]) > 0)]
    nonempty = occ.groupby(["source_id", "entity_id"]).tail(1)
    expect = {(int(r.source_id), r.entity_id): int(r.snapshot_id) for r in nonempty.itertuples()}
    rows = state.select("authority_id", "entity_id", "stop_updates_snapshot_id").collect()
    got = {(r.authority_id, r.entity_id): r.stop_updates_snapshot_id for r in rows if r.stop_updates_snapshot_id}
    assert got == expect
    assert {(r.authority_id, r.entity_id) for r in rows} == set(expect_last)


def test_merging_split_logs_equals_whole(spark, tiny):
    a = open_archive(spark, tiny)
    snaps = a.rt_snapshots
    cut = snaps.approxQuantile("snapshot_id", [0.5], 0.0)[0]
    whole = S.trip_update_state(R.entity_log(snaps, a.rt_entities, distinct=False))
    first = S.trip_update_state(R.entity_log(snaps.filter(f"snapshot_id <= {cut}"), a.rt_entities, distinct=False))
    second = S.trip_update_state(R.entity_log(snaps.filter(f"snapshot_id > {cut}"), a.rt_entities, distinct=False))
    merged = S.merge_trip_update_state(first, second)
    assert sorted(map(tuple, merged.drop("last_ord", "stop_updates_ord").collect())) == sorted(
        map(tuple, whole.drop("last_ord", "stop_updates_ord").collect()))


def test_dispatch_order_and_counts(spark, tiny):
    a = open_archive(spark, tiny)
    log = R.entity_log(a.rt_snapshots, a.rt_entities)
    kinds = {r.kind: r["count"] for r in R.dispatch(log).groupBy("kind").count().collect()}
    ents = pq.read_table(os.path.join(tiny, "rt_entities.parquet")).to_pandas().drop_duplicates(
        ["snapshot_id", "entity_pos"])
    assert kinds.get("vehicle", 0) == int(ents.vehicle.notna().sum())
    assert kinds.get("trip_update", 0) == int((ents.vehicle.isna() & ents.trip_update.notna()).sum())


def test_cascade_delete_removes_children_and_nulls_references(spark):
    parents = spark.createDataFrame([(1, "gone")], "authority_id bigint, entity_id string")
    vp = spark.createDataFrame([(1, "gone", 10), (1, "kept", 11), (2, "gone", 12)],
                               "authority_id bigint, entity_id string, last_snapshot_id bigint")
    cars = spark.createDataFrame([(1, "gone", 0, 10), (1, "kept", 0, 11)],
                                 "authority_id bigint, entity_id string, carriage_sequence int, source_snapshot_id bigint")
    deleted_snapshots = spark.createDataFrame([(11,)], "snapshot_id bigint")
    out = S.cascade_delete({"vehicle_positions": vp, "vehicle_carriage_details": cars}, parents, deleted_snapshots)
    assert sorted(map(tuple, out["vehicle_positions"].collect())) == [(1, "kept", None), (2, "gone", 12)]
    assert [tuple(r) for r in out["vehicle_carriage_details"].collect()] == [(1, "kept", 0, None)]
